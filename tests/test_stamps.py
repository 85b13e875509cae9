"""Stamp extraction and history against an HTML-parser reading of the same definition."""

from __future__ import annotations

from datetime import datetime
from html.parser import HTMLParser

import pytest

from tests.conftest import data_dir, scales
from tests.compare import duckdb_rows
from tradeload.operators import stamps
from tradeload.plans import reports


class StampParser(HTMLParser):
    """Text of the first span.value inside the first span.documentModified, entities kept."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.depth = 0          # span depth inside the documentModified span (0: outside)
        self.capture = 0        # span depth of the value span being read (0: not reading)
        self.done = False
        self.found_outer = False
        self.text = None

    def handle_starttag(self, tag, attrs):
        if tag != "span" or self.done:
            return
        classes = (dict(attrs).get("class") or "").split()
        if self.depth:
            self.depth += 1
            if self.capture:
                self.capture += 1
            elif "value" in classes:
                self.capture = 1
                self.text = ""
        elif not self.found_outer and "documentModified" in classes:
            self.found_outer = True
            self.depth = 1

    def handle_endtag(self, tag):
        if tag != "span" or self.done or not self.depth:
            return
        if self.capture:
            self.capture -= 1
            if self.capture == 0:
                self.done = True
                return
        self.depth -= 1
        if self.depth == 0:
            self.done = True

    def handle_data(self, data):
        if self.capture:
            self.text += data

    def handle_entityref(self, name):
        self.handle_data(f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")


def parsed_stamp(html: str, status: int):
    if status != 200:
        return None
    p = StampParser()
    p.feed(html)
    return p.text.replace("h", ":") if p.text else None


@pytest.mark.parametrize("scale", scales())
def test_extract_update_stamps_matches_parser(spark, scale):
    folder = data_dir(scale)
    pages = duckdb_rows(folder, "SELECT page_id, http_status, html FROM publisher_pages")
    expected = {pid: parsed_stamp(html, status) for pid, status, html in pages}
    got = {r.page_id: r.stamp for r in reports.extract_update_stamps(spark, folder).collect()}
    assert got == expected


def test_stamp_variants(spark):
    # Made-up page fragments covering the layouts the extractor must handle.
    cases = [
        ('<span class="documentModified"><span class="value">04/08/2023 15h07</span></span>', "04/08/2023 15:07"),
        ('<span class="a documentModified b"><span>x</span><span class="date value"> 04/08/2023&nbsp;15h07\n</span></span>',
         " 04/08/2023&nbsp;15:07\n"),
        ('<span class="documentPublished"><span class="value">01/01/2020 09h00</span></span>', None),
        ('<span class="documentModifiedX"><span class="value">1</span></span>', None),
        ('<span class="documentModified"><span class="value"></span></span>', None),
        ('<span class="documentModified"></span><span class="value">outside</span>', None),
        ("<span id='m' class='documentModified'><span class='value'>hh</span></span>", "::"),
        ('<span class="documentModified">x</span><span class="documentModified"><span class="value">1</span></span>', None),
        ('<span class="documentModified"><span><span class="value">1h</span></span></span>', "1:"),
        ('<span class="documentModified"><span><b>x</b></span><span class="value">2<span>h</span>3</span>4</span>', "2:3"),
        ('<span data-class="documentModified"><span class="value">1</span></span>', None),
        ('<span class="documentModified"><span data-class="value">1</span><span class="value">2</span></span>', "2"),
    ]
    df = spark.createDataFrame([(i, datetime(2023, 1, 1), "u", 200, h) for i, (h, _) in enumerate(cases)],
                               "page_id bigint, fetched_at timestamp, url string, http_status int, html string")
    got = {r.page_id: r.stamp for r in stamps.extract_update_stamps(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def _valid(folder):
    pages = duckdb_rows(folder, "SELECT page_id, fetched_at, url, http_status, html FROM publisher_pages")
    out = [(pid, ts, url, parsed_stamp(html, st)) for pid, ts, url, st, html in pages]
    return sorted([p for p in out if p[3] is not None], key=lambda p: (p[1], p[0]))


@pytest.mark.parametrize("scale", scales())
def test_history_runs_and_daily_decisions(spark, scale):
    folder = data_dir(scale)
    valid = _valid(folder)
    runs = []
    for pid, ts, _, s in valid:
        if runs and runs[-1][0] == s:
            runs[-1][2] = ts
            runs[-1][3] += 1
        else:
            runs.append([s, ts, ts, 1])
    got = sorted((r.run_no, r.stamp, r.first_fetch, r.last_fetch, r.fetches) for r in reports.stamp_change_history(spark, folder).collect())
    assert got == [(i + 1, s, a, b, n) for i, (s, a, b, n) in enumerate(runs)]

    markers = duckdb_rows(folder, "SELECT ultima_atualizacao, ultima_carga FROM load_markers")
    marker = sorted(markers, key=lambda m: (m[1], m[0]))[0][0] if markers else None
    daily = {}
    for pid, ts, _, s in valid:
        daily[ts.date()] = s
    expected, prev = [], marker
    for day in sorted(daily):
        expected.append((day, daily[day], prev, prev is None or prev != daily[day]))
        prev = daily[day]
    got = sorted((r.day, r.stamp, r.previous_stamp, r.changed) for r in reports.refresh_decisions_over_history(spark, folder).collect())
    assert got == expected
