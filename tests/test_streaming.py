"""Streaming jobs over landing folders the tests fill file by file.

Codes, values, stamps and pages are made up for the tests.  Each job runs,
is stopped, and is started again on the same checkpoint after more files
land; the final sinks must hold every line exactly once.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tradeload.schema import EXPORT, IMPORT, raw_line_schema
from tradeload.streaming import ingest, pages, totals


def _lines(src: str, start: int, n: int, year: str, bad_every: int = 0):
    out = []
    for i in range(start, start + n):
        fob = "oops" if bad_every and i % bad_every == 0 else f"{i}.25"
        month = "01" if i % 5 else "12"
        out.append((src, i, year, month, "00001616", "11", "004", "SP", "01", "0000079", "1", "2", fob))
    return out


def _imp(rows):
    return [r + ("1.5", None) for r in rows]


def _land(spark, folder: str, name: str, rows, schema) -> None:
    """Drop one Parquet file into the landing folder, as an upstream writer would."""
    os.makedirs(folder, exist_ok=True)
    df = spark.createDataFrame(rows, schema)
    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "timestamp": pa.timestamp("us")}
    arrow_schema = pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in df.schema.fields])
    table = pa.Table.from_pandas(df.toPandas(), schema=arrow_schema, preserve_index=False)
    pq.write_table(table, f"{folder}/{name}.parquet")


def _run(queries) -> None:
    for q in queries:
        q.awaitTermination()


def test_ingest_and_totals_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ex_dir, im_dir = f"{root}/ex", f"{root}/im"
    ex1 = _lines("EXP_2023.csv", 1, 40, "2023", bad_every=13)
    ex2 = _lines("EXP_2023.csv", 41, 30, "2023") + _lines("EXP_2022.csv", 1, 10, "2021")
    im1 = _imp(_lines("IMP_2023.csv", 1, 25, "2023"))
    _land(spark, ex_dir, "part1", ex1, raw_line_schema(EXPORT))
    _land(spark, im_dir, "part1", im1, raw_line_schema(IMPORT))
    sources = {EXPORT: ex_dir, IMPORT: im_dir}
    sink, ck = f"{root}/sink", f"{root}/ck"
    _run(ingest.start_ingest(spark, sources, sink, ck, files_per_batch=1))
    _run([totals.start_monthly_totals(spark, sources, f"{root}/totals", ck, files_per_batch=1)])
    _land(spark, ex_dir, "part2", ex2, raw_line_schema(EXPORT))
    _run(ingest.start_ingest(spark, sources, sink, ck, files_per_batch=1))
    _run(ingest.start_ingest(spark, sources, sink, ck, files_per_batch=1))
    _run([totals.start_monthly_totals(spark, sources, f"{root}/totals", ck, files_per_batch=1)])

    facts = ingest.ingested_facts(spark, sink).collect()
    bad = ingest.quarantined(spark, sink).collect()
    all_lines = ex1 + ex2 + im1
    refused = {(r[0], r[1]) for r in ex1 if r[-1] == "oops"} | {(r[0], r[1]) for r in ex2 if r[2] != r[0][4:8]}
    assert {(r.src_file, r.line_no) for r in bad} == refused
    assert len(facts) == len(all_lines) - len(refused)
    assert len({(r.src_file, r.line_no) for r in facts}) == len(facts)
    assert {r.movimentacao for r in facts} == {EXPORT, IMPORT}

    got = {(r.src_file, r.co_mes): (r.lines, float(r.fob)) for r in totals.monthly_totals(spark, f"{root}/totals").collect()}
    expected = {}
    for r in ex1 + ex2 + [x[:13] for x in im1]:
        if (r[0], r[1]) in refused:
            continue
        n, fob = expected.get((r[0], r[3]), (0, 0.0))
        expected[(r[0], r[3])] = (n + 1, fob + float(r[12]))
    assert got == expected


def _page(pid: int, when: datetime, stamp: str | None, status: int = 200):
    body = "<html><body>nothing</body></html>" if stamp is None else (
        '<span class="documentPublished"><span class="value">01/01/2020 09h00</span></span>'
        f'<span class="documentModified"><span>Atualizado em</span><span class="value">{stamp}</span></span>'
    )
    return (pid, when, "https://example.invalid/raw", status, body)


SCHEMA = "page_id bigint, fetched_at timestamp, url string, http_status int, html string"


def test_stamp_changes_with_pages_out_of_order(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = datetime(2023, 5, 1, 10, 0)
    stamps = ["01/05 10h00", "01/05 10h00", "03/05 08h00", "01/05 10h00", "05/05 12h00", "05/05 12h00", "09/05 07h30"]
    pages_all = [_page(i + 1, t0 + timedelta(hours=20 * i), s) for i, s in enumerate(stamps)]
    pages_all.append(_page(50, t0 + timedelta(hours=30), None, status=503))
    late, early = pages_all[4:], pages_all[:4]
    src, sink, ck = f"{root}/pages", f"{root}/sink", f"{root}/ck"
    _land(spark, src, "later", late, SCHEMA)
    _run([pages.start_stamp_changes(spark, src, sink, ck)])
    _land(spark, src, "earlier", early, SCHEMA)
    _run([pages.start_stamp_changes(spark, src, sink, ck)])
    got = sorted((r.page_id, r.stamp, r.previous_stamp) for r in pages.stamp_change_events(spark, sink).collect())
    expected, prev = [], None
    for pid, _, _, status, _ in sorted(pages_all, key=lambda p: (p[1], p[0])):
        if status != 200:
            continue
        s = stamps[pid - 1].replace("h", ":")
        if prev is None or s != prev:
            expected.append((pid, s, prev))
        prev = s
    assert got == sorted(expected)

    health_sink = f"{root}/health"
    _run([pages.start_fetch_health(spark, src, health_sink, ck)])
    rows = {r.window_start: r for r in pages.fetch_health(spark, health_sink).collect()}
    assert sum(r.fetches for r in rows.values()) == len(pages_all)
    assert sum(r.errors for r in rows.values()) == 1
    assert all(r.stamps <= 1 for r in rows.values())
