"""The loader's jobs on small warehouses built by the tests.

All codes, values, stamps and pages below are made up for the tests.
"""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from tradeload.plans import refresh
from tradeload.plans.warehouse import Warehouse, append_facts, read_fact_table, read_marker, year_files
from tradeload.schema import EXPECTED_HEADER, EXPORT, MARKER_SCHEMA, raw_line_schema, stored_schema

NOW = datetime(2024, 1, 1, 1, 30, 0)


def line(src, no, year, month="03", fob="10.5", state="SP", ncm="00001616", kg="1"):
    return (src, no, year, month, ncm, "11", "004", state, "01", "0000079", "2", kg, fob)


def landed(spark, headers):
    rows = [(name, datetime(2023, 12, 4), header, None) for name, header in headers.items()]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, header string, body string")


def good_headers():
    return {"EXP_2022.csv": EXPECTED_HEADER[EXPORT], "EXP_2023.csv": EXPECTED_HEADER[EXPORT]}


def warehouse(spark, stored_rows=()):
    wh = Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    if stored_rows:
        df = spark.createDataFrame(list(stored_rows), stored_schema(EXPORT))
        append_facts(df, wh.fact_path(EXPORT))
    return wh


def stored(year, month="01", fob="1.0000"):
    from decimal import Decimal

    return (year, month, "00001616", "11", "004", "SP", "01", "0000079", Decimal("1"), Decimal("1"), Decimal(fob), EXPORT)


def _order(row):
    return (row[0] is not None, row[0] or 0, row[1] or "", row[2])


def table(spark, wh):
    rows = read_fact_table(spark, wh.fact_path(EXPORT), EXPORT).collect()
    return sorted(((r.co_ano, r.co_mes, str(r.vl_fob)) for r in rows), key=_order)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, raw_line_schema(EXPORT))


def test_first_load_fills_both_years(spark):
    wh = warehouse(spark)
    lines = lines_df(spark, [line("EXP_2022.csv", 1, "2022"), line("EXP_2023.csv", 1, "2023"), line("EXP_2023.csv", 2, "2023")])
    plan = {r.co_ano: r for r in refresh.refresh_exports(spark, lines, landed(spark, good_headers()), wh).collect()}
    assert plan[2022].reload and plan[2022].stored_rows == 0 and plan[2023].source_rows == 2
    assert table(spark, wh) == [(2022, "03", "10.5000"), (2023, "03", "10.5000"), (2023, "03", "10.5000")]


def test_closed_year_same_size_kept_open_year_replaced_and_others_untouched(spark):
    wh = warehouse(spark, [stored(2022, fob="5"), stored(2023), stored(2021), stored(None)])
    lines = lines_df(spark, [line("EXP_2022.csv", 1, "2022", fob="99"), line("EXP_2023.csv", 7, "2023", fob="1.00005")])
    plan = {r.co_ano: r.reload for r in refresh.refresh_exports(spark, lines, landed(spark, good_headers()), wh).collect()}
    assert plan == {2022: False, 2023: True}
    got = table(spark, wh)
    assert (2022, "01", "5.0000") in got and (2023, "03", "1.0001") in got
    assert (2021, "01", "1.0000") in got and (None, "01", "1.0000") in got
    assert len(got) == 4
    # Forcing reloads the closed year even at the same size.
    refresh.refresh_exports(spark, lines, landed(spark, good_headers()), wh, force=True)
    assert (2022, "03", "99.0000") in table(spark, wh)


def test_refused_line_keeps_stored_rows(spark):
    wh = warehouse(spark, [stored(2022), stored(2023)])
    before = table(spark, wh)
    lines = lines_df(spark, [line("EXP_2022.csv", 1, "2022"), line("EXP_2023.csv", 1, "2023", fob="oops")])
    with pytest.raises(Exception):
        refresh.refresh_exports(spark, lines, landed(spark, good_headers()), wh)
    assert table(spark, wh) == before


def test_stray_year_and_bad_header_refused(spark):
    wh = warehouse(spark, [stored(2023)])
    before = table(spark, wh)
    stray = lines_df(spark, [line("EXP_2022.csv", 1, "2022"), line("EXP_2023.csv", 1, "2021")])
    with pytest.raises(Exception):
        refresh.refresh_exports(spark, stray, landed(spark, good_headers()), wh)
    headers = good_headers()
    headers["EXP_2023.csv"] = "<!DOCTYPE html><html>"
    ok = lines_df(spark, [line("EXP_2022.csv", 1, "2022"), line("EXP_2023.csv", 1, "2023")])
    with pytest.raises(refresh.LoadRefused):
        refresh.refresh_exports(spark, ok, landed(spark, headers), wh)
    assert table(spark, wh) == before


def test_header_only_file_empties_its_year(spark):
    wh = warehouse(spark, [stored(2022), stored(2023), stored(2023)])
    lines = lines_df(spark, [line("EXP_2022.csv", 1, "2022", month="01", fob="1")])
    refresh.refresh_exports(spark, lines, landed(spark, good_headers()), wh)
    assert table(spark, wh) == [(2022, "01", "1.0000")]


def test_rerun_and_duplicates(spark):
    wh = warehouse(spark)
    rows = [line("EXP_2022.csv", 1, "2022"), line("EXP_2022.csv", 2, "2022"), line("EXP_2023.csv", 1, "2023", month="12", state="NA")]
    lines = lines_df(spark, rows)
    refresh.refresh_exports(spark, lines, landed(spark, good_headers()), wh)
    first = table(spark, wh)
    refresh.refresh_exports(spark, lines, landed(spark, good_headers()), wh)
    assert table(spark, wh) == first and len(first) == 3
    states = {r.sg_uf_ncm for r in read_fact_table(spark, wh.fact_path(EXPORT), EXPORT).collect()}
    assert "NA" in states


def page(page_id, fetched, html, status=200):
    return (page_id, fetched, "https://example.invalid/raw", status, html)


def modified(stamp):
    return (
        '<span class="documentPublished"><span class="value">01/01/2020 09h00</span></span>'
        f'<span class="documentModified portal"><span>Atualizado em</span><span class="value date">{stamp}</span></span>'
    )


def pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, fetched_at timestamp, url string, http_status int, html string")


def test_record_load_writes_one_marker_at_utc_minus_three(spark):
    wh = warehouse(spark)
    pages = pages_df(spark, [page(1, datetime(2023, 12, 1), modified("04/08/2023 15h07")),
                             page(2, datetime(2023, 12, 2), "error", status=503)])
    refresh.record_load(spark, pages, wh, NOW)
    rows = read_marker(spark, wh.marker_path()).collect()
    assert [(r.ultima_atualizacao, r.ultima_carga) for r in rows] == [("04/08/2023 15:07", "31/12/2023 22:30:00")]


def test_record_load_without_stamp_writes_nothing(spark):
    wh = warehouse(spark)
    pages = pages_df(spark, [page(1, datetime(2023, 12, 1), "<html>no stamp here</html>")])
    with pytest.raises(refresh.LoadRefused):
        refresh.record_load(spark, pages, wh, NOW)
    assert read_marker(spark, wh.marker_path()) is None


def test_refresh_if_changed_and_failure_keeps_marker(spark):
    from tests.conftest import data_dir
    from tradeload.sources import tables

    base = data_dir("sf0.001")
    wh = warehouse(spark)
    spark.createDataFrame([("old", "01/01/2023 00:00:00")], MARKER_SCHEMA).write.parquet(wh.marker_path())
    pages = pages_df(spark, [page(1, datetime(2023, 12, 1), modified("04/08/2023 15h07"))])
    ex = tables.fact_lines(spark, base, EXPORT)
    im = tables.fact_lines(spark, base, "IMPORTACAO")
    land = tables.landed_files(spark, base)

    def stop(step):
        if step == "exports":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        refresh.refresh_if_changed(spark, pages, land, ex, im, wh, NOW, after_step=stop)
    assert [r.ultima_atualizacao for r in read_marker(spark, wh.marker_path()).collect()] == ["old"]
    out = refresh.refresh_if_changed(spark, pages, land, ex, im, wh, NOW).collect()[0]
    assert (out.page_stamp, out.previous_stamp, out.changed) == ("04/08/2023 15:07", "old", True)
    assert [r.ultima_atualizacao for r in read_marker(spark, wh.marker_path()).collect()] == ["04/08/2023 15:07"]
    exports_before = table(spark, wh)
    again = refresh.refresh_if_changed(spark, pages, land, ex, im, wh, NOW).collect()[0]
    assert again.changed is False and table(spark, wh) == exports_before


def test_merge_monthly_revisions_and_append(spark):
    wh = warehouse(spark, [stored(2023, "01", "1"), stored(2023, "02", "2"), stored(2022, "02", "3"), stored(2023, None, "4")])
    lines = lines_df(spark, [line("EXP_2023.csv", 1, "2023", month="02", fob="20"), line("EXP_2023.csv", 2, "2023", month="03", fob="30")])
    refresh.merge_monthly_revisions(spark, lines, EXPORT, "EXP_2023.csv", wh)
    expected = sorted([(2023, "01", "1.0000"), (2022, "02", "3.0000"), (2023, None, "4.0000"),
                       (2023, "02", "20.0000"), (2023, "03", "30.0000")], key=_order)
    assert table(spark, wh) == expected
    refresh.merge_monthly_revisions(spark, lines, EXPORT, "EXP_2023.csv", wh)
    assert table(spark, wh) == expected
    refresh.append_fact_file(spark, lines, EXPORT, "EXP_2023.csv", wh)
    assert len(table(spark, wh)) == len(expected) + 2


def test_files_of_other_months_stay_and_vanished_months_are_emptied(spark):
    wh = warehouse(spark, [stored(2023, m, "1") for m in ("01", "02", " 5", "a%", None)] + [stored(2022, "02", "3")])
    path = wh.fact_path(EXPORT)
    before = year_files(spark, path, EXPORT, [2022, 2023])
    revised = lines_df(spark, [line("EXP_2023.csv", 1, "2023", month="02", fob="20")])
    refresh.merge_monthly_revisions(spark, revised, EXPORT, "EXP_2023.csv", wh)
    after = year_files(spark, path, EXPORT, [2022, 2023])
    assert after[2022] == before[2022]
    assert len(set(before[2023]) - set(after[2023])) == 1 and len(after[2023]) == len(before[2023]) == 5
    # A refresh replaces the whole year; months that the file doesn't have go.
    lines = lines_df(spark, [line("EXP_2022.csv", 1, "2022"), line("EXP_2023.csv", 1, "2023", month="02", fob="7")])
    refresh.refresh_exports(spark, lines, landed(spark, good_headers()), wh)
    assert table(spark, wh) == [(2022, "02", "3.0000"), (2023, "02", "7.0000")]


def test_refused_lines_go_to_the_quarantine_table(spark):
    rows = [line("EXP_2022.csv", 2, "2022"), line("EXP_2022.csv", 3, "2022", fob="12\n"), line("EXP_2022.csv", 4, "2021", fob="x")]
    warehouse = Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warehouse")
    lines = {EXPORT: spark.createDataFrame(rows, raw_line_schema(EXPORT))}
    found = refresh.quarantine_refused(spark, lines, warehouse)
    assert sorted((r.line_no, r.bad_column) for r in found.collect()) == [(3, "vl_fob"), (4, "co_ano")]
    stored = {r.line_no: r for r in spark.read.parquet(warehouse.quarantine_path(EXPORT)).collect()}
    assert stored[3].vl_fob == "12\n" and stored[4].co_ncm == "00001616"
