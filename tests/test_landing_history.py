"""Landings over time: monthly vintages, the maintained summary and restored years, against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir, scales
from tradeload.operators.landings import landed_facts, monthly_trade_vintages
from tradeload.plans.refresh import LoadRefused
from tradeload.plans.restore import restore_facts_as_of
from tradeload.plans.summary import SUMMARY_TABLE, maintain_trade_summary
from tradeload.plans.warehouse import Warehouse, append_facts, data_files, read_fact_table
from tradeload.schema import CODE_LENGTHS, EXPORT, IMPORT, MEASURES, raw_line_schema, stored_schema
from tradeload.sources import tables

ZERO = Decimal(0)


def measure(text):
    if text is None:
        return None
    value = Decimal(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text, re.ASCII) else None
    value = value if value is None else value.quantize(Decimal("0.0001"), ROUND_HALF_UP)
    if value is None or abs(value) >= 10**14:
        raise ValueError(text)
    return value


def typed(row, flow):
    """The stored form of a raw line, or None if a load refuses it."""
    if row["co_ano"] != row["src_file"][4:8] or any(len(row[c] or "") > n for c, n in CODE_LENGTHS.items()):
        return None
    try:
        return (int(row["co_ano"]), *[row[c] for c in CODE_LENGTHS], *[measure(row[m]) for m in MEASURES[flow]])
    except ValueError:
        return None


def landings_of(folder):
    """Typed lines (None if refused) by flow, year and arrival."""
    found = defaultdict(list)
    arrived = {r["file_name"]: r["landed_at"] for r in pq.read_table(f"{folder}/landed_files.parquet").to_pylist()}
    for table in ("earlier_lines", "export_lines", "import_lines"):
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
            at = row.get("landed_at") or arrived.get(row["src_file"])
            if at is not None:
                flow = EXPORT if row["src_file"].startswith("EXP") else IMPORT
                found[flow, int(row["src_file"][4:8]), at.replace(tzinfo=None)].append(typed(row, flow))
    return found


def inputs(spark, folder):
    lines = {flow: tables.fact_lines(spark, folder, flow) for flow in (EXPORT, IMPORT)}
    return lines, tables.read_table(spark, folder, "earlier_lines"), tables.landed_files(spark, folder)


@pytest.mark.parametrize("scale", scales())
def test_vintages_match_a_replay_of_the_landings(spark, scale):
    landings, expected, first = landings_of(data_dir(scale)), set(), {}
    for as_of in sorted({at for _, _, at in landings}):
        for flow, year in sorted({k[:2] for k in landings}):
            known = [at for f, y, at in landings if (f, y) == (flow, year) and at <= as_of]
            if known:
                months = defaultdict(lambda: [0, ZERO])
                for row in filter(None, landings[flow, year, max(known)]):
                    months[row[1]][0] += 1
                    months[row[1]][1] += row[10] or 0
                for month, (n, fob) in months.items():
                    start = first.setdefault((flow, year, month), fob)
                    expected.add((as_of, flow, year, month, max(known), n, fob, start, fob - start))
    found = monthly_trade_vintages(landed_facts(*inputs(spark, data_dir(scale)))).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def replayed_summary(landings):
    summary = {}
    for flow, year, at in sorted(landings, key=lambda k: k[2]):
        now = defaultdict(lambda: [0, ZERO, ZERO])
        for row in filter(None, landings[flow, year, at]):
            figures = now[flow, year, row[1], row[4], row[2]]
            figures[0] += 1
            figures[1] += row[10] or 0
            figures[2] += row[9] or 0
        for key in {k for k in summary if k[:2] == (flow, year)} | now.keys():
            figures = tuple(now[key]) if key in now else (0, ZERO, ZERO)
            if key not in summary or summary[key][:3] != figures:
                summary[key] = (*figures, at)
    return {(*key, *figures) for key, figures in summary.items()}


@pytest.mark.parametrize("scale", scales())
def test_summary_matches_a_replay_and_repeats_safely(spark, scratch, scale):
    warehouse, given = Warehouse(scratch), inputs(spark, data_dir(scale))
    found = maintain_trade_summary(spark, *given, warehouse)
    assert {tuple(r) for r in found.collect()} == replayed_summary(landings_of(data_dir(scale)))
    files = data_files(spark, warehouse.path(SUMMARY_TABLE), found.schema)
    again = maintain_trade_summary(spark, *given, warehouse)
    assert data_files(spark, warehouse.path(SUMMARY_TABLE), again.schema) == files


# Lines made up for the tests.
def line(no, month, fob, country="004", year="2023"):
    return (f"EXP_{year}.csv", no, year, month, "00001616", "11", country, "SP", "01", "0000079", "2", "1", fob)


def small_inputs(spark, now, before, arrived=datetime(2023, 12, 1)):
    exports = spark.createDataFrame(now, raw_line_schema(EXPORT))
    earlier = spark.createDataFrame([(*r, None, None, at) for at, r in before], raw_line_schema(IMPORT).add("landed_at", "timestamp"))
    landed = spark.createDataFrame([("EXP_2023.csv", arrived), ("EXP_2022.csv", arrived)], "file_name string, landed_at timestamp")
    return {EXPORT: exports}, earlier, landed


def test_a_landing_rewrites_only_the_months_it_changes(spark, scratch):
    warehouse, june = Warehouse(scratch), datetime(2023, 6, 1)
    before = [(june, line(1, "01", "5")), (june, line(2, "02", "5")), (june, line(3, None, "1"))]
    nothing = spark.createDataFrame([], raw_line_schema(EXPORT))
    lines, earlier, landed = small_inputs(spark, [line(9, "01", "5.00"), line(1, "02", "6"), line(2, None, "1.0")], before)
    summary = maintain_trade_summary(spark, {EXPORT: nothing}, earlier, landed, warehouse)
    path = warehouse.path(SUMMARY_TABLE)
    files = data_files(spark, path, summary.schema)
    summary = maintain_trade_summary(spark, lines, earlier, landed, warehouse)
    kept = set(files) & set(data_files(spark, path, summary.schema))
    assert len(files) == 3 and len(kept) == 2 and not any("co_mes=02" in file for file in kept)
    assert {(r.co_mes, r.fob, r.changed_at.month) for r in summary.collect()} == {("01", 5, 6), ("02", 6, 12), (None, 1, 6)}


@pytest.mark.parametrize("scale", scales())
def test_restored_years_hold_the_chosen_landing(spark, scratch, scale):
    folder, as_of, years = data_dir(scale), datetime(2023, 10, 1), (2021, 2022)
    warehouse, landings = Warehouse(scratch), landings_of(folder)
    for flow in (EXPORT, IMPORT):
        append_facts(tables.stored_facts(spark, folder, flow).select(*stored_schema(flow).names), warehouse.fact_path(flow))

    def held():
        return {
            flow: Counter(tuple(r)[:-1] for r in read_fact_table(spark, warehouse.fact_path(flow), flow).collect())
            for flow in (EXPORT, IMPORT)
        }

    before = held()
    chosen = {
        (flow, year): landings[flow, year, max(at for f, y, at in landings if (f, y) == (flow, year) and at <= as_of)]
        for flow in (EXPORT, IMPORT) for year in years
    }
    given = inputs(spark, folder)
    if any(None in rows for rows in chosen.values()):
        with pytest.raises(LoadRefused):
            restore_facts_as_of(spark, *given, warehouse, str(as_of), years)
        assert held() == before
        years = [y for y in years if all(None not in chosen[flow, y] for flow in (EXPORT, IMPORT))]
    for _ in range(2 if years else 0):
        report = restore_facts_as_of(spark, *given, warehouse, str(as_of), years).collect()
        for flow in (EXPORT, IMPORT):
            rows = Counter({row: n for row, n in before[flow].items() if row[0] not in years})
            for year in years:
                rows.update(chosen[flow, year])
            assert held()[flow] == rows
        after = {(r.movimentacao, r.co_ano): r.rows_after for r in report}
        assert after == {key: len(rows) for key, rows in chosen.items() if key[1] in years}


def test_a_year_without_a_landing_stays(spark, scratch):
    warehouse = Warehouse(scratch)
    given = small_inputs(spark, [line(1, "01", "5", year="2022")], [(datetime(2023, 6, 1), line(1, "01", "7"))])
    old = (2022, "03", "00001616", "11", "004", "SP", "01", "0000079", Decimal(1), Decimal(1), Decimal(9), EXPORT)
    append_facts(spark.createDataFrame([old], stored_schema(EXPORT)), warehouse.fact_path(EXPORT))
    report = restore_facts_as_of(spark, *given, warehouse, "2023-07-01 00:00:00", [2022, 2023]).collect()
    assert {tuple(r)[1:] for r in report} == {
        (2022, None, 1, 1, Decimal(9), Decimal(9)), (2023, datetime(2023, 6, 1), 0, 1, ZERO, Decimal(7))
    }
