"""Month-level comparison of two landings, the backfill of bad files, and partner segments.

All codes and values in hand-written rows are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir, scales
from tests.test_plans import plan_text
from tradeload.operators.revisions import fact_file_revision_diff
from tradeload.operators.segments import cluster, partner_cluster_profiles
from tradeload.plans import reports
from tradeload.plans.backfill import backfill_fact_years
from tradeload.plans.warehouse import Warehouse, read_fact_table, read_quarantine
from tradeload.schema import EXPECTED_HEADER, EXPORT, FILE_COLUMNS, IMPORT, raw_line_schema

FEBRUARY, SEPTEMBER = datetime(2023, 2, 1), datetime(2023, 9, 1)


def line(no, month="03", fob="10.5", country="004", year="2023", src="EXP_2023.csv"):
    return (src, no, year, month, "00001616", "11", country, "SP", "01", "0000079", "2", "1", fob)


def revisions(spark, now, before):
    exports = spark.createDataFrame(now, raw_line_schema(EXPORT))
    imports = spark.createDataFrame([], raw_line_schema(IMPORT))
    schema = raw_line_schema(IMPORT).add("landed_at", "timestamp")
    earlier = spark.createDataFrame([(*row, None, None, at) for row, at in before], schema)
    return {r.co_mes: r for r in fact_file_revision_diff(exports, imports, earlier).collect()}


def test_only_the_latest_earlier_landing_counts_and_order_and_decimals_do_not(spark):
    now = [line(1, fob="100"), line(2, fob="7"), line(3, "04"), line(4, None)]
    before = [(line(9, fob="7.00"), SEPTEMBER), (line(5, fob="100.0000"), SEPTEMBER), (line(1, "05"), FEBRUARY)]
    found = revisions(spark, now, before)
    assert {m: (r.lines_before, r.lines_now, r.changed) for m, r in found.items()} == {
        "03": (2, 2, False), "04": (0, 1, True), None: (0, 1, True)
    }
    assert found["03"].fob_now == found["03"].fob_before == Decimal(107)


def test_months_with_equal_totals_but_other_lines_are_changed(spark):
    now = [line(1), line(2, country="005"), line(3, "04"), line(4, "04"), line(5, "05", "x"), line(6, "06", country=None)]
    before = [line(1), line(2), line(3, "04"), line(4, "04"), line(5, "05", "y"), line(6, "06", country="")]
    found = revisions(spark, now, [(row, SEPTEMBER) for row in before])
    assert {m: r.changed for m, r in found.items()} == {"03": True, "04": False, "05": True, "06": True}
    assert found["05"].fob_now == 0


def test_lines_are_not_gathered_by_file(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        text = plan_text(reports.fact_file_revision_diff(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "hashpartitioning(src_file" in text and "landed_at" not in "".join(re.findall(r"hashpartitioning\(.*", text))


def comparable(text):
    try:
        plain = text is not None and text.isascii() and text.lstrip("-").replace(".", "", 1).isdigit()
        return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP) if plain and text[-1] != "." else text
    except InvalidOperation:
        return text


@pytest.mark.parametrize("scale", scales())
def test_revisions_match_a_comparison_of_sorted_lines(spark, scale):
    folder = data_dir(scale)
    sides = []
    names = FILE_COLUMNS[IMPORT]
    earlier = pq.read_table(f"{folder}/earlier_lines.parquet").to_pylist()
    latest = defaultdict(lambda: datetime.min)
    for row in earlier:
        latest[row["src_file"]] = max(latest[row["src_file"]], row["landed_at"].replace(tzinfo=None))
    earlier = [r for r in earlier if r["landed_at"].replace(tzinfo=None) == latest[r["src_file"]]]
    current = [r for t in ("export_lines", "import_lines") for r in pq.read_table(f"{folder}/{t}.parquet").to_pylist()]
    for rows in (earlier, current):
        months = defaultdict(Counter)
        for row in rows:
            values = tuple(comparable(row.get(c)) if c in names[8:] else row.get(c) for c in names)
            months[row["src_file"], row["co_mes"]][values] += 1
        sides.append(months)
    before, now = sides
    expected = {
        key: (before[key].total(), now[key].total(), before[key] != now[key]) for key in before.keys() | now.keys()
    }
    found = reports.fact_file_revision_diff(spark, folder).collect()
    assert {(r.src_file, r.co_mes): (r.lines_before, r.lines_now, r.changed) for r in found} == expected


def test_backfill_stores_good_lines_quarantines_the_rest_and_repeats_safely(spark, scratch):
    lines = {EXPORT: spark.createDataFrame(
        [line(1), line(1), line(2, fob="oops"), line(1, year="2022", src="EXP_2022.csv", fob="n/d"),
         line(1, year="2021", src="EXP_2021.csv")], raw_line_schema(EXPORT))}
    good = EXPECTED_HEADER[EXPORT]
    landed = spark.createDataFrame(
        [("EXP_2023.csv", good), ("EXP_2022.csv", good), ("EXP_2021.csv", "<html>")], "file_name string, header string"
    )
    warehouse = Warehouse(f"{scratch}/warehouse")

    def run():
        report = backfill_fact_years(spark, lines, landed, warehouse, [2020, 2021, 2022, 2023]).collect()
        stored = read_fact_table(spark, warehouse.fact_path(EXPORT), EXPORT).collect()
        bad = read_quarantine(spark, warehouse.quarantine_path(EXPORT), EXPORT).collect()
        return (
            [(r.co_ano, r.loaded, r.source_rows, r.stored_after, r.quarantined) for r in report],
            [(r.co_ano, r.vl_fob) for r in stored],
            sorted((r.src_file, r.line_no, r.vl_fob, r.bad_column) for r in bad),
        )

    first = run()
    assert first == (
        [(2020, False, 0, 0, 0), (2021, False, 1, 0, 0), (2022, True, 1, 0, 1), (2023, True, 3, 2, 1)],
        [(2023, Decimal("10.5"))] * 2,
        [("EXP_2022.csv", 1, "n/d", "vl_fob"), ("EXP_2023.csv", 2, "oops", "vl_fob")],
    )
    assert run() == first
    # A file that has been corrected leaves the quarantine; the other file's lines stay.
    lines[EXPORT] = spark.createDataFrame([line(1)], raw_line_schema(EXPORT))
    backfill_fact_years(spark, lines, landed, warehouse, [2023])
    bad = read_quarantine(spark, warehouse.quarantine_path(EXPORT), EXPORT).collect()
    assert [r.src_file for r in bad] == ["EXP_2022.csv"]


def test_clusters_break_ties_by_number_and_keep_empty_centres():
    points = np.array([[0.0], [1.0], [2.0]])
    chosen, distances, centres = cluster(points, np.array([[0.0], [2.0], [9.0]]))
    assert chosen.tolist() == [0, 0, 1] and distances.tolist() == [0.5, 0.5, 0.0]
    assert centres.tolist() == [[0.5], [2.0], [9.0]]


def test_partner_segments(spark):
    rows = [("001", "E", "0101", 90), ("001", "I", "0201", 10), ("002", "E", "0301", 50), ("003", "E", "0102", 5),
            ("004", "E", "0102", 0), (None, "E", "0102", 7), ("005", "E", None, 7)]
    facts = spark.createDataFrame(
        [(p, f, n, Decimal(v)) for p, f, n, v in rows], "co_pais string, movimentacao string, co_ncm string, vl_fob decimal(18,4)"
    )
    found = {r.co_pais: tuple(r)[1:] for r in partner_cluster_profiles(facts, segments=2).collect()}
    half = round(float(np.hypot(0.05, 0.05)), 6)
    assert found == {"001": (1, half, 2, "01"), "003": (1, half, 2, "01"), "002": (2, 0.0, 1, "03")}
    assert partner_cluster_profiles(facts.limit(0)).count() == 0
