"""Exact rank selection, median and sampling, with groups that lie in many ranges."""

from __future__ import annotations

import math
import random
import statistics

from pyspark.sql import functions as F

from tradeload.operators.estimates import stratified_line_sample
from tradeload.operators.selection import _range_sorted, exact_median, select_ranks


def _rows(seed: int = 3):
    rnd = random.Random(seed)
    rows, i = [], 0
    # One hot group, heavy ties, a null group key, and tiny groups.
    for g, n in (("hot", 5000), ("tied", 400), (None, 37), ("one", 1), ("two", 2), ("mid", 129)):
        for _ in range(n):
            i += 1
            v = rnd.choice([1.0, 1.0, 2.5, rnd.random(), round(rnd.gauss(0, 3), 1)]) if g != "tied" else 7.0
            rows.append((g, v, i))
    return rows


def test_median_matches_statistics(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double, t long")
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v", ranges=40).collect()}
    for g in {r[0] for r in rows}:
        vals = [r[1] for r in rows if r[0] == g]
        assert got[g][0] == len(vals)
        assert got[g][1] == statistics.median(vals)


def test_select_ranks_matches_sorting(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "g string, v double, t long")
    targets = spark.createDataFrame(
        [("hot", 1), ("hot", 5000), ("hot", 2500), ("tied", 17), ("mid", 65), (None, 30)], "g string, k long"
    )
    for ranges in (1, 7, 60):
        got = {(r.g, r.k): (r.v, r.below) for r in select_ranks(df, ["g"], "v", targets, ranges).collect()}
        assert len(got) == 6
        for (g, k), (value, below) in got.items():
            ordered = sorted(r[1] for r in rows if r[0] == g)
            assert (value, below) == (ordered[k - 1], ordered.index(value))


def test_a_repeated_value_is_one_row_and_the_rest_spreads(spark):
    # 99.5% of the group have one value; the others lie close below and above it.
    df = spark.range(100_000).select(
        F.lit("g").alias("g"), F.when(F.col("id") % 200 == 0, 5 + (F.col("id") - 50_000) / 1e9).otherwise(5.0).alias("v")
    )
    sizes = _range_sorted(df, ["g"], "v", 10).groupBy("_range").count().collect()
    assert len(sizes) >= 8 and max(r["count"] for r in sizes) < 200
    goals = spark.createDataFrame([("g", 10), ("g", 50_000), ("g", 99_990)], "g string, k long")
    found = {r.k: (r.v, r.below) for r in select_ranks(df, ["g"], "v", goals, 10).collect()}
    ordered = sorted(5 + (i - 50_000) / 1e9 if i % 200 == 0 else 5.0 for i in range(100_000))
    assert found == {k: (ordered[k - 1], ordered.index(ordered[k - 1])) for k in (10, 50_000, 99_990)}


def test_sample_sizes(spark):
    # Made-up file names and months for the test.
    rows = [("F1.csv", i, "01" if i % 3 else None) for i in range(1, 3001)]
    rows += [("F2.csv", i, "02") for i in range(1, 71)]
    df = spark.createDataFrame(rows, "src_file string, line_no long, co_mes string")
    for ranges in (20, 1):
        got = stratified_line_sample(df, 0.01, 42, ranges=ranges).collect()
        sizes = {}
        for r in got:
            sizes[(r.src_file, r.co_mes)] = sizes.get((r.src_file, r.co_mes), 0) + 1
        assert sizes == {("F1.csv", "01"): math.ceil(2000 / 100), ("F1.csv", None): 10, ("F2.csv", "02"): 1}
        assert len({(r.src_file, r.line_no) for r in got}) == len(got)
    small = {(r.src_file, r.line_no) for r in stratified_line_sample(df, 0.01, 42, ranges=20).collect()}
    large = {(r.src_file, r.line_no) for r in stratified_line_sample(df, 0.01, 42, ranges=1).collect()}
    assert small == large
