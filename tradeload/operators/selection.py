"""Exact rank selection per group without gathering a group in one place.

``percentile`` collects every value of a group into one aggregation buffer,
which fails for a product or partner holding a large share of the lines.
Here equal values are counted first and the distinct ones range-sorted by group
and value, so a large group lies in many ranges and a repeated value is one row.
The rows per range tell in which range a rank lies and how many rows are before
it; only that range is then counted through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeload.config import join_keys, written


def _range_sorted(rows: DataFrame, group: list[str], value: str, ranges: int | None) -> DataFrame:
    """The distinct values of every group with their count ``_n`` and their ``_range``, in order."""
    counted, order = rows.groupBy(*group, value).agg(F.count("*").alias("_n")), [*group, value]
    spread = counted.repartitionByRange(ranges, *order) if ranges else counted.repartitionByRange(*order)
    return written(spread.withColumn("_range", F.spark_partition_id()))


def _range_starts(ordered: DataFrame, group: list[str]) -> DataFrame:
    """Per group and range, its rows ``_rows``, those in ranges before it, and the group's ``n``."""
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return ordered.groupBy(*group, "_range").agg(F.sum("_n").alias("_rows")).select(
        "*", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(whole).alias("n")
    )


def _placed(ordered: DataFrame, ranges: DataFrame, group: list[str], value: str) -> DataFrame:
    """Add to the values in ``ranges`` how many rows of the group are ``below`` and ``_upto`` them."""
    within = Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("_before") + F.sum("_n").over(within)
    return join_keys(ordered, ranges, [*group, "_range"]).select("*", (upto - F.col("_n")).alias("below"), upto.alias("_upto"))


def select_ranks(rows: DataFrame, group: list[str], value: str, targets: DataFrame, ranges: int | None = None) -> DataFrame:
    """The value at each target rank: ``group, k, <value>, below``.

    ``rows`` holds ``group`` columns and a numeric, non-null ``value``;
    ``targets`` holds ``group`` columns and ``k``, a rank from 1 to the
    group's row count.  ``below`` counts the group's rows with a smaller value.
    ``ranges`` sets how many ranges the values are sorted into.
    """
    ordered = _range_sorted(rows, group, value, ranges)
    starts, place = _range_starts(ordered, group), F.col("k") - F.col("_before")
    located = written(
        join_keys(targets.select(*group, "k"), starts, group).where((place > 0) & (place <= F.col("_rows")))
        .select(*group, "_range", "_before", "k")
    )
    placed = _placed(ordered, located.drop("k").distinct(), group, value).drop("_before")
    found = join_keys(placed, located.drop("_before"), [*group, "_range"])
    return found.where((F.col("k") > F.col("below")) & (F.col("k") <= F.col("_upto"))).select(*group, "k", value, "below")


def exact_median(rows: DataFrame, group: list[str], value: str, ranges: int | None = None) -> DataFrame:
    """``group, n, median``: the middle value, or the mean of the two middle values."""
    ordered = _range_sorted(rows, group, value, ranges)
    middles = F.expr("(n + 1) div 2"), F.expr("(n + 2) div 2")
    start, end = F.col("_before"), F.col("_before") + F.col("_rows")
    starts = _range_starts(ordered, group).where((middles[1] > start) & (middles[0] <= end))
    placed = _placed(ordered, starts, group, value)
    at = [F.max(F.when((k > F.col("below")) & (k <= F.col("_upto")), F.col(value))) for k in middles]
    return placed.groupBy(*group, "n").agg(((at[0] + at[1]) / 2).alias("median"))
