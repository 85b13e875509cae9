"""Which months of a yearly file changed since the file landed before.

Both landings are reduced to one row per file and month in a single
aggregation.  Their lines are compared through sums of line hashes, which don't
depend on the order of lines, so no line is shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeload.functions.measures import parse_measure
from tradeload.schema import CODE_COLUMNS, IMPORT_MEASURES, MEASURES


def row_hash(fields: Iterable[Column], seed: int) -> Column:
    """A hash of several fields whose sums fit a decimal; null differs from any value."""
    return F.xxhash64(F.lit(seed), *[part for field in fields for part in (field.isNull(), field)]).cast("decimal(20,0)")


def _line_hash(seed: int) -> Column:
    """A hash of a raw line's fields; equal decimals count as equal."""
    fields = [F.col(c) for c in ("co_ano", *CODE_COLUMNS)]
    fields += [F.coalesce(parse_measure(F.col(m)).cast("string"), F.col(m)) for m in IMPORT_MEASURES]
    return row_hash(fields, seed)


def content_sums(flow: str) -> list[Column]:
    """``row_count, first_sum, second_sum`` over typed facts: equal for the same rows in any order.

    Sums of two 64-bit hashes tell contents apart that differ in any value or in
    how often a row occurs.
    """
    fields = [F.col("co_ano").cast("smallint"), *map(F.col, CODE_COLUMNS), *map(F.col, MEASURES[flow])]
    sums = [F.sum(row_hash(fields, seed)).cast("decimal(38,0)") for seed in (1, 2)]
    return [F.count("*").alias("row_count"), sums[0].alias("first_sum"), sums[1].alias("second_sum")]


def latest_landing(earlier_lines: DataFrame) -> DataFrame:
    """The lines of every file's latest landing in ``earlier_lines``.

    There are few files and some hold most lines, so the lines stay where they
    are and the list of latest landings, one row per file, goes to them.
    """
    latest = earlier_lines.groupBy("src_file").agg(F.max("landed_at").alias("landed_at"))
    return earlier_lines.join(F.broadcast(latest), ["src_file", "landed_at"])


def fact_file_revision_diff(export_lines: DataFrame, import_lines: DataFrame, earlier_lines: DataFrame) -> DataFrame:
    """Per file and month: lines and FOB value of the last landing and of this one, and ``changed``.

    A month is unchanged when both landings hold the same lines equally often,
    wherever they stand in the file.  Lines are compared by two 64-bit hashes.
    """
    exports = export_lines.withColumns({m: F.lit(None).cast("string") for m in ("vl_frete", "vl_seguro")})
    columns = ["src_file", "co_ano", *CODE_COLUMNS, *IMPORT_MEASURES]
    now = exports.select(*columns).union(import_lines.select(*columns)).withColumn("side", F.lit(1))
    before = latest_landing(earlier_lines).select(*columns).withColumn("side", F.lit(-1))
    lines = now.union(before).select(
        "src_file", "co_mes", "side", parse_measure(F.col("vl_fob")).alias("fob"),
        _line_hash(1).alias("first"), _line_hash(2).alias("second"),
    )
    is_now, is_before = F.col("side") == 1, F.col("side") == -1
    none = F.lit(0).cast("decimal(28,4)")

    def difference(value: str) -> Column:
        return F.sum(F.when(is_now, F.col(value)).otherwise(-F.col(value)))

    months = lines.groupBy("src_file", "co_mes").agg(
        F.count_if(is_before).alias("lines_before"),
        F.count_if(is_now).alias("lines_now"),
        F.coalesce(F.sum(F.when(is_before, F.col("fob"))), none).alias("fob_before"),
        F.coalesce(F.sum(F.when(is_now, F.col("fob"))), none).alias("fob_now"),
        difference("first").alias("first"),
        difference("second").alias("second"),
    )
    same = (F.col("lines_before") == F.col("lines_now")) & (F.col("first") == 0) & (F.col("second") == 0)
    return months.select("src_file", "co_mes", "lines_before", "lines_now", "fob_before", "fob_now", (~same).alias("changed"))
