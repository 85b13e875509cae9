"""Reconciling landed files with the stored fact tables.

Counts decide which years a refresh reloads: a closed year only when its
stored row count differs from its file, an open year always.  Because equal
counts can hide revised values, a multiset comparison of the value rows is
also offered; it is one signed aggregation, not a join of the two sides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeload.functions.codes import file_year
from tradeload.operators.facts import VALUE_COLUMNS
from tradeload.schema import EXPORT, IMPORT, IMPORT_MEASURES, fact_file_name


def source_counts(lines: DataFrame, flow: str, years: Iterable[int]) -> DataFrame:
    """``co_ano, source_rows``: lines of each listed year's file, repeats counted."""
    names = [fact_file_name(flow, y) for y in years]
    return (
        lines.where(F.col("src_file").isin(names))
        .groupBy(file_year(F.col("src_file")).cast("smallint").alias("co_ano"))
        .agg(F.count(F.lit(1)).alias("source_rows"))
    )


def stored_counts(stored: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """``co_ano, stored_rows`` per year of a stored table (all years when None)."""
    if years is not None:
        stored = stored.where(F.col("co_ano").isin(list(years)))
    return stored.groupBy("co_ano").agg(F.count(F.lit(1)).alias("stored_rows"))


def plan_refresh(spark: SparkSession, source: DataFrame, stored: DataFrame, closed_years: Iterable[int],
                 open_years: Iterable[int], force: bool = False) -> DataFrame:
    """``co_ano, source_rows, stored_rows, reload`` for every listed year.

    A year reloads when it is open, when ``force`` is set, or when its counts
    differ.  Missing counts are 0.
    """
    listed = [(int(y), False) for y in closed_years] + [(int(y), True) for y in open_years]
    years = spark.createDataFrame(listed, "co_ano smallint, is_open boolean")
    joined = years.join(source, "co_ano", "left").join(stored, "co_ano", "left")
    src = F.coalesce("source_rows", F.lit(0)).cast("long")
    sto = F.coalesce("stored_rows", F.lit(0)).cast("long")
    reload = F.col("is_open") | F.lit(bool(force)) | (src != sto)
    return joined.select("co_ano", src.alias("source_rows"), sto.alias("stored_rows"), reload.alias("reload"))


def reconcile_counts_all_years(export_lines: DataFrame, import_lines: DataFrame,
                               stored_exports: DataFrame, stored_imports: DataFrame) -> DataFrame:
    """Per flow and every year either side knows: source and stored counts, difference."""
    parts = []
    for flow, lines, stored in ((EXPORT, export_lines, stored_exports), (IMPORT, import_lines, stored_imports)):
        src = lines.groupBy(file_year(F.col("src_file")).cast("smallint").alias("co_ano")).agg(
            F.count(F.lit(1)).alias("source_rows")
        )
        sto = stored_counts(stored)
        # Null years match null years here: stored rows without a year get their own row.
        joined = src.join(sto, src["co_ano"].eqNullSafe(sto["co_ano"]), "full").select(
            F.coalesce(src["co_ano"], sto["co_ano"]).alias("co_ano"),
            F.coalesce("source_rows", F.lit(0)).cast("long").alias("source_rows"),
            F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
        )
        parts.append(joined.select(F.lit(flow).alias("movimentacao"), "*"))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("diff", F.col("source_rows") - F.col("stored_rows"))


def stored_value_rows(stored: DataFrame, flow: str, years: Iterable[int]) -> DataFrame:
    """Stored rows of the listed years in the shared value layout."""
    cols = [F.lit(flow).alias("movimentacao")]
    for c in VALUE_COLUMNS:
        cols.append(F.col(c) if c in stored.columns else F.lit(None).cast("decimal(18,4)").alias(c))
    return stored.where(F.col("co_ano").isin(list(years))).select(*cols)


def signed_value_counts(facts: DataFrame, stored_exports: DataFrame, stored_imports: DataFrame,
                        years: Iterable[int]) -> DataFrame:
    """Per distinct value row: source copies minus stored copies (nulls equal nulls).

    All of ``facts`` counts, lines without a year included; of the stored rows, the listed years.
    """
    years = list(years)
    src = facts.select("movimentacao", *VALUE_COLUMNS, F.lit(1).alias("s"))
    sto = stored_value_rows(stored_exports, EXPORT, years).unionByName(
        stored_value_rows(stored_imports, IMPORT, years)
    ).withColumn("s", F.lit(-1))
    return src.unionByName(sto).groupBy("movimentacao", *VALUE_COLUMNS).agg(F.sum("s").cast("long").alias("delta"))


def source_vs_stored_diff(facts: DataFrame, stored_exports: DataFrame, stored_imports: DataFrame,
                          years: Iterable[int] = (2022, 2023)) -> DataFrame:
    delta = signed_value_counts(facts, stored_exports, stored_imports, years).where(F.col("delta") != 0)
    side = F.when(F.col("delta") > 0, "source_only").otherwise("stored_only")
    return delta.select("movimentacao", side.alias("side"), *VALUE_COLUMNS, F.abs("delta").alias("copies"))


def refresh_impact_summary(spark: SparkSession, facts: DataFrame, stored_exports: DataFrame,
                           stored_imports: DataFrame, years: Iterable[int] = (2022, 2023)) -> DataFrame:
    """What reloading each year would change: rows and value present on one side only.

    From the same signed aggregation as the row-level diff: rows the files
    would add, rows the reload would remove, and the FOB value of each.
    """
    years = [int(y) for y in years]
    delta = signed_value_counts(facts.where(F.col("co_ano").isin(list(years))), stored_exports, stored_imports, years).where(F.col("delta") != 0)
    added = F.when(F.col("delta") > 0, F.col("delta"))
    removed = F.when(F.col("delta") < 0, -F.col("delta"))
    agg = delta.groupBy("movimentacao", "co_ano").agg(
        F.coalesce(F.sum(added), F.lit(0)).cast("long").alias("rows_added"),
        F.coalesce(F.sum(removed), F.lit(0)).cast("long").alias("rows_removed"),
        F.coalesce(F.sum(F.col("vl_fob") * added), F.lit(0)).cast("decimal(38,4)").alias("fob_added"),
        F.coalesce(F.sum(F.col("vl_fob") * removed), F.lit(0)).cast("decimal(38,4)").alias("fob_removed"),
    )
    grid = spark.createDataFrame([(f, y) for f in (EXPORT, IMPORT) for y in years], "movimentacao string, co_ano smallint")
    zero = F.lit(0).cast("decimal(38,4)")
    return grid.join(agg, ["movimentacao", "co_ano"], "left").select(
        "movimentacao", "co_ano",
        F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"),
        F.coalesce("rows_removed", F.lit(0)).cast("long").alias("rows_removed"),
        F.coalesce("fob_added", zero).alias("fob_added"),
        F.coalesce("fob_removed", zero).alias("fob_removed"),
    )


def revised_years(spark: SparkSession, facts: DataFrame, stored_exports: DataFrame, stored_imports: DataFrame,
                  years: Iterable[int] = (2022, 2023)) -> DataFrame:
    """Years whose content changed although their row count did not."""
    years = [int(y) for y in years]
    src = facts.where(F.col("co_ano").isin(years)).groupBy("movimentacao", "co_ano").agg(
        F.count(F.lit(1)).alias("source_rows")
    )
    sto = stored_value_rows(stored_exports, EXPORT, years).unionByName(
        stored_value_rows(stored_imports, IMPORT, years)
    ).groupBy("movimentacao", "co_ano").agg(F.count(F.lit(1)).alias("stored_rows"))
    differing = (
        signed_value_counts(facts.where(F.col("co_ano").isin(list(years))), stored_exports, stored_imports, years)
        .where(F.col("delta") != 0)
        .groupBy("movimentacao", "co_ano")
        .agg(F.count(F.lit(1)).alias("differing"))
    )
    grid = spark.createDataFrame([(f, y) for f in (EXPORT, IMPORT) for y in years], "movimentacao string, co_ano smallint")
    out = grid.join(src, ["movimentacao", "co_ano"], "left").join(sto, ["movimentacao", "co_ano"], "left").join(
        differing, ["movimentacao", "co_ano"], "left"
    )
    same_count = F.coalesce("source_rows", F.lit(0)) == F.coalesce("stored_rows", F.lit(0))
    same_content = F.coalesce("differing", F.lit(0)) == 0
    return out.select(
        "movimentacao",
        "co_ano",
        F.coalesce("source_rows", F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
        same_count.alias("same_count"),
        same_content.alias("same_content"),
        (same_count & ~same_content).alias("missed_revision"),
    )


__all__ = [
    "IMPORT_MEASURES",
    "plan_refresh",
    "reconcile_counts_all_years",
    "revised_years",
    "signed_value_counts",
    "source_counts",
    "source_vs_stored_diff",
    "stored_counts",
    "stored_value_rows",
]
