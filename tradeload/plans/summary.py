"""A trade summary that is kept current as files land.

The summary has a row per flow, year, month, partner and product, and notes when
each row's figures last changed.  It is partitioned by flow, year and month, and a
landing rewrites only the months in which it changes something.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeload.config import configure, join_keys, materialize
from tradeload.functions.codes import file_year
from tradeload.operators.landings import landed_facts, total
from tradeload.plans.warehouse import Warehouse, replace_partitions, table_exists

SUMMARY_TABLE, APPLIED_TABLE = "trade_summary", "trade_summary_landings"
MONTH = ("movimentacao", "co_ano", "co_mes")
KEYS = (*MONTH, "co_pais", "co_ncm")
FIGURES = {"lines": "bigint", "fob": "decimal(28,4)", "kg": "decimal(28,4)"}
SUMMARY_SCHEMA = (
    "movimentacao string, co_ano smallint, co_mes string, co_pais string, co_ncm string, "
    "lines bigint, fob decimal(28,4), kg decimal(28,4), changed_at timestamp"
)
APPLIED_SCHEMA = "src_file string, landed_at timestamp"


def read_summary(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The summary as it is now, without rows before the first landing."""
    path = warehouse.path(SUMMARY_TABLE)
    if not table_exists(spark, path):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).select(*KEYS, *FIGURES, "changed_at")


def _updated(summary: DataFrame, landing: DataFrame) -> DataFrame:
    """Rows of both sides with the landing's figures, their ``changed_at``, and whether they changed.

    ``landing`` has the landing's conforming facts with ``landed_at`` and ``summary`` the
    rows of the same files.  Null codes are values of their own.
    """
    now = landing.groupBy(*KEYS).agg(
        F.count("*").alias("lines"), total(F.col("vl_fob")).alias("fob"), total(F.col("kg_liquido")).alias("kg")
    )
    none = {f"_old_{name}": F.lit(None).cast(kind) for name, kind in FIGURES.items()}
    now = now.withColumns(none | {"_old_at": F.lit(None).cast("timestamp")})
    old = summary.select(
        *KEYS, *[F.lit(0).cast(kind).alias(name) for name, kind in FIGURES.items()],
        *[F.col(name).alias(f"_old_{name}") for name in FIGURES], F.col("changed_at").alias("_old_at"),
    )
    both = now.union(old).groupBy(*KEYS).agg(
        *[F.max_by(name, F.col("_old_at").isNull()).cast(kind).alias(name) for name, kind in FIGURES.items()],
        *[F.max(f"_old_{name}").alias(f"_old_{name}") for name in FIGURES], F.max("_old_at").alias("_old_at"),
    )
    same = F.lit(True)
    for name in FIGURES:
        same = same & F.col(name).eqNullSafe(F.col(f"_old_{name}"))
    return both.select(*KEYS, *FIGURES, "_old_at", (~same).alias("_changed"))


def maintain_trade_summary(spark: SparkSession, lines: dict[str, DataFrame], earlier_lines: DataFrame, landed: DataFrame,
                           warehouse: Warehouse) -> DataFrame:
    """Apply all landings that the summary doesn't have yet, in order of arrival; returns the summary.

    Each landing replaces what its file said before.  Combinations that it lacks
    stay, with zeros.  Landings older than the last one applied for their file are
    left out, so running this again changes nothing.
    """
    configure(spark)
    facts = landed_facts(lines, earlier_lines, landed)
    path, applied_path = warehouse.path(SUMMARY_TABLE), warehouse.path(APPLIED_TABLE)
    year = file_year(F.col("src_file")).cast("smallint").alias("year")
    arrived = facts.select("src_file", "movimentacao", year, "landed_at").distinct()
    if table_exists(spark, applied_path):
        applied = spark.read.schema(APPLIED_SCHEMA).parquet(applied_path).withColumnRenamed("landed_at", "last")
        arrived = arrived.join(applied, "src_file", "left").where(F.col("last").isNull() | (F.col("landed_at") > F.col("last")))
    # A row per landing.
    landings: dict[int, list] = {}
    for row in arrived.withColumn("at", F.unix_micros("landed_at")).collect():
        landings.setdefault(row["at"], []).append(row)
    for at, files in sorted(landings.items()):
        arrival, names = F.timestamp_micros(F.lit(at)), [f["src_file"] for f in files]
        landing = facts.where("conforms").where(F.col("src_file").isin(names) & (F.col("landed_at") == arrival))
        summary = read_summary(spark, warehouse)
        own = reduce(or_, [(F.col("movimentacao") == f["movimentacao"]) & (F.col("co_ano") == f["year"]) for f in files])
        rows = materialize(_updated(summary.where(own), landing))
        changed_at = F.when(F.col("_changed"), arrival).otherwise(F.col("_old_at")).alias("changed_at")
        months = rows.where("_changed").select(*MONTH).distinct()
        touched = join_keys(rows, months, MONTH, "left_semi").select(*KEYS, *FIGURES, changed_at)
        # Few files per month, however many tasks computed its rows.
        replace_partitions(touched.hint("rebalance", *MONTH), path, MONTH)
        done = spark.createDataFrame([(name,) for name in names], "src_file string").withColumn("landed_at", arrival)
        replace_partitions(done.coalesce(1), applied_path, ["src_file"])
    return read_summary(spark, warehouse)
