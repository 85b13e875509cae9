"""Readers for the landed and stored tables of a warehouse folder.

A folder holds one Parquet table per name (``<base>/<name>.parquet``):
the raw lines of the yearly files (``export_lines``, ``import_lines``), the
landed file headers and lookup bodies (``landed_files``), page fetches
(``publisher_pages``), load markers (``load_markers``) and the stored facts
(``stored_exports``, ``stored_imports``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeload.schema import EXPORT, IMPORT

LINES_TABLE = {EXPORT: "export_lines", IMPORT: "import_lines"}
STORED_TABLE = {EXPORT: "stored_exports", IMPORT: "stored_imports"}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def fact_lines(spark: SparkSession, base: str, flow: str) -> DataFrame:
    return read_table(spark, base, LINES_TABLE[flow])


def stored_facts(spark: SparkSession, base: str, flow: str) -> DataFrame:
    return read_table(spark, base, STORED_TABLE[flow])


def landed_files(spark: SparkSession, base: str) -> DataFrame:
    df = read_table(spark, base, "landed_files")
    return df.withColumn("landed_at", F.col("landed_at").cast("timestamp"))


def publisher_pages(spark: SparkSession, base: str) -> DataFrame:
    """Page fetches; ``fetched_at`` is a UTC instant (read as a session-zone timestamp)."""
    df = read_table(spark, base, "publisher_pages")
    return df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def load_markers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "load_markers")
