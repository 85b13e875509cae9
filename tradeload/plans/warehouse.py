"""The warehouse: a folder of Parquet tables and the writes that change them.

Fact tables are partitioned by ``co_ano`` and then ``co_mes``.  Replacing months
or years overwrites only their partitions (dynamic partition overwrite), so the
files of all others, and rows without a year, are never touched.  A failing write
commits nothing, which keeps the old rows.  Lookup and marker tables are replaced
whole.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tradeload.schema import EXPORT, IMPORT, MARKER_SCHEMA, STORED_COLUMNS, raw_line_schema, stored_schema

FACT_TABLES = {EXPORT: "stored_exports", IMPORT: "stored_imports"}
FACT_PARTITIONS = ("co_ano", "co_mes")
MARKER_TABLE = "load_markers"


class Warehouse:
    """Locations of the warehouse tables under one root folder (any Hadoop path)."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def fact_path(self, flow: str) -> str:
        return self.path(FACT_TABLES[flow])

    def quarantine_path(self, flow: str) -> str:
        return self.path(f"quarantine_{FACT_TABLES[flow]}")

    def marker_path(self) -> str:
        return self.path(MARKER_TABLE)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, on any file system Spark can read.

    With a schema given, Spark resolves the path without reading files, and
    a missing path raises ``PATH_NOT_FOUND``.
    """
    try:
        spark.read.schema("_probe int").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise
    return True


def create_fact_table(spark: SparkSession, path: str, flow: str) -> None:
    """Create the typed fact table, partitioned by year and month, if absent; keep existing rows."""
    if table_exists(spark, path):
        return
    empty = spark.createDataFrame([], stored_schema(flow))
    empty.write.mode("ignore").partitionBy(*FACT_PARTITIONS).parquet(path)


def read_fact_table(spark: SparkSession, path: str, flow: str) -> DataFrame:
    """Read a fact table with its declared types, columns in DDL order.

    The partition columns keep their types (and ``01`` its zero) only when the
    schema is given, and then move to the end, hence the final ``select``.
    """
    return spark.read.schema(stored_schema(flow)).parquet(path).select(*STORED_COLUMNS[flow])


def data_files(spark: SparkSession, path: str, schema: StructType) -> list[str]:
    """The data files of a table, from the file listing alone."""
    return sorted(map(unquote, spark.read.schema(schema).parquet(path).inputFiles()))


def year_files(spark: SparkSession, path: str, flow: str, years: Iterable[int]) -> dict[int, list[str]]:
    """The data files of each listed year of a fact table."""
    files: dict[int, list[str]] = {int(year): [] for year in years}
    for file in data_files(spark, path, stored_schema(flow)):
        year = file.rsplit("/co_ano=", 1)[-1].split("/")[0]
        if year.isdigit() and int(year) in files:
            files[int(year)].append(file)
    return files


def empty_partitions(spark: SparkSession, files: Iterable[str], schema: StructType, partitions: Iterable[str]) -> None:
    """Leave no rows in the partitions that hold ``files``."""
    empty = spark.createDataFrame([], schema).drop(*partitions)
    for folder in sorted({file.rpartition("/")[0] for file in files}):
        empty.write.mode("overwrite").parquet(folder)


def delete_year(spark: SparkSession, path: str, year: int, flow: str) -> None:
    """Empty one year of a fact table."""
    empty_partitions(spark, year_files(spark, path, flow, [year])[int(year)], stored_schema(flow), FACT_PARTITIONS)


def replace_partitions(df: DataFrame, path: str, partitions: Iterable[str]) -> None:
    """Overwrite exactly the partitions that ``df`` has rows for, in one job that commits nothing on failure.

    Dynamic partition overwrite is set on the writer so that it applies even
    when the session default is static.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def replace_months(df: DataFrame, path: str) -> None:
    """Overwrite exactly the months present in ``df``."""
    replace_partitions(df, path, FACT_PARTITIONS)


def replace_years(spark: SparkSession, df: DataFrame, path: str, flow: str, years: Iterable[int]) -> None:
    """Replace the listed years by the rows in ``df``, which has no others.

    The rows are written first, so a refused file leaves every stored year as it
    was.  Then the months that the listed years no longer have are emptied: those
    whose files are still the old ones.  A run stopped in between leaves such
    months until the next one.
    """
    before = year_files(spark, path, flow, years)
    replace_months(df, path)
    after = year_files(spark, path, flow, years)
    old = [file for year, files in after.items() for file in set(files).intersection(before[year])]
    empty_partitions(spark, old, stored_schema(flow), FACT_PARTITIONS)


def replace_partitioned_table(df: DataFrame, path: str, partitions: Iterable[str]) -> None:
    """Replace all rows of a table; a failing write leaves the earlier ones in place."""
    spark, partitions = df.sparkSession, tuple(partitions)
    before = data_files(spark, path, df.schema) if table_exists(spark, path) else []
    replace_partitions(df, path, partitions)
    old = set(before).intersection(data_files(spark, path, df.schema))
    empty_partitions(spark, old, df.schema, partitions)


def append_facts(df: DataFrame, path: str) -> None:
    """Append rows to a fact table in one job, without deduplication."""
    df.write.mode("append").partitionBy(*FACT_PARTITIONS).parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def replace_quarantine(df: DataFrame, path: str) -> None:
    """Replace a whole quarantine table, which keeps the lines of each file in a partition."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("src_file").parquet(path)


def read_quarantine(spark: SparkSession, path: str, flow: str) -> DataFrame:
    """A quarantine table: the raw lines of the flow's files with ``bad_column``."""
    schema = raw_line_schema(flow).add("bad_column", "string")
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def quarantined_parts(spark: SparkSession, path: str, schema: StructType) -> dict[str, set[str]]:
    """The parts of a quarantine table by the landed file they belong to; none if there is no table."""
    parts: dict[str, set[str]] = {}
    if table_exists(spark, path):
        for part in map(unquote, spark.read.schema(schema).parquet(path).inputFiles()):
            parts.setdefault(part.rsplit("/src_file=", 1)[-1].split("/")[0], set()).add(part)
    return parts


def replace_quarantined_files(spark: SparkSession, df: DataFrame, path: str, flow: str, files: Iterable[str]) -> None:
    """Replace the quarantined lines of ``files`` by those in ``df``; other files keep theirs."""
    schema = raw_line_schema(flow).add("bad_column", "string")
    before = quarantined_parts(spark, path, schema)
    df.select(*schema.names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "src_file"
    ).parquet(path)
    # A file without refused lines still has its old parts.
    for name in sorted(set(files)):
        if before.get(name) and before[name] == quarantined_parts(spark, path, schema).get(name):
            spark.createDataFrame([], schema).drop("src_file").write.mode("overwrite").parquet(f"{path}/src_file={name}")


def read_marker(spark: SparkSession, path: str) -> DataFrame | None:
    if not table_exists(spark, path):
        return None
    return spark.read.schema(MARKER_SCHEMA).parquet(path)


def replace_marker(spark: SparkSession, marker: DataFrame, path: str) -> None:
    """Replace the marker table with exactly one row of stamp and load time.

    Parquet has no primary key; the single row and the non-null, bounded
    text are checked before anything is written.
    """
    from tradeload.schema import MARKER_TEXT_LIMIT

    rows = marker.select(*[f.name for f in MARKER_SCHEMA.fields]).collect()
    if len(rows) != 1:
        raise ValueError(f"a marker is exactly one row, got {len(rows)}")
    for value in rows[0]:
        if value is None or len(value) > MARKER_TEXT_LIMIT:
            raise ValueError(f"marker values must be non-null and at most {MARKER_TEXT_LIMIT} characters")
    spark.createDataFrame(rows, MARKER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
