"""Publishing the warehouse to a relational database over JDBC.

New rows are first written to a loading table beside the target, by many tasks
in batches.  The database then deletes the rows they replace and copies the new
ones over in one transaction.  So a failure at any point leaves the target as it
was, and rows of other years are never read or rewritten.  The result is verified
by counting rows back per table and year.

This needs a database reachable by the job; none is started here.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeload.plans.warehouse import Warehouse, read_fact_table
from tradeload.schema import CODE_LENGTHS, EXPORT, IMPORT, LOOKUPS, MEASURES

FACT_TARGETS = {EXPORT: "tbl_exportacao", IMPORT: "tbl_importacao"}


def fact_column_types(flow: str) -> str:
    """The target DDL: year as smallint, codes as bounded varchar, measures decimal(18,4)."""
    cols = ["co_ano SMALLINT"] + [f"{c} VARCHAR({n})" for c, n in CODE_LENGTHS.items()]
    cols += [f"{m} DECIMAL(18,4)" for m in MEASURES[flow]] + ["movimentacao VARCHAR(10)"]
    return ", ".join(cols)


def _read(spark: SparkSession, url: str, props: dict, query: str) -> DataFrame:
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**props).load()


def write_jdbc(df: DataFrame, url: str, table: str, props: dict, mode: str, column_types: str | None = None,
               batch_size: int = 10_000, partitions: int = 8) -> None:
    """Write rows to a database table from ``partitions`` tasks in batches."""
    writer = (
        df.repartition(partitions).write.format("jdbc").mode(mode)
        .option("url", url).option("dbtable", table).option("batchsize", batch_size).option("numPartitions", partitions)
        .options(**props)
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def replacement_statements(target: str, loading: str, columns: Iterable[str], years: Iterable[int] | None) -> list[str]:
    """SQL that replaces the listed years of ``target``, or all its rows, by those of ``loading``."""
    names = ", ".join(columns)
    listed = "" if years is None else f" WHERE co_ano IN ({', '.join(str(int(y)) for y in years)})"
    return [f"DELETE FROM {target}{listed}", f"INSERT INTO {target} ({names}) SELECT {names} FROM {loading}"]


def _connect(spark: SparkSession, url: str, properties: dict):
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.Properties()
    for key, value in properties.items():
        settings.setProperty(key, str(value))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, settings)


def run_together(connection, statements: Iterable[str]) -> None:
    """Run statements in one transaction: all of them take effect, or none."""
    connection.setAutoCommit(False)
    try:
        for statement in statements:
            connection.createStatement().executeUpdate(statement)
        connection.commit()
    except Exception:
        connection.rollback()
        raise


def replace_rows(spark: SparkSession, df: DataFrame, url: str, target: str, properties: dict,
                 years: Iterable[int] | None = None, column_types: str | None = None, **sizes: int) -> None:
    """Replace the listed years of a database table, or all its rows, by those in ``df``."""
    if not table_exists(spark, url, target, properties):  # any other error stops the job before it writes
        write_jdbc(df.limit(0), url, target, properties, "append", column_types, **sizes)
    loading = f"{target}_loading"
    write_jdbc(df, url, loading, properties, "overwrite", column_types, **sizes)
    connection = _connect(spark, url, properties)
    try:
        run_together(connection, replacement_statements(target, loading, df.columns, years))
    finally:
        connection.close()


def table_exists(spark: SparkSession, url: str, table: str, properties: dict) -> bool:
    """Whether the database's own catalogue lists the table; errors are passed on."""
    connection = _connect(spark, url, properties)
    try:
        found = connection.getMetaData().getTables(None, None, "%", None)
        while found.next():
            if found.getString("TABLE_NAME").lower() == table.lower():
                return True
        return False
    finally:
        connection.close()


def publish_to_database(spark: SparkSession, warehouse: Warehouse, url: str, properties: dict,
                        years: Iterable[int] = (2022, 2023), batch_size: int = 10_000,
                        partitions: int = 8) -> DataFrame:
    """Replace the listed years of both fact tables and the nine lookup tables.

    Returns ``table_name, co_ano, row_count`` read back from the database
    (``co_ano`` null for lookups).
    """
    years = sorted(int(y) for y in years)
    sizes = {"batch_size": batch_size, "partitions": partitions}
    counts = []
    for flow, target in FACT_TARGETS.items():
        fresh = read_fact_table(spark, warehouse.fact_path(flow), flow).where(F.col("co_ano").isin(years))
        replace_rows(spark, fresh, url, target, properties, years, fact_column_types(flow), **sizes)
        back = _read(spark, url, properties, f"SELECT co_ano, COUNT(*) AS row_count FROM {target} GROUP BY co_ano")
        counts.append(back.select(F.lit(target).alias("table_name"), F.col("co_ano").cast("smallint"),
                                  F.col("row_count").cast("long")))
    for name in LOOKUPS:
        table = spark.read.parquet(warehouse.path(name))
        replace_rows(spark, table, url, name, properties, **sizes)
        back = _read(spark, url, properties, f"SELECT COUNT(*) AS row_count FROM {name}")
        counts.append(back.select(F.lit(name).alias("table_name"), F.lit(None).cast("smallint").alias("co_ano"),
                                  F.col("row_count").cast("long")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
