"""Refresh a warehouse straight from the files of a landing folder."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeload.config import configure
from tradeload.plans.refresh import check_headers, check_lookups, refresh_facts, refresh_lookups
from tradeload.plans.warehouse import FACT_TABLES, Warehouse, read_fact_table
from tradeload.schema import CLOSED_YEARS, LOOKUPS, OPEN_YEARS, fact_file_name
from tradeload.sources.fact_csv import read_headers, scan_fact_csv


def read_lookup_files(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """``file_name, body`` of the nine lookup files; they are small catalogues."""
    paths = [f"{folder}/{file_name}" for file_name, _ in LOOKUPS.values()]
    files = spark.read.format("binaryFile").load(paths)
    return files.select(F.col("_metadata.file_name").alias("file_name"), F.decode("content", encoding).alias("body"))


def refresh_from_folder(spark: SparkSession, folder: str, warehouse: Warehouse,
                        closed_years: Iterable[int] = CLOSED_YEARS, open_years: Iterable[int] = OPEN_YEARS,
                        encoding: str = "ISO-8859-1") -> DataFrame:
    """Refresh exports, imports and the lookups from one folder's yearly and lookup files.

    A missing file, a wrong header or a missing lookup column fails the job
    before anything is written, a refused line before its table is changed.
    Returns ``table_name, row_count`` of the lookups.
    """
    configure(spark)
    closed_years, open_years = tuple(closed_years), tuple(open_years)
    years = closed_years + open_years
    paths = {flow: [f"{folder}/{fact_file_name(flow, year)}" for year in years] for flow in FACT_TABLES}
    landed = {flow: read_headers(spark, paths[flow]).withColumnRenamed("src_file", "file_name") for flow in paths}
    for flow in paths:
        check_headers(landed[flow], flow, years)
    lookup_files = read_lookup_files(spark, folder, encoding)
    check_lookups(lookup_files)
    for flow in paths:
        lines = scan_fact_csv(spark, paths[flow], flow, encoding)
        refresh_facts(spark, flow, lines, landed[flow], warehouse, closed_years, open_years, False)
    return refresh_lookups(spark, lookup_files, warehouse)


def warehouse_contents(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Rows, characters of text and FOB value of every table, facts by year, to compare two loads."""

    def measured(table: DataFrame, name: str, year: Column, fob: Column) -> DataFrame:
        texts = [F.coalesce(F.length(c), F.lit(0)) for c, kind in table.dtypes if kind == "string"]
        sized = table.select(year.cast("smallint").alias("co_ano"), sum(texts).alias("chars"), fob.alias("fob"))
        return sized.groupBy("co_ano").agg(
            F.count("*").alias("row_count"), F.sum("chars").alias("text_chars"), F.sum("fob").cast("decimal(28,4)").alias("fob")
        ).select(F.lit(name).alias("table_name"), "*")

    none = F.lit(None)
    found = [
        measured(read_fact_table(spark, warehouse.fact_path(flow), flow), name, F.col("co_ano"), F.col("vl_fob"))
        for flow, name in FACT_TABLES.items()
    ]
    found += [measured(spark.read.parquet(warehouse.path(name)), name, none, none.cast("decimal(18,4)")) for name in LOOKUPS]
    return reduce(DataFrame.union, found)
