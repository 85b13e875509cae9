"""Refreshing years whose content changed, told by fingerprints saved with each load.

A fingerprint is the row count of a year and two sums of row hashes.  It also
notes which data files it describes.  If a year's files are others by now, since
another job wrote them or a run stopped half-way, the fingerprint is taken anew
from the stored rows; otherwise they aren't read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeload.config import configure
from tradeload.functions.codes import file_year
from tradeload.operators.facts import bad_column, conform_facts, typed_columns
from tradeload.operators.revisions import content_sums
from tradeload.plans.refresh import LoadRefused, check_headers
from tradeload.plans.warehouse import (
    Warehouse,
    create_fact_table,
    read_fact_table,
    replace_partitions,
    replace_years,
    table_exists,
    year_files,
)
from tradeload.schema import CLOSED_YEARS, OPEN_YEARS, fact_file_name

FINGERPRINT_TABLE = "year_fingerprints"
FINGERPRINT_SCHEMA = (
    "movimentacao string, co_ano smallint, row_count bigint, first_sum decimal(38,0), second_sum decimal(38,0), files string"
)
PLAN_SCHEMA = (
    "movimentacao string, co_ano smallint, source_rows bigint, stored_rows bigint, revised boolean, reload boolean"
)
NO_ROWS = (0, None, None)


def _digest(files: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()


def save_fingerprints(spark: SparkSession, warehouse: Warehouse, flow: str, contents: dict[int, tuple]) -> None:
    """Save what each year holds now, together with the files that hold it."""
    files = year_files(spark, warehouse.fact_path(flow), flow, contents)
    rows = [(flow, year, *content, _digest(files[year])) for year, content in contents.items()]
    if rows:
        table = spark.createDataFrame(rows, FINGERPRINT_SCHEMA).coalesce(1)
        replace_partitions(table, warehouse.path(FINGERPRINT_TABLE), ("movimentacao", "co_ano"))


def stored_contents(spark: SparkSession, warehouse: Warehouse, flow: str, years: Iterable[int]) -> dict[int, tuple]:
    """Row count and hash sums of each listed stored year.

    Stored rows are read only for years without a fingerprint of their files.
    """
    years, path = list(years), warehouse.path(FINGERPRINT_TABLE)
    files = year_files(spark, warehouse.fact_path(flow), flow, years)
    found = {}
    if table_exists(spark, path):
        saved = spark.read.schema(FINGERPRINT_SCHEMA).parquet(path)
        for row in saved.where((F.col("movimentacao") == flow) & F.col("co_ano").isin(years)).collect():
            if row["files"] == _digest(files[row["co_ano"]]):
                found[row["co_ano"]] = (row["row_count"], row["first_sum"], row["second_sum"])
    unknown = [year for year in years if year not in found]
    if unknown:
        facts = read_fact_table(spark, warehouse.fact_path(flow), flow).where(F.col("co_ano").isin(unknown))
        read = {row["co_ano"]: tuple(row)[1:] for row in facts.groupBy("co_ano").agg(*content_sums(flow)).collect()}
        found |= {year: read.get(year, NO_ROWS) for year in unknown}
    return found


def source_contents(lines: DataFrame, flow: str, years: Iterable[int]) -> dict[int, tuple]:
    """Row count and hash sums of each listed year's file, typed as they would be stored; refuses bad lines."""
    files = [fact_file_name(flow, year) for year in years]
    year, bad = file_year(F.col("src_file")).cast("smallint").alias("_year"), bad_column(flow).alias("_bad")
    typed = lines.where(F.col("src_file").isin(files)).select(year, bad, *typed_columns(flow))
    found = typed.groupBy("_year").agg(*content_sums(flow), F.min("_bad").alias("bad")).collect()
    for row in found:
        if row["bad"]:
            raise LoadRefused(f"{fact_file_name(flow, row['_year'])}: a line has an unusable {row['bad']}")
    return {year: NO_ROWS for year in years} | {row["_year"]: tuple(row)[1:4] for row in found}


def refresh_revised_years(spark: SparkSession, lines: dict[str, DataFrame], landed: DataFrame, warehouse: Warehouse,
                          closed_years: Iterable[int] = CLOSED_YEARS, open_years: Iterable[int] = OPEN_YEARS,
                          force: bool = False) -> DataFrame:
    """Reload each flow's open years, and its closed years whose file says something else than the stored rows.

    Unlike a refresh by row counts, this finds a closed year that the publisher
    revised without adding or removing lines.  Every header and line of all
    flows is checked before anything is written.  Returns one row per flow and
    year: the counts and ``revised`` before the run, and ``reload``.
    """
    configure(spark)
    closed_years, open_years = list(closed_years), list(open_years)
    years = closed_years + open_years
    for flow in lines:
        check_headers(landed, flow, years)
    sources = {flow: source_contents(lines[flow], flow, years) for flow in lines}
    report = []
    for flow, source in sources.items():
        path = warehouse.fact_path(flow)
        create_fact_table(spark, path, flow)
        stored = stored_contents(spark, warehouse, flow, years)
        revised = {year: source[year] != stored[year] for year in years}
        reload = [year for year in years if year in open_years or force or revised[year]]
        if reload:
            files = [fact_file_name(flow, year) for year in reload]
            replace_years(spark, conform_facts(lines[flow].where(F.col("src_file").isin(files)), flow), path, flow, reload)
        save_fingerprints(spark, warehouse, flow, stored | {y: source[y] for y in reload})
        report += [(flow, y, source[y][0], stored[y][0], revised[y], y in reload) for y in years]
    return spark.createDataFrame(report, PLAN_SCHEMA)
