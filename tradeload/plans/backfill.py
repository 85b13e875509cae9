"""Loading past years whose files hold lines that a refresh refuses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeload.config import configure
from tradeload.functions.codes import file_year
from tradeload.operators.facts import conforming_facts, quarantine_lines
from tradeload.operators.reconcile import source_counts, stored_counts
from tradeload.plans.warehouse import (
    Warehouse,
    create_fact_table,
    read_fact_table,
    read_quarantine,
    replace_quarantined_files,
    replace_years,
)
from tradeload.schema import EXPECTED_HEADER, fact_file_name

BACKFILL_SCHEMA = (
    "movimentacao string, co_ano smallint, loaded boolean, source_rows bigint, "
    "stored_before bigint, stored_after bigint, quarantined bigint"
)


def backfill_fact_years(spark: SparkSession, lines: dict[str, DataFrame], landed: DataFrame, warehouse: Warehouse,
                        years: Iterable[int]) -> DataFrame:
    """Store the usable lines of each flow's listed years and quarantine the others.

    A file that has not landed, or has another header than expected, is
    refused: its stored year and its quarantined lines stay as they are.  Returns
    one row per flow and year that accounts for every line of the file.  Running
    it again changes nothing.
    """
    configure(spark)
    years = sorted({int(y) for y in years})
    names = [fact_file_name(flow, y) for flow in lines for y in years]
    headers = dict(landed.where(F.col("file_name").isin(names)).select("file_name", "header").collect())
    report = []
    for flow, raw in lines.items():
        path, quarantine = warehouse.fact_path(flow), warehouse.quarantine_path(flow)
        create_fact_table(spark, path, flow)
        source = dict(source_counts(raw, flow, years).collect())
        before = dict(stored_counts(read_fact_table(spark, path, flow), years).collect())
        loaded = [y for y in years if headers.get(fact_file_name(flow, y)) == EXPECTED_HEADER[flow]]
        files = [fact_file_name(flow, y) for y in loaded]
        refused = {}
        if loaded:
            chosen = raw.where(F.col("src_file").isin(files))
            replace_quarantined_files(spark, quarantine_lines(chosen, flow), quarantine, flow, files)
            kept = read_quarantine(spark, quarantine, flow).where(F.col("src_file").isin(files))
            refused = dict(kept.groupBy(file_year(F.col("src_file")).cast("smallint")).count().collect())
            replace_years(spark, conforming_facts(chosen, flow), path, flow, loaded)
        after = dict(stored_counts(read_fact_table(spark, path, flow), years).collect())
        report += [
            (flow, y, y in loaded, source.get(y, 0), before.get(y, 0), after.get(y, 0), refused.get(y, 0)) for y in years
        ]
    return spark.createDataFrame(report, BACKFILL_SCHEMA)
