"""Running monthly totals per file while lines stream in.

A stateful streaming aggregation keyed by (file, month) keeps the totals.
There is no watermark, so a late line for an earlier month updates that
month instead of being dropped; the state holds one row per file and month.
Each trigger writes the whole current result as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeload.functions.measures import parse_measure
from tradeload.operators.facts import bad_column
from tradeload.schema import FLOWS
from tradeload.streaming.ingest import fact_lines_stream
from tradeload.streaming.sinks import read_latest, write_version


def monthly_totals_stream(spark: SparkSession, sources: dict[str, str], files_per_batch: int | None = None) -> DataFrame:
    parts = []
    for flow in FLOWS:
        lines = fact_lines_stream(spark, sources[flow], flow, files_per_batch)
        good = lines.where(bad_column(flow).isNull())
        parts.append(good.select(
            "src_file", "co_mes",
            parse_measure(F.col("vl_fob")).alias("vl_fob"), parse_measure(F.col("kg_liquido")).alias("kg_liquido"),
        ))
    lines = parts[0].unionByName(parts[1])
    return lines.groupBy("src_file", "co_mes").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("vl_fob").alias("fob"), F.sum("kg_liquido").alias("kg")
    )


def start_monthly_totals(spark: SparkSession, sources: dict[str, str], sink: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    totals = monthly_totals_stream(spark, sources, files_per_batch)
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: write_version(df, sink, batch_id))
        .option("checkpointLocation", f"{checkpoint}/monthly-totals")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_totals(spark: SparkSession, sink: str) -> DataFrame:
    latest = read_latest(spark, sink)
    zero = F.lit(0).cast("decimal(28,4)")
    return latest.select(
        "src_file", "co_mes", "lines",
        F.coalesce("fob", zero).cast("decimal(28,4)").alias("fob"),
        F.coalesce("kg", zero).cast("decimal(28,4)").alias("kg"),
    )
