"""Continuous ingestion of landed fact lines into a typed table and a quarantine.

Lines arrive as Parquet files in a landing location (one stream per flow).
Each micro-batch is split by the conformance check: conforming lines are
typed and appended to the fact sink, refused lines go to the quarantine sink
with their first failing column.  Offsets live in the checkpoint, and each
batch is written under its batch id, so a restart resumes where it stopped
and a replayed batch overwrites itself: no line is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeload.operators.facts import FACT_VIEW_COLUMNS, bad_column, typed_lines
from tradeload.schema import FLOWS, raw_line_schema
from tradeload.streaming.sinks import read_batches, write_batch

QUARANTINE_COLUMNS = ("src_file", "line_no", "bad_column")


def fact_lines_stream(spark: SparkSession, source: str, flow: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(raw_line_schema(flow))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _ingest_batch(flow: str, sink: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("bad_column", bad_column(flow)).persist()
        good = typed_lines(checked.where(F.col("bad_column").isNull()), flow).select(*FACT_VIEW_COLUMNS)
        bad = checked.where(F.col("bad_column").isNotNull())
        write_batch(good, f"{sink}/facts/{flow}", batch_id)
        write_batch(bad, f"{sink}/quarantine/{flow}", batch_id)
        checked.unpersist()

    return handle


def start_ingest(spark: SparkSession, sources: dict[str, str], sink: str, checkpoint: str,
                 available_now: bool = True, files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Start one ingestion stream per flow; ``sources`` maps flow to a landing path."""
    queries = []
    for flow, source in sources.items():
        stream = fact_lines_stream(spark, source, flow, files_per_batch)
        writer = stream.writeStream.foreachBatch(_ingest_batch(flow, sink)).option(
            "checkpointLocation", f"{checkpoint}/ingest-{flow}"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def ingested_facts(spark: SparkSession, sink: str) -> DataFrame:
    """Rows of the fact sink over both flows."""
    schema = typed_lines(spark.createDataFrame([], raw_line_schema(FLOWS[1])), FLOWS[1]).schema
    parts = [read_batches(spark, f"{sink}/facts/{flow}", schema) for flow in FLOWS]
    return parts[0].unionByName(parts[1])


def quarantined(spark: SparkSession, sink: str) -> DataFrame:
    parts = []
    for flow in FLOWS:
        schema = raw_line_schema(flow).add("bad_column", "string")
        parts.append(read_batches(spark, f"{sink}/quarantine/{flow}", schema).select(*QUARANTINE_COLUMNS))
    return parts[0].unionByName(parts[1])
