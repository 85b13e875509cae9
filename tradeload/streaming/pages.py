"""Streams over page fetches: stamp-change events and hourly health windows.

Stamp changes are judged in fetch-time order, which arrival order need not
follow.  Each micro-batch therefore adds its valid fetches to a fetch log
partitioned by day (replays deduplicate by ``page_id``), and re-derives the
events from the earliest day it touched onwards, carrying the last stamp of
the days before from a one-row-per-day summary.  Events are few (one per
publisher update) and are written as a new version per batch.

Health windows are a streaming aggregation over one-hour tumbling windows
without a watermark, so no fetch is dropped as late; the state holds one
row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeload.config import materialize
from tradeload.functions.stamps import page_stamp
from tradeload.operators.stamps import with_previous_stamp
from tradeload.plans.warehouse import table_exists
from tradeload.streaming.sinks import read_latest, write_version

PAGE_SCHEMA = "page_id bigint, fetched_at timestamp, url string, http_status int, html string"
LOG_SCHEMA = "page_id bigint, fetched_at timestamp, stamp string, day date"
EVENT_COLUMNS = ("page_id", "fetched_at", "stamp", "previous_stamp")


def pages_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _stamp_batch(spark: SparkSession, log: str, events: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = (
            batch.where(F.col("http_status") == 200)
            .select("page_id", F.col("fetched_at").cast("timestamp").alias("fetched_at"),
                    page_stamp(F.col("html")).alias("stamp"))
            .where(F.col("stamp").isNotNull())
            .withColumn("day", F.to_date("fetched_at"))
        )
        fresh = materialize(fresh)
        days = [r["day"] for r in fresh.select("day").distinct().collect()]
        if not days:
            return
        first_day = min(days)
        has_log = table_exists(spark, log)
        old = spark.read.schema(LOG_SCHEMA).parquet(log) if has_log else spark.createDataFrame([], LOG_SCHEMA)
        touched = old.where(F.col("day").isin(days)).unionByName(fresh.select(*old.columns))
        # A replayed batch brings the same pages again; keep one row per page.
        merged = materialize(touched.dropDuplicates(["page_id"]))
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(log)

        current = spark.read.schema(LOG_SCHEMA).parquet(log)
        # Stamp of the latest valid fetch before the first touched day.
        before = current.where(F.col("day") < first_day).agg(
            F.max_by("stamp", F.struct("fetched_at", "page_id")).alias("carry")
        )
        recent = with_previous_stamp(current.where(F.col("day") >= first_day).select("page_id", "fetched_at", "stamp"))
        seeded = _seed(recent, before)
        new_events = seeded.where(
            F.col("previous_stamp").isNull() | (F.col("previous_stamp") != F.col("stamp"))
        ).select(*EVENT_COLUMNS)
        old_events = (
            read_latest(spark, events).where(F.to_date("fetched_at") < first_day).select(*EVENT_COLUMNS)
            if table_exists(spark, events) else None
        )
        result = new_events if old_events is None else old_events.unionByName(new_events)
        write_version(materialize(result), events, batch_id)

    return handle


def _seed(recent: DataFrame, before: DataFrame) -> DataFrame:
    """Give the earliest fetch of the recomputed range the carried stamp."""
    earliest = recent.agg(F.min(F.struct("fetched_at", "page_id")).alias("_first"))
    flagged = recent.withColumn("_k", F.lit(1)).join(
        F.broadcast(earliest.withColumn("_k", F.lit(1)).join(before.withColumn("_k", F.lit(1)), "_k")), "_k"
    )
    is_first = F.struct("fetched_at", "page_id") == F.col("_first")
    return flagged.withColumn(
        "previous_stamp", F.when(is_first, F.col("carry")).otherwise(F.col("previous_stamp"))
    ).drop("_k", "_first", "carry")


def start_stamp_changes(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    writer = (
        pages_stream(spark, source, files_per_batch).writeStream
        .foreachBatch(_stamp_batch(spark, f"{sink}/log", f"{sink}/events"))
        .option("checkpointLocation", f"{checkpoint}/stamp-changes")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stamp_change_events(spark: SparkSession, sink: str) -> DataFrame:
    return read_latest(spark, f"{sink}/events").select(*EVENT_COLUMNS)


def health_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    pages = pages_stream(spark, source, files_per_batch)
    stamp = F.when(F.col("http_status") == 200, page_stamp(F.col("html")))
    return pages.select(F.col("fetched_at").cast("timestamp").alias("fetched_at"), "http_status", stamp.alias("stamp")).groupBy(
        F.window("fetched_at", "1 hour").alias("w")
    ).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("http_status") != 200).alias("errors"),
        F.count_if((F.col("http_status") == 200) & F.col("stamp").isNull()).alias("no_stamp"),
        F.collect_set("stamp").alias("stamp_set"),
    )


def start_fetch_health(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    writer = (
        health_stream(spark, source, files_per_batch).writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: write_version(df, sink, batch_id))
        .option("checkpointLocation", f"{checkpoint}/fetch-health")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def fetch_health(spark: SparkSession, sink: str) -> DataFrame:
    latest = read_latest(spark, sink)
    return latest.select(
        F.col("w.start").alias("window_start"), "fetches", "errors", "no_stamp", F.size("stamp_set").cast("long").alias("stamps")
    )
