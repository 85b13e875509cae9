"""Sinks for micro-batches that stay exact when a batch is replayed.

After a failure Structured Streaming re-runs an unfinished micro-batch with
the same id and the same input.  Writing each batch's output under its own
id with ``overwrite`` makes the replay replace, never duplicate, its rows.
Whole-result outputs (complete mode) are written as versions and the latest
committed version is read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, root: str, batch_id: int, partition: str | None = None) -> None:
    """Write one micro-batch's rows under ``root/batch=<id>`` (replays overwrite)."""
    writer = df.write.mode("overwrite")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(f"{root}/batch={int(batch_id)}")


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed batches of a per-batch sink, without the batch column."""
    names = [f.name for f in schema.fields]
    return spark.read.schema(schema).option("basePath", root).parquet(f"{root}/batch=*").select(*names)


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a whole result as version ``batch_id``; a replay rewrites the same version."""
    df.write.mode("overwrite").parquet(f"{root}/v={int(batch_id)}")


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest version written by ``write_version``."""
    versions = spark.read.parquet(root)
    latest = versions.agg(F.max("v").alias("v"))
    return versions.join(F.broadcast(latest), "v").drop("v")
