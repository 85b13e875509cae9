"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeload.config import checkpoint_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path nobody has used yet below the session's checkpoint folder."""
    return f"{checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex}"


def small_batches(df: DataFrame) -> DataFrame:
    """Hand whole texts to Python workers a thousand at a time, so that long ones fit their memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, as Parquet files every executor can read again."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)
