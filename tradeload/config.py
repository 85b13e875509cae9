"""Session settings the jobs rely on.

Stamps and load times are computed in UTC, and adaptive execution re-plans
joins and splits skewed shuffle partitions at run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Replacing one year must never delete the other years of a table.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A task writes the months of several years side by side; else it would first sort all its rows by month.
    "spark.sql.maxConcurrentOutputFileWriters": "100",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that driver and executors share.

    It is the one set on the session (``spark.checkpoint.dir``).  Only a
    session whose executors run on this machine may do without; it then gets
    a new temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint lies in the shared folder, so it survives the loss of
    executors and the overwriting of the tables ``df`` was read from.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df):
    """Compute ``df`` once as Parquet in the shared folder.

    Spark then knows its size, and joins broadcast it only if it is small.
    """
    path = f"{checkpoint_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_keys(left, right, keys, how: str = "inner"):
    """Join on ``keys`` where null matches null, keeping one copy of each key.

    Group keys such as a missing year form groups of their own; a plain
    equi-join would drop them.
    """
    if not keys:
        raise ValueError("join_keys needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])
