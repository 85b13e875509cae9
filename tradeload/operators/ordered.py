"""Ordered scans over very long sequences, without one task per sequence.

A running aggregate over a whole file (or the whole fetch history) ordered by
position would put every row of that sequence in one window partition.  These
helpers cut the sequence into blocks of bounded size: a small per-block
summary carries the prefix across blocks, and the window inside each block
only sees that block's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Positions per block; with unique positions a block holds at most this many rows.
DEFAULT_BLOCK = 1 << 17


def prior_running_max(df: DataFrame, partition: list[str], position: str, value: str,
                      out: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows of the same partition.

    Rows are ordered by ``position`` (unique within a partition).  Null
    values are ignored; ``out`` is null when no earlier row has a value.
    """
    blk = F.floor(F.col(position) / F.lit(block_size)).cast("long")
    with_block = df.withColumn("_block", blk)
    block_max = with_block.groupBy(*partition, "_block").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*partition).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(*partition, "_block", F.max("_bmax").over(before).alias("_carry"))
    inside = Window.partitionBy(*partition, "_block").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    local = with_block.withColumn("_local", F.max(value).over(inside))
    joined = local.join(carried, [*partition, "_block"], "left")
    # greatest() skips nulls, so a missing side leaves the other.
    return joined.withColumn(out, F.greatest(F.col("_carry"), F.col("_local"))).drop(
        "_block", "_carry", "_local"
    )

