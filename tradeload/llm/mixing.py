"""Mixing sources to target weights with a low-discrepancy schedule.

The documents of a source, in shuffled order, form one stream of words that is
cut into blocks of equal length.  The mix is a sequence of slots, each taking
the next block of one source.  Golden-ratio points mapped through the sources'
cumulative weights decide whose turn it is, so every stretch of the mix, not
only its whole, is close to the weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeload.llm.tables import stored

GOLDEN = (5**0.5 - 1) / 2
SHUFFLE_BUCKETS = 4096
SLOTS_PER_RANGE = 1 << 16
PIECES = "array<struct<slot:bigint,copy:int,words:bigint>>"


@dataclass(frozen=True)
class MixPlan:
    """``weights`` go to the sources in code-point order (null last), starting over at the end.

    The mix is ``share`` times as long as all documents together; no source
    gives more than ``max_repeats`` times its words.
    """

    weights: Sequence[float] = (5, 2, 1)
    share: float = 1.5
    max_repeats: int = 2
    block_words: int = 512


def source_targets(sizes: Sequence[int], plan: MixPlan) -> list[float]:
    """Words each source gives: by weight, with what exceeds a source's limit shared by the others."""
    weights = [float(plan.weights[i % len(plan.weights)]) for i in range(len(sizes))]
    limits = [plan.max_repeats * s for s in sizes]
    targets, left, open_sources = [0.0] * len(sizes), plan.share * sum(sizes), set(range(len(sizes)))
    while open_sources and left > 0:
        unit = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if weights[i] * unit >= limits[i]}
        for i in full or open_sources:
            targets[i] = float(limits[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(limits[i] for i in full)
        open_sources -= full
    return targets


def _sources(sized: DataFrame, plan: MixPlan) -> pd.DataFrame:
    """Number, size, target and blocks of every source; one row per source reaches the driver."""
    found = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    found.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    targets = source_targets([r.source_size for r in found], plan)
    return pd.DataFrame(
        {
            "source": pd.Series([r.source for r in found], dtype=object),
            "source_no": range(len(found)),
            "source_size": [r.source_size for r in found],
            "target": targets,
            "blocks": [-(-int(t) // plan.block_words) for t in targets],
        }
    )


def _running_rank(df: DataFrame, group: str, part: str, order: Sequence[Column], size: Column, name: str) -> DataFrame:
    """Sum of ``size`` over the earlier rows of ``group``.

    Rows are ordered by ``part``, then ``order``.  Only one part is ever sorted
    in a task; the parts' totals are summed up on their own.
    """
    totals = df.groupBy(group, part).agg(F.sum(size).alias("_total"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, part, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = df.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0)))
    return ranked.join(totals, [group, part]).withColumn(name, F.col("_before") + F.col("_within")).drop(
        "_before", "_within"
    )


def schedule(spark: SparkSession, sources: pd.DataFrame) -> DataFrame:
    """The slots of the mix: ``slot, source_no, block``.

    Points of the golden-ratio sequence fall evenly over [0, 1), so the slots
    of a source differ from its share by a few; missing ones are added at the
    end and surplus ones dropped.
    """
    blocks = sources["blocks"].to_numpy()
    total = int(blocks.sum())
    bounds = np.cumsum(blocks) / max(total, 1)

    @F.pandas_udf("int")
    def source_at(points: pd.Series) -> pd.Series:
        return pd.Series(np.minimum(np.searchsorted(bounds, points, "right"), len(bounds) - 1).astype(np.int32))

    slots = spark.range(total).select(
        F.col("id").alias("slot"),
        source_at(F.col("id") * GOLDEN - F.floor(F.col("id") * GOLDEN)).alias("source_no"),
        F.floor(F.col("id") / SLOTS_PER_RANGE).alias("_range"),
    )
    slots = _running_rank(slots, "source_no", "_range", [F.col("slot")], F.lit(1), "block").drop("_range")
    wanted = spark.createDataFrame(sources[["source_no", "blocks"]], "source_no int, blocks long")
    missing = (
        wanted.join(slots.groupBy("source_no").agg(F.count("*").alias("has")), "source_no", "left")
        .withColumn("has", F.coalesce("has", F.lit(0)))
        .where("has < blocks")
        .select("source_no", F.explode(F.sequence("has", F.col("blocks") - 1)).alias("block"))
        .select((F.lit(total) + F.col("block")).alias("slot"), "source_no", "block")
    )
    return slots.join(wanted, "source_no").where("block < blocks").select("slot", "source_no", "block").union(missing)


def mix_sources(documents: DataFrame, plan: MixPlan | None = None) -> DataFrame:
    """Every document with the parts of it that the mix takes.

    ``documents`` has ``doc_id, source`` and ``size`` (words; null counts as
    0), and may have further columns, which are kept.  Adds ``source_size,
    target, pieces`` (an array of ``slot, copy, words`` in slot order) and
    ``taken``, the words taken in all; ``copy`` counts a document's repeats from 0.  A document is taken at most ``max_repeats`` times.
    Repeated rows count as documents of their own; documents without words
    have no pieces.  The same rows give the same mix whatever their order and
    partitions.  An empty table gives no rows.
    """
    plan = plan or MixPlan()
    spark, block = documents.sparkSession, plan.block_words
    own = documents.columns
    sized = documents.withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    sources = _sources(sized, plan)
    if sources.empty:
        return sized.selectExpr(
            *own, "0L source_size", "0D target", f"cast(array() as {PIECES}) pieces", "0L taken",
        )
    listed = spark.createDataFrame(
        list(sources.itertuples(index=False, name=None)),
        "_source string, source_no int, source_size long, target double, blocks long",
    ).drop("blocks")
    order = F.xxhash64("doc_id", "size", F.lit("shuffle"))
    numbered = (
        sized.join(F.broadcast(listed), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("_order", order)
        .withColumn("_bucket", F.pmod("_order", F.lit(SHUFFLE_BUCKETS)))
    )
    laid = _running_rank(
        numbered, "source_no", "_bucket", [F.col("_order"), F.col("doc_id"), F.col("size")], F.col("size"), "_start"
    ).drop("_bucket", "_order")
    laid = stored(laid.withColumn("_start", F.when(F.col("size") > 0, F.col("_start"))), "laid")

    copies = laid.where("size > 0").select(
        "source_no", "_start", "size", F.floor("target").alias("end"),
        F.posexplode(F.array(*[F.col("_start") + F.col("source_size") * i for i in range(plan.max_repeats)])).alias("copy", "at"),
    )
    copies = copies.withColumn("to", F.least(F.col("at") + F.col("size"), F.col("end"))).where("at < to")
    parts = copies.select(
        "source_no", "_start", "copy", "at", "to",
        F.explode(F.sequence(F.floor(F.col("at") / block), F.floor((F.col("to") - 1) / block))).alias("block"),
    ).select(
        "source_no", "_start", "copy", "block",
        (F.least("to", (F.col("block") + 1) * block) - F.greatest("at", F.col("block") * block)).alias("words"),
    )
    taken = (
        parts.join(schedule(spark, sources), ["source_no", "block"])
        .groupBy("source_no", "_start")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "copy", "words"))).alias("pieces"), F.sum("words").alias("taken"))
    )
    none = F.array().cast(PIECES)
    return laid.join(taken, ["source_no", "_start"], "left").select(
        *own, "source_size", "target", F.coalesce("pieces", none).alias("pieces"),
        F.coalesce("taken", F.lit(0)).alias("taken"),
    )


def mixed_documents(documents: DataFrame, plan: MixPlan | None = None) -> DataFrame:
    """The texts of a mix: ``documents`` repeated or left out as ``mix_sources`` takes them.

    Rows come in the order of the slots in which their texts begin, so the
    sources are near their weights in any stretch of the result, also once it is
    written (see ``in_written_order``).  A document taken in part, one a source,
    counts as whole from one half on.  All columns stay as they are, whatever
    their names.  Documents without words are left out; an empty table gives no rows.
    """
    key = F.xxhash64("text", "source").alias("_key")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).alias("size")
    mixed = mix_sources(documents.select("doc_id", "source", key, size), plan).where("taken > 0")
    # Rows that are equal in all this share what the mix takes of them.
    shared = mixed.groupBy("doc_id", "_key", "size").agg(F.avg("taken").alias("taken"), F.min("pieces").alias("pieces"))
    copies = F.sequence(F.lit(0), F.floor(F.col("taken") / F.col("size") + 0.5).cast("int") - 1)
    begins = F.transform(
        copies, lambda copy: F.array_min(F.transform(F.filter("pieces", lambda p: p["copy"] == copy), lambda p: p["slot"]))
    )
    taken = shared.where("2 * taken >= size").select(F.col("doc_id").alias("_id"), F.col("_key").alias("_other"), begins.alias("slots"))
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), key).join(
        taken, F.col("id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_other"))
    )
    rows = rows.select("document", "id", F.explode("slots").alias("slot"))
    return rows.orderBy("slot", "id").select("document.*")


def in_written_order(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` with ``part, file, row``: where each row of a Parquet table was written.

    Rows that don't come straight from a table are written first.
    """
    try:
        place = documents.metadataColumn("_metadata")
    except AnalysisException:
        documents = stored(documents, "documents")
        place = documents.metadataColumn("_metadata")
    part = F.regexp_extract(place["file_name"], r"part-(\d+)", 1).try_cast("long")
    return documents.select("doc_id", "text", part.alias("part"), place["file_name"].alias("file"), place["row_index"].alias("row"))
