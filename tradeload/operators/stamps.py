"""The publisher's update stamp: extraction, comparison with the marker, history.

A fetch counts when it returned status 200 and carries a stamp.  History
queries order fetches by ``fetched_at`` then ``page_id``; ordered scans are
cut into calendar-day blocks so that no single task holds the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeload.functions.stamps import page_stamp


def extract_update_stamps(pages: DataFrame) -> DataFrame:
    """``page_id, fetched_at, stamp`` for every fetch; null for error pages."""
    stamp = F.when(F.col("http_status") == 200, page_stamp(F.col("html")))
    return pages.select("page_id", "fetched_at", stamp.alias("stamp"))


def valid_stamps(pages: DataFrame) -> DataFrame:
    """Fetches with status 200 and a stamp, with ``url`` kept."""
    return pages.where(F.col("http_status") == 200).select(
        "page_id", "fetched_at", "url", page_stamp(F.col("html")).alias("stamp")
    ).where(F.col("stamp").isNotNull())


def first_marker(markers: DataFrame) -> DataFrame:
    """The marker the change check compares against: first by load time as text.

    Day-first load times do not sort by time; this keeps the loader's text
    order on purpose.  At most one row.
    """
    return markers.orderBy(F.col("ultima_carga").asc_nulls_last(), F.col("ultima_atualizacao").asc_nulls_last()).limit(1).select(
        "ultima_atualizacao"
    )


def _with_marker(df: DataFrame, markers: DataFrame) -> DataFrame:
    """Attach the (at most one) marker value as ``marker`` to every row."""
    marker = first_marker(markers).select(F.lit(1).alias("_k"), F.col("ultima_atualizacao").alias("marker"))
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(marker), "_k", "left").drop("_k")


def changed_against(stamp, marker):
    """A stamp counts as a change when there is no marker or the text differs."""
    return marker.isNull() | ~stamp.eqNullSafe(marker)


def stamp_changed(pages: DataFrame, markers: DataFrame) -> DataFrame:
    stamps = extract_update_stamps(pages)
    joined = _with_marker(stamps, markers)
    return joined.select("page_id", "stamp", changed_against(F.col("stamp"), F.col("marker")).alias("changed"))


def with_previous_stamp(valid: DataFrame) -> DataFrame:
    """Add ``previous_stamp``: the stamp of the preceding valid fetch in time order.

    Within a day a window supplies the previous fetch; the first fetch of a
    day takes the last stamp of the latest earlier day, from a per-day
    summary (one row per day).
    """
    day = valid.withColumn("_day", F.to_date("fetched_at"))
    order = F.struct("fetched_at", "page_id")
    last_of_day = day.groupBy("_day").agg(F.max_by("stamp", order).alias("_last"))
    # One row per calendar day: the cross-day window is small by construction.
    carry = last_of_day.select("_day", F.lag("_last").over(Window.orderBy("_day")).alias("_carry"))
    inside = Window.partitionBy("_day").orderBy("fetched_at", "page_id")
    local = day.withColumn("_prev", F.lag("stamp").over(inside)).withColumn(
        "_first", F.row_number().over(inside) == 1
    )
    joined = local.join(carry, "_day", "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return joined.withColumn("previous_stamp", prev).drop("_prev", "_first", "_carry")


def stamp_change_history(pages: DataFrame) -> DataFrame:
    """Runs of an unchanged stamp over valid fetches in time order."""
    seq = with_previous_stamp(valid_stamps(pages))
    seq = seq.withColumn("_start", (F.col("previous_stamp").isNull() | (F.col("previous_stamp") != F.col("stamp"))).cast("long"))
    starts_per_day = seq.groupBy("_day").agg(F.sum("_start").alias("_n"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts_per_day.select("_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_day").orderBy("fetched_at", "page_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = seq.withColumn("_local", F.sum("_start").over(inside)).join(offsets, "_day").withColumn(
        "run_no", (F.col("_offset") + F.col("_local")).cast("long")
    )
    return numbered.groupBy("run_no").agg(
        F.first("stamp").alias("stamp"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.count(F.lit(1)).alias("fetches"),
    )


def refresh_decisions_over_history(pages: DataFrame, markers: DataFrame) -> DataFrame:
    """Replay the daily check: each day's latest valid fetch against the previous day's stamp."""
    valid = valid_stamps(pages)
    daily = valid.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.max_by("stamp", F.struct("fetched_at", "page_id")).alias("stamp")
    )
    # One row per calendar day, so a single ordered window is small.
    w = Window.orderBy("day")
    seq = _with_marker(daily, markers).withColumn("_lag", F.lag("stamp").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    prev = F.when(F.col("_first"), F.col("marker")).otherwise(F.col("_lag"))
    return seq.select(
        "day",
        "stamp",
        prev.alias("previous_stamp"),
        (prev.isNull() | (prev != F.col("stamp"))).alias("changed"),
    )


def stamp_first_seen_by_url(pages: DataFrame) -> DataFrame:
    return valid_stamps(pages).groupBy("url", "stamp").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("fetches"),
    )


def current_page(pages: DataFrame) -> DataFrame:
    """The latest status-200 fetch (ties: largest ``page_id``), at most one row."""
    return (
        pages.where(F.col("http_status") == 200)
        .orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
        .limit(1)
        .select("page_id", "fetched_at", page_stamp(F.col("html")).alias("stamp"))
    )
