"""Partner countries in segments with a similar trade mix.

Spark reduces the facts to one value per partner, flow and product chapter.
That table is bounded by the country and chapter codes, so the few rounds of
clustering run on it as a small matrix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_SCHEMA = "co_pais string, segment int, distance double, partners bigint, main_chapter string"


def cluster(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment and distance of every point, and the centres, once no point changes its segment.

    Ties go to the centre with the lowest number; an empty centre stays where it is.
    """
    centres, nearest = centres.copy(), None
    while True:
        distances = np.stack([np.sqrt(((points - c) ** 2).sum(axis=1)) for c in centres], axis=1)
        chosen = distances.argmin(axis=1)
        if nearest is not None and (chosen == nearest).all():
            return chosen, distances[np.arange(len(points)), chosen], centres
        nearest = chosen
        for i in np.unique(chosen):
            centres[i] = points[chosen == i].mean(axis=0)


def partner_cluster_profiles(facts: DataFrame, segments: int = 6) -> DataFrame:
    """``co_pais, segment, distance, partners, main_chapter`` of every partner with trade.

    A partner is described by the share of each flow and chapter in its total
    value.  The partners with the largest totals are the first centres.
    """
    spark = facts.sparkSession
    valued = facts.where(F.col("co_pais").isNotNull() & F.col("co_ncm").isNotNull() & F.col("vl_fob").isNotNull())
    values = valued.groupBy("co_pais", "movimentacao", F.substring("co_ncm", 1, 2).alias("chapter")).agg(
        F.sum("vl_fob").alias("fob")
    ).collect()
    totals = {}
    for row in values:
        totals[row.co_pais] = totals.get(row.co_pais, 0) + row.fob
    partners = sorted((p for p, total in totals.items() if total > 0), key=lambda p: (-totals[p], p))
    if not partners:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    chapters = sorted({row.chapter for row in values})
    flows = sorted({row.movimentacao for row in values})
    place = {p: i for i, p in enumerate(partners)}
    shares = np.zeros((len(partners), len(flows), len(chapters)))
    for row in values:
        if row.co_pais in place:
            at = place[row.co_pais], flows.index(row.movimentacao), chapters.index(row.chapter)
            shares[at] = float(row.fob) / float(totals[row.co_pais])
    points = shares.reshape(len(partners), -1)
    chosen, distances, centres = cluster(points, points[:segments])
    main = centres.reshape(len(centres), len(flows), len(chapters)).sum(axis=1).argmax(axis=1)
    sizes = np.bincount(chosen, minlength=len(centres))
    rows = [
        (p, int(s) + 1, round(float(d), 6), int(sizes[s]), chapters[main[s]])
        for p, s, d in zip(partners, chosen, distances, strict=True)
    ]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)
