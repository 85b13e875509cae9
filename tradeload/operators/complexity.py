"""Revealed comparative advantage and economic complexity of states and headings.

The state-by-heading export matrix is built by aggregation in the cluster.
The eigenproblem is solved on the state side, whose size is bounded by the
number of states (a fixed geography of a few dozen codes, independent of the
data volume); the heading index follows from the state eigenvector by one
more distributed aggregation, so no heading-by-heading matrix is formed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeload.functions.codes import heading
from tradeload.config import materialize
from tradeload.schema import EXPORT

# Relative gap under which two eigenvalues count as equal.
EIGEN_TOLERANCE = 1e-9


def _double(name: str) -> Column:
    return F.col(name).cast("double")


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (broadcast equi-join)."""
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(one_row.withColumn("_k", F.lit(1))), "_k").drop("_k")


def state_heading_exports(facts: DataFrame, year: int = 2022) -> DataFrame:
    """``sg_uf_ncm, co_sh4, x_sp``: export value per state and heading of one year."""
    valid = facts.where(
        (F.col("movimentacao") == EXPORT) & (F.col("co_ano") == year)
        & F.col("sg_uf_ncm").isNotNull() & F.col("co_ncm").isNotNull() & F.col("vl_fob").isNotNull()
    )
    return valid.groupBy("sg_uf_ncm", heading(F.col("co_ncm")).alias("co_sh4")).agg(F.sum("vl_fob").alias("x_sp"))


def revealed_comparative_advantage(facts: DataFrame, year: int = 2022) -> DataFrame:
    """Balassa index ``(x_sp / x_s) / (x_p / x)`` per state and heading with exports."""
    xsp = state_heading_exports(facts, year)
    # Per-state and per-heading totals are aggregates; adaptive execution
    # broadcasts them from their measured size.
    xs = xsp.groupBy("sg_uf_ncm").agg(F.sum("x_sp").alias("x_s"))
    xp = xsp.groupBy("co_sh4").agg(F.sum("x_sp").alias("x_p"))
    total = xsp.agg(F.sum("x_sp").alias("x"))
    joined = with_one_row(xsp.join(xs, "sg_uf_ncm").join(xp, "co_sh4"), total)
    kept = joined.where((F.col("x_sp") > 0) & (F.col("x_s") != 0) & (F.col("x_p") != 0) & (F.col("x") != 0))
    rca = (_double("x_sp") / _double("x_s")) / (_double("x_p") / _double("x"))
    return kept.select("sg_uf_ncm", "co_sh4", F.col("x_sp").cast("decimal(28,4)").alias("fob"), rca.alias("rca"))


def advantage_matrix(facts: DataFrame, year: int = 2022) -> DataFrame:
    """Entries ``M_sp = 1`` (RCA at least 1) with diversity ``k_s`` and ubiquity ``k_p``.

    States and headings without any advantage have no entry, which drops
    them once, as the definition requires.
    """
    m = materialize(revealed_comparative_advantage(facts, year).where(F.col("rca") >= 1).select("sg_uf_ncm", "co_sh4"))
    ks = m.groupBy("sg_uf_ncm").agg(F.count(F.lit(1)).alias("k_s"))
    kp = m.groupBy("co_sh4").agg(F.count(F.lit(1)).alias("k_p"))
    return materialize(m.join(ks, "sg_uf_ncm").join(kp, "co_sh4"))


def _second_eigenvector(entries: list, states: list[str], diversity: np.ndarray):
    """Second eigenvector of ``W = D_s^-1 M D_p^-1 M^T`` and its eigenvalue, or None.

    ``entries`` are ``(s, s', sum over shared headings of 1 / k_p)``.  The
    symmetric form ``D_s^-1/2 C D_s^-1/2`` has the same eigenvalues.
    """
    index = {s: i for i, s in enumerate(states)}
    c = np.zeros((len(states), len(states)))
    for a, b, v in entries:
        c[index[a], index[b]] = v
    scale = 1.0 / np.sqrt(diversity)
    sym = c * scale[:, None] * scale[None, :]
    values, vectors = np.linalg.eigh(sym)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    if len(values) < 2:
        return None
    lam = values[1]
    gap = EIGEN_TOLERANCE * max(1.0, abs(values[0]))
    if abs(values[0] - lam) <= gap or (len(values) > 2 and abs(values[2] - lam) <= gap):
        return None
    return vectors[:, 1] * scale, lam


def _standardise(v: np.ndarray) -> np.ndarray:
    return (v - v.mean()) / v.std()


def state_complexity_index(spark: SparkSession, facts: DataFrame, year: int = 2022,
                           matrix: DataFrame | None = None) -> DataFrame:
    """``sg_uf_ncm, diversity, eci`` from the second eigenvector of the state matrix."""
    m = matrix if matrix is not None else advantage_matrix(facts, year)
    pairs = (
        m.alias("a")
        .join(m.select("sg_uf_ncm", "co_sh4").alias("b"), "co_sh4")
        .groupBy(F.col("a.sg_uf_ncm").alias("s"), F.col("b.sg_uf_ncm").alias("t"))
        .agg(F.sum(1.0 / F.col("a.k_p")).alias("c"))
    )
    # Bounded by the number of states squared.
    entries = [(r["s"], r["t"], r["c"]) for r in pairs.collect()]
    div_rows = m.select("sg_uf_ncm", "k_s").distinct().orderBy("sg_uf_ncm").collect()
    schema = "sg_uf_ncm string, diversity bigint, eci double"
    if not div_rows:
        return spark.createDataFrame([], schema)
    states = [r["sg_uf_ncm"] for r in div_rows]
    diversity = np.array([float(r["k_s"]) for r in div_rows])
    found = _second_eigenvector(entries, states, diversity)
    if found is None:
        return spark.createDataFrame([], schema)
    eci = _standardise(found[0])
    if np.corrcoef(eci, diversity)[0, 1] < 0:
        eci = -eci
    rows = [(s, int(k), float(e)) for s, k, e in zip(states, diversity, eci)]
    return spark.createDataFrame(rows, schema)


def product_complexity_index(spark: SparkSession, facts: DataFrame, year: int = 2022,
                             matrix: DataFrame | None = None) -> DataFrame:
    """``co_sh4, ubiquity, pci``: heading complexity from the state eigenvector.

    If ``W v = l v`` then ``u = D_p^-1 M^T v`` satisfies ``V u = l u`` for
    ``V = D_p^-1 M^T D_s^-1 M``, so the heading eigenvector is an average of
    the state vector over each heading's advantaged states.
    """
    m = matrix if matrix is not None else advantage_matrix(facts, year)
    eci = state_complexity_index(spark, facts, year, m).select("sg_uf_ncm", F.col("eci").alias("v"))
    raw = m.join(F.broadcast(eci), "sg_uf_ncm").groupBy("co_sh4").agg(
        F.first("k_p").alias("ubiquity"), (F.sum("v") / F.first("k_p")).alias("u")
    )
    stats = raw.agg(
        F.avg("u").alias("mu"), F.stddev_pop("u").alias("sd"), F.corr("u", "ubiquity").alias("rho")
    )
    scaled = with_one_row(raw, stats)
    sign = F.when(F.col("rho") > 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    return scaled.select(
        "co_sh4", F.col("ubiquity").cast("long").alias("ubiquity"),
        (sign * (F.col("u") - F.col("mu")) / F.col("sd")).alias("pci"),
    )


def product_proximity(facts: DataFrame, year: int = 2022) -> DataFrame:
    """Pairs of headings sharing advantaged states: ``shared / max(k_p, k_q)``.

    The output is the pair set itself.
    """
    return heading_pairs(advantage_matrix(facts, year))


def heading_pairs(matrix: DataFrame) -> DataFrame:
    """Proximity of every two headings that some state exports with advantage."""
    m = matrix.select("sg_uf_ncm", "co_sh4", "k_p")
    other = m.select("sg_uf_ncm", F.col("co_sh4").alias("co_sh4_b"), F.col("k_p").alias("k_q"))
    pairs = m.join(other, "sg_uf_ncm").where(F.col("co_sh4") < F.col("co_sh4_b"))
    agg = pairs.groupBy(F.col("co_sh4").alias("co_sh4_a"), "co_sh4_b").agg(
        F.count(F.lit(1)).alias("shared"), F.first("k_p").alias("k_p"), F.first("k_q").alias("k_q")
    )
    return agg.select(
        "co_sh4_a", "co_sh4_b", "shared", (F.col("shared") / F.greatest("k_p", "k_q")).cast("double").alias("proximity")
    )


def export_opportunities(spark: SparkSession, facts: DataFrame, year: int = 2022) -> DataFrame:
    """Headings that each state doesn't export with advantage, by how close they are to those it does.

    ``density`` is the share of a heading's proximity to all others that lies with
    the state's own headings.  ``fob`` is what the state exports of it already and
    ``pci`` the heading's complexity.
    """
    matrix = advantage_matrix(facts, year)
    pairs = heading_pairs(matrix)
    near = materialize(
        pairs.select("co_sh4_a", "co_sh4_b", "proximity").union(pairs.select("co_sh4_b", "co_sh4_a", "proximity"))
        .toDF("co_sh4", "other", "proximity")
    )
    around = near.groupBy("co_sh4").agg(F.sum("proximity").alias("around"))
    own = matrix.select("sg_uf_ncm", F.col("co_sh4").alias("other"))
    held = near.join(own, "other").groupBy("sg_uf_ncm", "co_sh4").agg(F.sum("proximity").alias("held"))
    # Every state with every heading; headings are four-digit codes.
    headings = around.agg(F.collect_list(F.struct("co_sh4", "around")).alias("headings"))
    grid = with_one_row(matrix.select("sg_uf_ncm").distinct(), headings).select("sg_uf_ncm", F.inline("headings"))
    keys = ["sg_uf_ncm", "co_sh4"]
    open_headings = grid.join(matrix.select(*keys), keys, "left_anti")
    found = open_headings.join(held, keys, "left").join(state_heading_exports(facts, year), keys, "left")
    complexity = product_complexity_index(spark, facts, year, matrix).select("co_sh4", "pci")
    return found.join(complexity, "co_sh4", "left").select(
        "sg_uf_ncm", "co_sh4", F.coalesce("x_sp", F.lit(0)).cast("decimal(28,4)").alias("fob"),
        F.least(F.coalesce("held", F.lit(0.0)) / F.col("around"), F.lit(1.0)).alias("density"), "pci",
    )
