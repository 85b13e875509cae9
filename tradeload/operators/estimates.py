"""Unit values, outliers, samples and sketch-based estimates over fact lines.

Medians use exact distributed rank selection; quantiles and distinct counts
that may be approximate use mergeable sketches (``percentile_approx``) that
combine map-side, so no group is gathered whole.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeload.config import join_keys, written
from tradeload.functions.codes import chapter
from tradeload.operators.selection import exact_median, select_ranks


def unit_value_lines(facts: DataFrame) -> DataFrame:
    """Lines with a product, a value and a positive weight, with ``u`` = value per kg."""
    valid = facts.where(F.col("co_ncm").isNotNull() & F.col("vl_fob").isNotNull() & (F.col("kg_liquido") > 0))
    return valid.withColumn("u", F.col("vl_fob").cast("double") / F.col("kg_liquido").cast("double"))


def unit_value_outliers(facts: DataFrame, k: float = 10.0, min_lines: int = 5) -> DataFrame:
    """Lines whose value per kg is more than ``k`` median absolute deviations from the median.

    Median and MAD are exact, per flow, year and product, for products with
    at least ``min_lines`` lines.
    """
    group = ["movimentacao", "co_ano", "co_ncm"]
    lines = written(unit_value_lines(facts).select(*group, "src_file", "line_no", "u"))
    med = written(
        exact_median(lines, group, "u").where(F.col("n") >= min_lines).select(*group, F.col("median").alias("med"))
    )
    dev = join_keys(lines, med, group).withColumn("d", F.abs(F.col("u") - F.col("med")))
    mad = exact_median(dev, group, "d").select(*group, F.col("median").alias("mad"))
    scored = join_keys(dev, mad, group).where(F.col("mad") > 0).withColumn("score", F.col("d") / F.col("mad"))
    return scored.where(F.col("score") > k).select(
        "src_file", "line_no", "co_ncm", F.col("u").alias("unit_value"), "med", "mad", "score"
    )


def approx_unit_value_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile of value per kg by chapter and flow (rank error ~1/accuracy)."""
    lines = unit_value_lines(facts).withColumn("co_sh2", chapter(F.col("co_ncm")))
    agg = lines.groupBy("movimentacao", "co_sh2").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("u", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("movimentacao", "co_sh2", "values", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def approx_distinct_products_per_country(facts: DataFrame, sketch: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct products per partner, flow and year, with exact line counts.

    By default the count is exact: (partner, product) pairs are deduplicated
    map-side and then counted, which costs about what a sketch costs at this
    key cardinality and holds every row to its true value.  ``sketch=True``
    uses HyperLogLog++ instead, whose register collisions can miss small
    groups by one (more than 5% below twenty products).
    """
    valid = facts.where(F.col("co_pais").isNotNull() & F.col("co_ncm").isNotNull())
    group = ["movimentacao", "co_ano", "co_pais"]
    if sketch:
        return valid.groupBy(*group).agg(
            F.approx_count_distinct("co_ncm", rsd).cast("double").alias("products"),
            F.count(F.lit(1)).alias("lines"),
        )
    pairs = valid.groupBy(*group, "co_ncm").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(*group).agg(
        F.count(F.lit(1)).cast("double").alias("products"), F.sum("n").alias("lines")
    )


def heavy_partner_products(facts: DataFrame, share: float = 0.001) -> DataFrame:
    """Country-product pairs holding at least ``share`` of their flow's lines.

    The lines are read once: pair counts are combined map-side, and the flow
    totals are sums over those pair counts.  Counts are exact.
    """
    valid = facts.where(F.col("co_pais").isNotNull() & F.col("co_ncm").isNotNull())
    pairs = valid.groupBy("movimentacao", "co_pais", "co_ncm").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.groupBy("movimentacao").agg(F.sum("n").alias("total"))
    return pairs.join(F.broadcast(totals), "movimentacao").where(F.col("n") >= F.lit(share) * F.col("total")).select(
        "movimentacao", "co_pais", "co_ncm", F.col("n").cast("double").alias("lines")
    )


def stratified_line_sample(lines: DataFrame, fraction: float = 0.01, seed: int = 42, ranges: int | None = None) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` lines per (file, month) stratum, uniformly at random.

    Each line gets a pseudo-random key from a hash of its identity and the
    seed, so the draw is the same however the work is split or retried; the
    lines with the smallest keys are chosen, by exact rank selection per
    stratum.
    """
    stratum = ["src_file", "co_mes"]
    keyed = written(lines.select(
        "src_file", "line_no", "co_mes",
        (F.xxhash64("src_file", "line_no", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double").alias("key"),
    ))
    sizes = keyed.groupBy(*stratum).agg(F.count("*").alias("stratum_lines"))
    # Decimal arithmetic: ceil(700 * 0.01) must be 7, not 8 as in floating point.
    wanted = F.ceil(F.col("stratum_lines") * F.lit(Decimal(str(fraction)))).cast("long")
    sizes = written(sizes.withColumn("k", wanted).where("k > 0"))
    last = select_ranks(keyed, stratum, "key", sizes, ranges).withColumnRenamed("key", "last_key")
    near = join_keys(keyed, join_keys(last, sizes.drop("k"), stratum), stratum).where(F.col("key") <= F.col("last_key"))
    # Lines that share the last key (a hash collision or a repeated line) fill up the sample in line order.
    order = Window.partitionBy(*stratum).orderBy("line_no")
    tied = near.where(F.col("key") == F.col("last_key")).withColumn("place", F.col("below") + F.row_number().over(order))
    columns = ["src_file", "line_no", "co_mes", "stratum_lines"]
    return near.where(F.col("key") < F.col("last_key")).select(columns).union(
        tied.where(F.col("place") <= F.col("k")).select(columns)
    )
