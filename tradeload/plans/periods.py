"""Trade statistics of any span of months, from one small summary row per month.

Counts and values add up.  Distinct products and typical unit values come from
sketches that can be merged, so the facts are read once, when a month is
summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradeload.config import configure
from tradeload.operators.landings import total
from tradeload.plans.warehouse import Warehouse, replace_partitioned_table

PERIOD_TABLE = "month_statistics"
PERIOD_SCHEMA = (
    "month string, lines bigint, fob decimal(28,4), products binary, unit_values bigint, unit_value binary, movimentacao string"
)
# Distinct products are exact up to 2**15 of them; beyond, they are off by 0.6% (one standard deviation).
PRODUCT_BITS = 15
# Ranks of unit values are off by less than 0.3% in 99 of 100 cases.
RANK_VALUES = 2000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def month_statistics(facts: DataFrame) -> DataFrame:
    """One row per flow and month: line count, FOB value and sketches of products and unit values."""
    weighed = F.col("vl_fob").isNotNull() & (F.col("kg_liquido") > 0)
    unit_value = F.when(weighed, F.col("vl_fob").cast("double") / F.col("kg_liquido").cast("double"))
    month = F.concat_ws("-", F.col("co_ano").cast("string"), "co_mes").alias("month")
    dated = facts.where(F.col("co_ano").isNotNull() & F.col("co_mes").isNotNull())
    return dated.select("movimentacao", month, "vl_fob", "co_ncm", unit_value.alias("unit_value")).groupBy(
        "movimentacao", "month"
    ).agg(
        F.count("*").alias("lines"),
        total(F.col("vl_fob")).alias("fob"),
        F.theta_sketch_agg("co_ncm", PRODUCT_BITS).alias("products"),
        F.count("unit_value").alias("unit_values"),
        F.kll_sketch_agg_double("unit_value", RANK_VALUES).alias("unit_value"),
    )


def save_month_statistics(spark: SparkSession, facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the warehouse's table of month summaries; returns it."""
    configure(spark)
    path = warehouse.path(PERIOD_TABLE)
    replace_partitioned_table(month_statistics(facts), path, ["movimentacao"])
    return spark.read.schema(PERIOD_SCHEMA).parquet(path)


def period_trade_statistics(months: DataFrame) -> DataFrame:
    """Statistics of every span of months of each flow, from the month summaries alone.

    The spans that start with the same month are answered together: each one adds
    a month to the one before.
    """
    firsts = months.groupBy("movimentacao").agg(F.collect_list("month").alias("firsts"))
    started = months.join(firsts, "movimentacao").withColumn(
        "first_month", F.explode(F.filter("firsts", lambda first: first <= F.col("month")))
    )
    span = Window.partitionBy("movimentacao", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = started.select(
        "movimentacao", "first_month", F.col("month").alias("last_month"),
        F.sum("lines").over(span).alias("lines"),
        F.sum("fob").over(span).cast("decimal(28,4)").alias("fob"),
        F.theta_sketch_estimate(F.theta_union_agg("products", PRODUCT_BITS).over(span)).cast("double").alias("products"),
        F.sum("unit_values").over(span).alias("unit_values"),
        F.kll_merge_agg_double("unit_value", RANK_VALUES).over(span).alias("merged"),
    )
    quantiles = [
        F.when(F.col("unit_values") > 0, F.kll_sketch_get_quantile_double("merged", F.lit(q))).alias(name)
        for name, q in QUANTILES.items()
    ]
    return merged.select("movimentacao", "first_month", "last_month", "lines", "fob", "products", "unit_values", *quantiles)
