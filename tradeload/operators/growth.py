"""Why trade with a partner grew or shrank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeload.operators.trade import open_year_window


def trade_growth_decomposition(facts: DataFrame, closed_year: int = 2022, open_year: int = 2023) -> DataFrame:
    """Per flow and partner, the change of FOB value over the months that both years have, by cause.

    ``entered`` and ``dropped`` come from products traded in one year only.  For
    the others the change is split by the logarithmic mean of the two values:
    ``volume`` is what the change of weight explains, ``price`` the rest.  Lines
    without a weight, and products whose values or weights aren't positive in
    both years, count as ``other``.  The five parts add up to the whole change.
    Lines without a partner, product or value are left out.
    """
    window = open_year_window(facts.where(F.col("co_ano").isin(closed_year, open_year)), open_year)
    valid = window.where(F.col("co_pais").isNotNull() & F.col("co_ncm").isNotNull() & F.col("vl_fob").isNotNull())
    before, after = F.col("co_ano") == closed_year, F.col("co_ano") == open_year
    weighed = F.col("kg_liquido").isNotNull()
    zero = F.lit(0).cast("decimal(28,4)")

    def total(value: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(value))), zero).cast("decimal(28,4)")

    products = valid.groupBy("movimentacao", "co_pais", "co_ncm").agg(
        F.count_if(before).alias("lines_before"), F.count_if(after).alias("lines_after"),
        total("vl_fob", before).alias("fob_before"), total("vl_fob", after).alias("fob_after"),
        total("vl_fob", before & weighed).alias("v0"), total("vl_fob", after & weighed).alias("v1"),
        total("kg_liquido", before & weighed).alias("w0"), total("kg_liquido", after & weighed).alias("w1"),
    )
    entered, dropped = F.col("lines_before") == 0, F.col("lines_after") == 0
    split = ~entered & ~dropped & (F.least("v0", "v1", "w0", "w1") > 0)
    v0, v1, w0, w1 = (F.col(c).cast("double") for c in ("v0", "v1", "w0", "w1"))
    mean = F.when(F.col("v0") == F.col("v1"), v0).otherwise((v1 - v0) / F.log(v1 / v0))
    volume = mean * F.log(w1 / w0)
    change, weighed_change = F.col("fob_after") - F.col("fob_before"), F.col("v1") - F.col("v0")
    other = F.when(split, change - weighed_change).when(~entered & ~dropped, change)

    def part(value: Column, kind: str = "decimal(28,4)") -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind)

    return products.groupBy("movimentacao", "co_pais").agg(
        part(F.col("fob_before")).alias("fob_2022"),
        part(F.col("fob_after")).alias("fob_2023"),
        part(F.when(entered, F.col("fob_after"))).alias("entered"),
        part(F.when(dropped, -F.col("fob_before"))).alias("dropped"),
        part(F.when(split, volume), "double").alias("volume"),
        part(F.when(split, weighed_change.cast("double") - volume), "double").alias("price"),
        part(other).alias("other"),
    )
