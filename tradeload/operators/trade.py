"""Trade analytics over the conformed fact view.

Every report aggregates the facts first (partial aggregation runs map-side,
so a partner or product holding a large share of the lines is combined
before the shuffle) and only then joins lookup names or ranks within a
window; windows therefore see aggregated rows, never raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeload.functions.codes import chapter, heading
from tradeload.schema import EXPORT, IMPORT

DEC28 = "decimal(28,4)"


def _sum0(c: str | Column) -> Column:
    """Sum of a decimal measure, 0 when there is nothing to add."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0).cast(DEC28))


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when the denominator is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _exports(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("movimentacao") == EXPORT)


def _imports(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("movimentacao") == IMPORT)


def unit_value_by_product(facts: DataFrame) -> DataFrame:
    valid = facts.where(F.col("co_ncm").isNotNull() & F.col("vl_fob").isNotNull() & F.col("kg_liquido").isNotNull())
    agg = valid.groupBy("movimentacao", "co_ano", "co_ncm").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("vl_fob").alias("fob"), F.sum("kg_liquido").alias("kg")
    )
    return agg.withColumn("unit_value", _ratio(F.col("fob"), F.col("kg")))


def import_cif_by_country(facts: DataFrame) -> DataFrame:
    agg = _imports(facts).groupBy("co_ano", "co_mes", "co_pais").agg(
        _sum0("vl_fob").alias("fob"), _sum0("vl_frete").alias("frete"), _sum0("vl_seguro").alias("seguro")
    )
    return agg.withColumn("cif", F.col("fob") + F.col("frete") + F.col("seguro"))


def freight_share_by_mode(facts: DataFrame, via_names: DataFrame) -> DataFrame:
    valid = _imports(facts).where(F.col("vl_fob").isNotNull() & F.col("vl_frete").isNotNull())
    agg = valid.groupBy("co_ano", "co_via").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("vl_fob").alias("fob"), F.sum("vl_frete").alias("frete")
    )
    return agg.join(via_names, "co_via", "left").select(
        "co_ano", "co_via", "no_via", "lines", "fob", "frete",
        _ratio(F.col("frete"), F.col("fob")).alias("freight_share"),
    )


def open_year_window(facts: DataFrame, open_year: int = 2023) -> DataFrame:
    """Facts restricted to months up to the open year's latest month, per flow.

    Adds ``last_month``, the largest ``co_mes`` among the flow's open-year
    lines (two-digit text order).  The month table has one row per flow.
    """
    last = (
        facts.where(F.col("co_ano") == open_year)
        .groupBy("movimentacao")
        .agg(F.max("co_mes").alias("last_month"))
    )
    return facts.join(F.broadcast(last), "movimentacao").where(F.col("co_mes") <= F.col("last_month"))


def ytd_growth_by_country(facts: DataFrame, closed_year: int = 2022, open_year: int = 2023) -> DataFrame:
    window = open_year_window(facts.where(F.col("co_ano").isin(closed_year, open_year)), open_year)
    agg = window.groupBy("movimentacao", "co_pais").agg(
        F.first("last_month").alias("last_month"),
        _sum0(F.when(F.col("co_ano") == closed_year, F.col("vl_fob"))).alias("fob_2022"),
        _sum0(F.when(F.col("co_ano") == open_year, F.col("vl_fob"))).alias("fob_2023"),
    )
    return agg.withColumn("growth", _ratio(F.col("fob_2023") - F.col("fob_2022"), F.col("fob_2022")))


def cumulative_by_month(facts: DataFrame) -> DataFrame:
    monthly = (
        facts.where(F.col("co_mes").isNotNull())
        .groupBy("movimentacao", "co_ano", "co_mes")
        .agg(F.sum("vl_fob").alias("fob"))
    )
    w = Window.partitionBy("movimentacao", "co_ano").orderBy("co_mes").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("ytd_fob", F.sum("fob").over(w).cast("decimal(38,4)"))


def monthly_partner_rank(facts: DataFrame) -> DataFrame:
    agg = (
        facts.where(F.col("co_pais").isNotNull() & F.col("co_mes").isNotNull())
        .groupBy("movimentacao", "co_ano", "co_mes", "co_pais")
        .agg(F.sum("vl_fob").alias("fob"))
    )
    w = Window.partitionBy("movimentacao", "co_ano", "co_mes").orderBy(F.col("fob").desc_nulls_last())
    return agg.withColumn("rank", F.dense_rank().over(w))


def market_share_by_product(facts: DataFrame) -> DataFrame:
    agg = (
        facts.where(F.col("co_ncm").isNotNull() & F.col("co_pais").isNotNull())
        .groupBy("movimentacao", "co_ano", "co_ncm", "co_pais")
        .agg(F.sum("vl_fob").alias("fob"))
    )
    w = Window.partitionBy("movimentacao", "co_ano", "co_ncm")
    return agg.withColumn("share", _ratio(F.col("fob"), F.sum("fob").over(w)))


def product_concentration_hhi(facts: DataFrame) -> DataFrame:
    valid = facts.where(F.col("co_ncm").isNotNull() & F.col("co_pais").isNotNull() & F.col("vl_fob").isNotNull())
    by_product = valid.groupBy("movimentacao", "co_ano", "co_pais", "co_ncm").agg(F.sum("vl_fob").alias("p_fob"))
    agg = by_product.groupBy("movimentacao", "co_ano", "co_pais").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("p_fob").cast(DEC28).alias("fob"),
        F.sum(F.pow(F.col("p_fob").cast("double"), 2)).alias("sq"),
    )
    return agg.select(
        "movimentacao", "co_ano", "co_pais", "products", "fob",
        F.when(F.col("fob") != 0, F.col("sq") / F.pow(F.col("fob").cast("double"), 2)).alias("hhi"),
    )


def trade_cube_country_chapter(facts: DataFrame) -> DataFrame:
    """Export lines and value by country and chapter with all subtotals per year."""
    keys = ["co_ano", "co_pais", "co_sh2"]
    lines = _exports(facts).select("co_ano", "co_pais", chapter(F.col("co_ncm")).alias("co_sh2"), "vl_fob")
    # Only the finest level reads lines; the others add up its rows.
    finest = lines.groupBy(*keys).agg(F.count("*").alias("lines"), F.sum("vl_fob").alias("fob"))
    levels = [keys, ["co_ano", "co_pais"], ["co_ano", "co_sh2"], ["co_ano"]]
    cube = finest.groupingSets([[F.col(c) for c in level] for level in levels], *keys).agg(
        F.grouping_id().alias("gid"),
        F.sum("lines").alias("lines"),
        F.sum("fob").cast(finest.schema["fob"].dataType).alias("fob"),
    )
    level = (
        F.when(F.col("gid") == 0, "country_chapter")
        .when(F.col("gid") == 1, "country")
        .when(F.col("gid") == 2, "chapter")
        .when(F.col("gid") == 3, "year")
    )
    return cube.select(level.alias("level"), "co_ano", "co_pais", "co_sh2", "lines", "fob")


MONTHS = [f"{m:02d}" for m in range(1, 13)]


def pivot_months_by_flow(facts: DataFrame) -> DataFrame:
    """Twelve monthly value columns per partner, flow and year, in one aggregation."""
    months = [F.sum(F.when(F.col("co_mes") == m, F.col("vl_fob"))).alias(f"m{m}") for m in MONTHS]
    return (
        facts.where(F.col("co_pais").isNotNull())
        .groupBy("movimentacao", "co_ano", "co_pais")
        .agg(*months, F.sum("vl_fob").alias("total"))
    )


def _balance(facts: DataFrame, keys: list[str]) -> DataFrame:
    agg = facts.groupBy(*keys).agg(
        _sum0(F.when(F.col("movimentacao") == EXPORT, F.col("vl_fob"))).alias("export_fob"),
        _sum0(F.when(F.col("movimentacao") == IMPORT, F.col("vl_fob"))).alias("import_fob"),
    )
    return agg.withColumn("balance", F.col("export_fob") - F.col("import_fob"))


def trade_balance_by_month(facts: DataFrame) -> DataFrame:
    return _balance(facts, ["co_ano", "co_mes"])


def trade_balance_by_country(facts: DataFrame, pais_names: DataFrame) -> DataFrame:
    bal = _balance(facts, ["co_ano", "co_pais"])
    return bal.join(pais_names, "co_pais", "left").select(
        "co_ano", "co_pais", "no_pais", "export_fob", "import_fob", "balance"
    )


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k (no gaps) within each group; ``rank`` is added.

    The filter on ``row_number`` lets Spark cut each partition to ``k`` rows
    before the final window (a group limit), so a large group is not
    shuffled whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_partner_countries(facts: DataFrame, pais_names: DataFrame, k: int = 10) -> DataFrame:
    agg = (
        facts.where(F.col("co_pais").isNotNull())
        .groupBy("movimentacao", "co_ano", "co_pais")
        .agg(F.sum("vl_fob").alias("fob"))
    )
    ranked = top_k(agg, ["movimentacao", "co_ano"], [F.col("fob").desc_nulls_last(), F.col("co_pais")], k)
    return ranked.join(pais_names, "co_pais", "left").select(
        "movimentacao", "co_ano", "rank", "co_pais", "no_pais", "fob"
    )


def top_products_by_country(facts: DataFrame, ncm_names: DataFrame, k: int = 5) -> DataFrame:
    agg = (
        facts.where(F.col("co_pais").isNotNull() & F.col("co_ncm").isNotNull())
        .groupBy("movimentacao", "co_ano", "co_pais", "co_ncm")
        .agg(F.sum("vl_fob").alias("fob"), F.sum("kg_liquido").alias("kg"))
    )
    ranked = top_k(agg, ["movimentacao", "co_ano", "co_pais"], [F.col("fob").desc_nulls_last(), F.col("co_ncm")], k)
    return ranked.join(ncm_names, "co_ncm", "left").select(
        "movimentacao", "co_ano", "co_pais", "rank", "co_ncm", "no_ncm_por", "fob", "kg"
    )


def exports_by_state(facts: DataFrame, uf_names: DataFrame) -> DataFrame:
    agg = _exports(facts).groupBy("co_ano", "sg_uf_ncm").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("kg_liquido").alias("kg"), F.sum("vl_fob").alias("fob")
    )
    w = Window.partitionBy("co_ano")
    return agg.join(uf_names, "sg_uf_ncm", "left").select(
        "co_ano", "sg_uf_ncm", "no_uf", "lines", "kg", "fob",
        _ratio(F.col("fob"), F.sum("fob").over(w)).alias("share"),
    )


def exports_by_chapter(facts: DataFrame, chapter_names: DataFrame) -> DataFrame:
    agg = (
        facts.withColumn("co_sh2", chapter(F.col("co_ncm")))
        .groupBy("movimentacao", "co_ano", "co_sh2")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("kg_liquido").alias("kg"), F.sum("vl_fob").alias("fob"))
    )
    return agg.join(chapter_names, "co_sh2", "left").select(
        "movimentacao", "co_ano", "co_sh2", "no_sh2_por", "lines", "kg", "fob"
    )


def trade_by_bloc(facts: DataFrame, links: DataFrame) -> DataFrame:
    """Value per bloc; a country in several blocs counts in each.

    Facts are first reduced to one row per flow, year and country, so the
    many-to-many join to blocs multiplies aggregated rows, not lines.
    """
    by_country = (
        facts.where(F.col("co_pais").isNotNull())
        .groupBy("movimentacao", "co_ano", "co_pais")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("vl_fob").alias("fob"))
    )
    return (
        by_country.join(links, "co_pais")
        .groupBy("movimentacao", "co_ano", "co_bloco")
        .agg(
            F.min("no_bloco").alias("no_bloco"),
            F.count(F.lit(1)).alias("countries"),
            F.sum("lines").alias("lines"),
            F.sum("fob").cast(DEC28).alias("fob"),
        )
    )


def exports_by_state_and_bloc(facts: DataFrame, links: DataFrame, uf_names: DataFrame) -> DataFrame:
    by_country = (
        _exports(facts).where(F.col("co_pais").isNotNull())
        .groupBy("co_ano", "sg_uf_ncm", "co_pais")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("vl_fob").alias("fob"))
    )
    agg = (
        by_country.join(links, "co_pais")
        .groupBy("co_ano", "sg_uf_ncm", "co_bloco")
        .agg(F.min("no_bloco").alias("no_bloco"), F.sum("lines").alias("lines"), F.sum("fob").cast(DEC28).alias("fob"))
    )
    return agg.join(uf_names, "sg_uf_ncm", "left").select(
        "co_ano", "sg_uf_ncm", "co_bloco", "no_uf", "no_bloco", "lines", "fob"
    )


def trade_by_isic_section(facts: DataFrame, product_section: DataFrame, section_names: DataFrame) -> DataFrame:
    """Value per industry section through each product's industry class.

    ``product_section`` maps ``co_ncm`` to ``co_isic_secao`` (one row per code).
    """
    by_product = facts.groupBy("movimentacao", "co_ano", "co_ncm").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("vl_fob").alias("fob")
    )
    agg = (
        by_product.join(product_section, "co_ncm", "left")
        .groupBy("movimentacao", "co_ano", "co_isic_secao")
        .agg(F.sum("lines").alias("lines"), F.sum("fob").cast(DEC28).alias("fob"))
    )
    return agg.join(section_names, "co_isic_secao", "left").select(
        "movimentacao", "co_ano", "co_isic_secao", "no_isic_secao", "lines", "fob"
    )


def trade_by_transport_mode(facts: DataFrame, via_names: DataFrame) -> DataFrame:
    agg = facts.groupBy("movimentacao", "co_ano", "co_via").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("kg_liquido").alias("kg"), F.sum("vl_fob").alias("fob")
    )
    return agg.join(via_names, "co_via", "left").select(
        "movimentacao", "co_ano", "co_via", "no_via", "lines", "kg", "fob"
    )


def top_customs_offices(facts: DataFrame, urf_names: DataFrame, k: int = 20) -> DataFrame:
    agg = (
        facts.where(F.col("co_urf").isNotNull())
        .groupBy("movimentacao", "co_ano", "co_urf")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("vl_fob").alias("fob"))
    )
    ranked = top_k(agg, ["movimentacao", "co_ano"], [F.col("fob").desc_nulls_last(), F.col("co_urf")], k)
    return ranked.join(urf_names, "co_urf", "left").select(
        "movimentacao", "co_ano", "rank", "co_urf", "no_urf", "lines", "fob"
    )


def import_origin_state_matrix(facts: DataFrame) -> DataFrame:
    cost = (
        F.coalesce(F.col("vl_fob"), F.lit(0)) + F.coalesce(F.col("vl_frete"), F.lit(0))
        + F.coalesce(F.col("vl_seguro"), F.lit(0))
    )
    return _imports(facts).groupBy("co_ano", "co_pais", "sg_uf_ncm").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("vl_fob").alias("fob"), F.sum(cost).cast("decimal(30,4)").alias("cif")
    )


def state_product_diversity(facts: DataFrame) -> DataFrame:
    return facts.groupBy("movimentacao", "co_ano", "sg_uf_ncm").agg(
        F.count_distinct("co_ncm").alias("products"),
        F.count_distinct("co_pais").alias("partners"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("vl_fob").alias("fob"),
    )


def seasonality_by_chapter(facts: DataFrame, year: int = 2022) -> DataFrame:
    monthly = (
        facts.where((F.col("co_ano") == year) & F.col("co_ncm").isNotNull() & F.col("co_mes").isNotNull())
        .groupBy("movimentacao", chapter(F.col("co_ncm")).alias("co_sh2"), "co_mes")
        .agg(F.sum("vl_fob").alias("fob"))
    )
    w = Window.partitionBy("movimentacao", "co_sh2")
    return monthly.withColumn("share", _ratio(F.col("fob"), F.sum("fob").over(w)))


def _pair_years(facts: DataFrame, closed_year: int, open_year: int) -> DataFrame:
    """Per flow, country and product: lines and value in each of the two years."""
    valid = facts.where(F.col("co_pais").isNotNull() & F.col("co_ncm").isNotNull())
    return valid.groupBy("movimentacao", "co_pais", "co_ncm").agg(
        F.count(F.when(F.col("co_ano") == closed_year, 1)).alias("lines_2022"),
        F.sum(F.when(F.col("co_ano") == closed_year, F.col("vl_fob"))).alias("fob_2022"),
        F.count(F.when(F.col("co_ano") == open_year, 1)).alias("lines_2023"),
        F.sum(F.when(F.col("co_ano") == open_year, F.col("vl_fob"))).alias("fob_2023"),
    )


def new_markets(facts: DataFrame, closed_year: int = 2022, open_year: int = 2023) -> DataFrame:
    pairs = _pair_years(facts, closed_year, open_year)
    return pairs.where((F.col("lines_2023") > 0) & (F.col("lines_2022") == 0)).select(
        "movimentacao", "co_pais", "co_ncm", "lines_2023", "fob_2023"
    )


def lost_markets(facts: DataFrame, closed_year: int = 2022, open_year: int = 2023) -> DataFrame:
    pairs = _pair_years(facts, closed_year, open_year)
    return pairs.where((F.col("lines_2022") > 0) & (F.col("lines_2023") == 0)).select(
        "movimentacao", "co_pais", "co_ncm", "lines_2022", "fob_2022"
    )


def top_growing_products(facts: DataFrame, ncm_names: DataFrame, k: int = 20,
                         closed_year: int = 2022, open_year: int = 2023) -> DataFrame:
    window = open_year_window(facts.where(F.col("co_ano").isin(closed_year, open_year)), open_year)
    agg = (
        window.where(F.col("co_ncm").isNotNull())
        .groupBy("movimentacao", "co_ncm")
        .agg(
            _sum0(F.when(F.col("co_ano") == closed_year, F.col("vl_fob"))).alias("fob_2022"),
            _sum0(F.when(F.col("co_ano") == open_year, F.col("vl_fob"))).alias("fob_2023"),
        )
        .withColumn("growth", F.col("fob_2023") - F.col("fob_2022"))
    )
    ranked = top_k(agg, ["movimentacao"], [F.col("growth").desc(), F.col("co_ncm")], k)
    return ranked.join(ncm_names, "co_ncm", "left").select(
        "movimentacao", "rank", "co_ncm", "no_ncm_por", "fob_2022", "fob_2023", "growth"
    )


def intra_industry_trade_index(facts: DataFrame) -> DataFrame:
    valid = facts.where(F.col("co_pais").isNotNull() & F.col("co_ncm").isNotNull())
    agg = valid.groupBy("co_ano", "co_pais", heading(F.col("co_ncm")).alias("co_sh4")).agg(
        _sum0(F.when(F.col("movimentacao") == EXPORT, F.col("vl_fob"))).alias("x"),
        _sum0(F.when(F.col("movimentacao") == IMPORT, F.col("vl_fob"))).alias("m"),
    )
    total = F.col("x") + F.col("m")
    gl = F.when(total != 0, 1.0 - F.abs(F.col("x") - F.col("m")).cast("double") / total.cast("double"))
    return agg.withColumn("gl", gl)


def unit_value_index_by_chapter(facts: DataFrame, closed_year: int = 2022, open_year: int = 2023) -> DataFrame:
    """Open-year unit values weighted by closed-year quantities, per chapter."""
    # The window's last month comes from all open-year lines, before the
    # lines without product, value or weight are set aside.
    window = open_year_window(facts.where(F.col("co_ano").isin(closed_year, open_year)), open_year).where(
        F.col("co_ncm").isNotNull() & F.col("vl_fob").isNotNull() & F.col("kg_liquido").isNotNull()
    )
    by_product = window.groupBy("movimentacao", "co_ncm").agg(
        F.sum(F.when(F.col("co_ano") == closed_year, F.col("vl_fob"))).alias("fob_a"),
        F.sum(F.when(F.col("co_ano") == closed_year, F.col("kg_liquido"))).alias("kg_a"),
        F.sum(F.when(F.col("co_ano") == open_year, F.col("vl_fob"))).alias("fob_b"),
        F.sum(F.when(F.col("co_ano") == open_year, F.col("kg_liquido"))).alias("kg_b"),
    )
    kept = by_product.where((F.col("kg_a") > 0) & (F.col("kg_b") > 0))
    p_b = F.col("fob_b").cast("double") / F.col("kg_b").cast("double")
    agg = kept.groupBy("movimentacao", chapter(F.col("co_ncm")).alias("co_sh2")).agg(
        F.count(F.lit(1)).alias("products"),
        F.sum(p_b * F.col("kg_a").cast("double")).alias("num"),
        F.sum(F.col("fob_a").cast("double")).alias("den"),
    )
    return agg.select("movimentacao", "co_sh2", "products", F.when(F.col("den") != 0, F.col("num") / F.col("den")).alias("index"))


def warehouse_year_summary(stored: DataFrame) -> DataFrame:
    """Rows, months and totals the warehouse holds per flow and year."""
    return stored.groupBy("movimentacao", "co_ano").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("co_mes").alias("months"),
        F.min("co_mes").alias("first_month"),
        F.max("co_mes").alias("last_month"),
        _sum0("vl_fob").alias("fob"),
        _sum0("kg_liquido").alias("kg"),
    )
