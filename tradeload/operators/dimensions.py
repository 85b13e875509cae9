"""Lookup-backed dimensions and the joins that attach names to facts.

Lookups are catalogues (countries, products, offices ...) whose size does not
grow with the fact data.  Adaptive execution broadcasts them by their measured
size in bytes and shuffles what is larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeload.sources.lookups import lookup


def names_by_code(table: DataFrame, key: str, *names: str, key_alias: str | None = None) -> DataFrame:
    """One row per non-null code with the smallest of each name column.

    Several records may share a code; the smallest text wins, so the join to
    facts stays many-to-one.
    """
    out = table.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.min(n).alias(n) for n in names])
    if key_alias:
        out = out.withColumnRenamed(key, key_alias)
    return out


def lookup_names(landed: DataFrame, table: str, key: str, *names: str,
                 key_alias: str | None = None) -> DataFrame:
    return names_by_code(lookup(landed, table), key, *names, key_alias=key_alias)


def product_dimension(landed: DataFrame) -> DataFrame:
    """One row per product code with its unit, heading, chapter and industry names."""
    ncm = lookup(landed, "ncm").where(F.col("co_ncm").isNotNull()).groupBy("co_ncm").agg(
        *[F.min(c).alias(c) for c in ("no_ncm_por", "co_unid", "co_sh6", "co_isic_classe")]
    )
    unid = lookup_names(landed, "unidade", "co_unid", "no_unid", "sg_unid")
    sh = lookup_names(landed, "ncm_sh", "co_sh6", "no_sh6_por", "co_sh4", "no_sh4_por", "co_sh2", "no_sh2_por")
    isic = lookup_names(landed, "ncm_isic", "co_isic_classe", "no_isic_classe", "co_isic_secao", "no_isic_secao")
    joined = ncm.join(unid, "co_unid", "left").join(sh, "co_sh6", "left").join(isic, "co_isic_classe", "left")
    return joined.select(
        "co_ncm", "no_ncm_por", "co_unid", "no_unid", "sg_unid", "co_sh6", "no_sh6_por", "co_sh4",
        "no_sh4_por", "co_sh2", "no_sh2_por", "co_isic_classe", "no_isic_classe", "co_isic_secao",
        "no_isic_secao",
    )


def bloc_links(landed: DataFrame) -> DataFrame:
    """Distinct ``co_pais, co_bloco`` links with the smallest bloc name per bloc."""
    blocos = lookup(landed, "blocos").where(F.col("co_pais").isNotNull() & F.col("co_bloco").isNotNull())
    links = blocos.select("co_pais", "co_bloco").distinct()
    names = blocos.groupBy("co_bloco").agg(F.min("no_bloco").alias("no_bloco"))
    return links.join(names, "co_bloco", "left")


def country_dimension(landed: DataFrame) -> DataFrame:
    """One row per country code with its name and its blocs in ascending order."""
    pais = lookup(landed, "pais").where(F.col("co_pais").isNotNull()).groupBy("co_pais").agg(
        F.min("no_pais").alias("no_pais")
    )
    blocs = bloc_links(landed).groupBy("co_pais").agg(
        F.array_sort(F.collect_list(F.struct("co_bloco", "no_bloco"))).alias("b")
    )
    return pais.join(blocs, "co_pais", "left").select(
        "co_pais",
        "no_pais",
        F.coalesce(F.col("b.co_bloco"), F.array().cast("array<string>")).alias("blocs"),
        F.coalesce(F.col("b.no_bloco"), F.array().cast("array<string>")).alias("bloc_names"),
    )
