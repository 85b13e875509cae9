"""One wide table of all stored facts with the names behind their codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradeload.config import configure, written
from tradeload.operators.dimensions import country_dimension, lookup_names, product_dimension
from tradeload.plans.warehouse import Warehouse, create_fact_table, read_fact_table, replace_partitioned_table
from tradeload.schema import FLOWS, IMPORT_MEASURES

MART_TABLE = "trade_mart"
MART_PARTITIONS = ("movimentacao", "co_ano")
MART_COLUMNS = (
    "movimentacao", "co_ano", "co_mes", "co_ncm", "no_ncm_por", "co_sh4", "no_sh4_por", "co_sh2", "no_sh2_por",
    "co_isic_secao", "no_isic_secao", "co_unid", "sg_unid", "co_pais", "no_pais", "blocs", "sg_uf_ncm", "no_uf",
    "no_regiao", "co_via", "no_via", "co_urf", "no_urf", *IMPORT_MEASURES,
)


def with_names(facts: DataFrame, landed: DataFrame) -> DataFrame:
    """Facts with product, unit, partner, state, transport and office names, and the partner's blocs.

    Every fact stays one row.  Codes match as exact text; a null or unknown code
    leaves its names null.
    """
    product = product_dimension(landed).select(
        "co_ncm", "no_ncm_por", "co_sh4", "no_sh4_por", "co_sh2", "no_sh2_por", "co_isic_secao", "no_isic_secao"
    )
    names = {
        "co_ncm": product,
        "co_pais": country_dimension(landed).select("co_pais", "no_pais", "blocs"),
        "co_unid": lookup_names(landed, "unidade", "co_unid", "sg_unid"),
        "co_via": lookup_names(landed, "via", "co_via", "no_via"),
        "co_urf": lookup_names(landed, "urf", "co_urf", "no_urf"),
        "sg_uf_ncm": lookup_names(landed, "uf", "sg_uf", "no_uf", "no_regiao", key_alias="sg_uf_ncm"),
    }
    return reduce(lambda found, code: found.join(written(names[code]), code, "left"), names, facts).select(*MART_COLUMNS)


def publish_trade_mart(spark: SparkSession, landed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the warehouse's wide table by all stored facts of both flows with their names.

    The table is partitioned by flow and year.  A failing run leaves the earlier
    table as it was.  Returns the table.
    """
    configure(spark)
    facts = []
    for flow in FLOWS:
        create_fact_table(spark, warehouse.fact_path(flow), flow)
        facts.append(read_fact_table(spark, warehouse.fact_path(flow), flow))
    named = with_names(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts), landed)
    path = warehouse.path(MART_TABLE)
    replace_partitioned_table(named, path, MART_PARTITIONS)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in named.schema])
    return spark.read.schema(schema).parquet(path).select(*MART_COLUMNS)
