"""Small named operations of the loader (rows made up for the test)."""

from __future__ import annotations

import pytest

from tradeload.operators.facts import filter_year, has_rows, numeric_codes
from tradeload.sources.lookups import select_lookup_columns


def test_filter_year_has_rows_and_numeric_codes(spark):
    df = spark.createDataFrame(
        [(2022, "03", "0000", "004", "NA"), (2023, "12", "0A12", None, "SP"), (None, "1", "00001616", "010", "EX")],
        "co_ano smallint, co_mes string, co_ncm string, co_pais string, sg_uf_ncm string",
    )
    assert [r.co_mes for r in filter_year(df, 2022).collect()] == ["03"]
    assert has_rows(df) and not has_rows(filter_year(df, 1990))
    legacy = numeric_codes(df, ["co_mes", "co_ncm", "co_pais"]).orderBy("co_mes").collect()
    assert [(r.co_mes, r.co_ncm, r.co_pais, r.sg_uf_ncm) for r in legacy] == [
        ("1", "1616", "10", "EX"), ("12", "0A12", None, "SP"), ("3", "0", "4", "NA"),
    ]


def test_select_lookup_columns_keeps_listed_in_order(spark):
    df = spark.createDataFrame([("Brasil ", "105", "BRA")], "NO_PAIS string, CO_PAIS string, CO_PAIS_ISOA3 string")
    out = select_lookup_columns(df, "pais")
    assert out.columns == ["co_pais", "no_pais"] and out.collect()[0].no_pais == "Brasil "
    with pytest.raises(ValueError):
        select_lookup_columns(df.drop("NO_PAIS"), "pais")


def test_replace_marker_requires_one_bounded_row(spark):
    import tempfile

    from tradeload.plans.warehouse import read_marker, replace_marker
    from tradeload.schema import MARKER_SCHEMA

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/marker"
    # Made-up stamps and load times.
    two = spark.createDataFrame([("a", "01/01/2024 00:00:00"), ("b", "02/01/2024 00:00:00")], MARKER_SCHEMA)
    with pytest.raises(ValueError):
        replace_marker(spark, two, path)
    too_long = spark.createDataFrame([("x" * 256, "01/01/2024 00:00:00")], MARKER_SCHEMA)
    with pytest.raises(ValueError):
        replace_marker(spark, too_long, path)
    assert read_marker(spark, path) is None
    replace_marker(spark, spark.createDataFrame([("04/08/2023 15:07", "05/08/2023 21:00:00")], MARKER_SCHEMA), path)
    assert [tuple(r) for r in read_marker(spark, path).collect()] == [("04/08/2023 15:07", "05/08/2023 21:00:00")]


def test_facts_are_written_by_month_without_sorting_them(spark, scratch):
    columns = "co_ncm string, co_ano smallint, co_mes string"
    spark.createDataFrame([("0101", 2022, "01"), ("0102", 2023, "02"), ("0103", 2022, "01")], columns).createOrReplaceTempView("lines")
    spark.sql(f"create table by_month ({columns}) using parquet partitioned by (co_ano, co_mes) location '{scratch}/by_month'")
    try:
        plan = spark.sql("explain insert into by_month select * from lines").collect()[0][0]
    finally:
        spark.sql("drop table by_month")
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
