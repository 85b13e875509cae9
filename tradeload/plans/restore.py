"""Putting stored years back to what their files said at an earlier time."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeload.config import configure, materialize
from tradeload.functions.codes import file_year
from tradeload.operators.facts import conform_facts, quarantine_lines
from tradeload.operators.landings import landed_lines, total
from tradeload.plans.refresh import LoadRefused
from tradeload.plans.warehouse import Warehouse, create_fact_table, read_fact_table, replace_years
from tradeload.schema import fact_file_name


def _held(spark: SparkSession, warehouse: Warehouse, flow: str, years: list[int], when: str) -> DataFrame:
    """Rows and FOB value of each listed stored year, as they are now."""
    stored = read_fact_table(spark, warehouse.fact_path(flow), flow).where(F.col("co_ano").isin(years))
    return materialize(
        stored.groupBy("co_ano").agg(F.count("*").alias(f"rows_{when}"), total(F.col("vl_fob")).alias(f"fob_{when}"))
    )


def restore_facts_as_of(spark: SparkSession, lines: dict[str, DataFrame], earlier_lines: DataFrame, landed: DataFrame,
                        warehouse: Warehouse, as_of: str, years: Iterable[int]) -> DataFrame:
    """Replace each flow's listed years by the lines of their latest landing at ``as_of``.

    ``as_of`` is a time such as ``2023-10-01 00:00:00`` in the session's zone
    (UTC).  A year without a landing by then stays as it is.  All chosen lines of
    all flows are checked before anything is written.  Returns one row per flow
    and year: the chosen landing, and rows and FOB value before and after.
    """
    configure(spark)
    years = sorted({int(y) for y in years})
    chosen = {}
    for flow, current in lines.items():
        files = [fact_file_name(flow, y) for y in years]
        known = landed_lines(current, earlier_lines, landed, flow).where(
            F.col("src_file").isin(files) & (F.col("landed_at") <= F.lit(as_of).cast("timestamp"))
        )
        latest = materialize(known.groupBy("src_file").agg(F.max("landed_at").alias("landed_at")))
        # One row per listed year.
        chosen[flow] = known.join(F.broadcast(latest), ["src_file", "landed_at"]), latest
        refused = quarantine_lines(chosen[flow][0], flow).select("src_file", "line_no", "bad_column").head(1)
        if refused:
            raise LoadRefused("{}: line {} has an unusable {}".format(*refused[0]))
    report = []
    for flow, (rows, latest) in chosen.items():
        path = warehouse.fact_path(flow)
        create_fact_table(spark, path, flow)
        before = _held(spark, warehouse, flow, years, "before")
        landings = latest.select(file_year(F.col("src_file")).cast("smallint").alias("co_ano"), "landed_at")
        restored = [r["co_ano"] for r in landings.collect()]
        if restored:
            replace_years(spark, conform_facts(rows, flow), path, flow, restored)
        listed = spark.createDataFrame([(flow, y) for y in years], "movimentacao string, co_ano smallint")
        tables = (landings, before, _held(spark, warehouse, flow, years, "after"))
        joined = reduce(lambda left, right: left.join(right, "co_ano", "left"), tables, listed)
        report.append(joined.fillna(0, ["rows_before", "rows_after", "fob_before", "fob_after"]))
    columns = ("movimentacao", "co_ano", "landed_at", "rows_before", "rows_after", "fob_before", "fob_after")
    return reduce(DataFrame.union, [r.select(*columns) for r in report])
