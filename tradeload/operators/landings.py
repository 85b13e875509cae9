"""What the yearly files said at each of their landings.

A landing is one arrival of a yearly file with at least one line.  From its
arrival until the file's next landing, a file stands as that landing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradeload.config import materialize
from tradeload.operators.complexity import with_one_row
from tradeload.operators.facts import bad_column, typed_lines
from tradeload.schema import FILE_PREFIX, raw_line_schema


def landed_lines(lines: DataFrame, earlier_lines: DataFrame, landed: DataFrame, flow: str) -> DataFrame:
    """The raw lines of all landings of one flow's files, with ``landed_at``.

    ``lines`` are those of the current landings, which arrived when ``landed``
    says; files missing there have no current landing.
    """
    names = raw_line_schema(flow).names
    arrivals = landed.select(F.col("file_name").alias("src_file"), "landed_at")
    current = lines.select(*names).join(arrivals, "src_file").select(*names, "landed_at")
    earlier = earlier_lines.where(F.col("src_file").startswith(f"{FILE_PREFIX[flow]}_"))
    return current.union(earlier.select(*names, F.col("landed_at").cast("timestamp")))


def landed_facts(lines: dict[str, DataFrame], earlier_lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Typed lines of all landings of all flows, with ``landed_at`` and ``conforms``.

    Lines that a typed load refuses have ``conforms`` false.
    """
    parts = []
    for flow, current in lines.items():
        raw = landed_lines(current, earlier_lines, landed, flow).withColumn("conforms", bad_column(flow).isNull())
        parts.append(typed_lines(raw, flow, extra=("src_file", "landed_at", "conforms")))
    return reduce(DataFrame.union, parts)


def total(value: Column) -> Column:
    """A sum of measures, 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,4)")


def monthly_trade_vintages(facts: DataFrame) -> DataFrame:
    """Each month's lines and FOB value as known after every landing, and how far that revised the first figure.

    ``facts`` are those of ``landed_facts``.  One aggregation reads them; the rest
    works on a row per landing and month.
    """
    good = F.col("conforms")
    months = materialize(
        facts.groupBy(
            "movimentacao", "src_file", "landed_at", "conforms", F.when(good, F.col("co_ano")).alias("co_ano"),
            F.when(good, F.col("co_mes")).alias("co_mes"),
        ).agg(F.count("*").alias("lines"), total(F.col("vl_fob")).alias("fob"))
    )
    # A landing whose lines are all refused still replaces the one before it.
    landings = months.select("src_file", "landed_at").distinct()
    by_arrival = Window.partitionBy("src_file").orderBy("landed_at")
    standing = landings.withColumn("until", F.lead("landed_at").over(by_arrival))
    arrivals = landings.agg(F.collect_set("landed_at").alias("arrivals"))
    instants = F.filter(
        "arrivals", lambda at: (at >= F.col("landed_at")) & (F.col("until").isNull() | (at < F.col("until")))
    )
    standing = with_one_row(standing, arrivals).select("src_file", "landed_at", F.explode(instants).alias("as_of"))
    known = months.where("conforms").join(standing, ["src_file", "landed_at"])
    since = Window.partitionBy("movimentacao", "co_ano", "co_mes").orderBy("as_of")
    first = F.first("fob").over(since)
    return known.select(
        "as_of", "movimentacao", "co_ano", "co_mes", "landed_at", "lines", "fob", first.alias("first_fob"),
        (F.col("fob") - first).cast("decimal(28,4)").alias("revision"),
    )
