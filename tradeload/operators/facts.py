"""Typing, checking and tagging the raw lines of the yearly fact files.

Raw lines arrive with every field as text (null when empty).  A typed load
binds them to the warehouse DDL: the year as ``smallint``, codes as text of a
bounded length, measures as ``decimal(18,4)`` rounded half away from zero.
All checks are column expressions, so they run inside whole-stage codegen in
the same pass that reads the lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeload.functions.codes import file_year
from tradeload.functions.measures import measure_conforms, parse_measure
from tradeload.schema import (
    CODE_COLUMNS,
    CODE_LENGTHS,
    EXPORT,
    FLOWS,
    IMPORT,
    IMPORT_MEASURES,
    MEASURES,
    STORED_COLUMNS,
    fact_file_name,
)

# Column order of the conformed fact view shared by both flows.
FACT_VIEW_COLUMNS = (
    ("src_file", "line_no", "movimentacao", "co_ano") + CODE_COLUMNS + IMPORT_MEASURES
)
VALUE_COLUMNS = ("co_ano",) + CODE_COLUMNS + IMPORT_MEASURES

DEFAULT_YEARS = (2022, 2023)


def column_failures(flow: str) -> list[tuple[str, Column]]:
    """(column, failing condition) pairs in file column order."""
    # The year must be present and equal, as text, to the year in the file name.
    checks = [("co_ano", ~F.coalesce(F.col("co_ano") == file_year(F.col("src_file")), F.lit(False)))]
    for code, limit in CODE_LENGTHS.items():
        checks.append((code, F.coalesce(F.length(code) > limit, F.lit(False))))
    for measure in MEASURES[flow]:
        checks.append((measure, ~measure_conforms(F.col(measure))))
    return checks


def bad_column(flow: str) -> Column:
    """Lower-case name of the first column a typed load must refuse, or null."""
    checks = column_failures(flow)
    expr = F.lit(None).cast("string")
    for name, failing in reversed(checks):
        expr = F.when(failing, F.lit(name)).otherwise(expr)
    return expr


def typed_columns(flow: str) -> list[Column]:
    """Warehouse-typed value columns of a raw line (without the flow tag)."""
    cols = [F.col("co_ano").try_cast("smallint").alias("co_ano")]
    cols += [F.col(c) for c in CODE_COLUMNS]
    cols += [parse_measure(F.col(m)).alias(m) for m in MEASURES[flow]]
    return cols


def tag_flow(df: DataFrame, flow: str) -> DataFrame:
    """Add the column that tells exports from imports."""
    return df.withColumn("movimentacao", F.lit(flow))


def typed_lines(lines: DataFrame, flow: str, extra: Iterable[str] = ("src_file", "line_no")) -> DataFrame:
    """Raw lines of one flow typed as the warehouse stores them.

    The columns named by ``extra``, by default the line's identity, are kept in
    front.  Import-only measures are added as nulls for exports so both flows
    share one layout.
    """
    measures = [
        F.col(m) if m in MEASURES[flow] else F.lit(None).cast("decimal(18,4)").alias(m) for m in IMPORT_MEASURES
    ]
    typed = tag_flow(lines.select(*extra, *typed_columns(flow)), flow)
    return typed.select(*extra, "movimentacao", "co_ano", *CODE_COLUMNS, *measures)


def file_names(flow: str, years: Iterable[int]) -> list[str]:
    return [fact_file_name(flow, y) for y in years]


def current_facts(export_lines: DataFrame, import_lines: DataFrame,
                  years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Every line of the listed years' files of both flows, typed and tagged.

    The ``src_file`` filter reaches the Parquet scan as a pushed filter, and
    only the referenced columns are read.
    """
    years = tuple(years)
    parts = []
    for flow, lines in ((EXPORT, export_lines), (IMPORT, import_lines)):
        chosen = lines.where(F.col("src_file").isin(file_names(flow, years)))
        parts.append(typed_lines(chosen, flow))
    return parts[0].unionByName(parts[1])


def filter_year(df: DataFrame, year: int) -> DataFrame:
    """Rows of one year; on a year-partitioned table this prunes partitions."""
    return df.where(F.col("co_ano") == int(year))


def has_rows(df: DataFrame) -> bool:
    """Whether a frame has at least one row (stops at the first row found)."""
    return not df.isEmpty()


def numeric_codes(df: DataFrame, columns: Iterable[str] = CODE_COLUMNS) -> DataFrame:
    """The legacy form of the listed code columns: digit-only codes lose leading zeros."""
    from tradeload.functions.codes import numeric_code

    wanted = set(columns)
    return df.select(*[numeric_code(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns])


def conform_facts(lines: DataFrame, flow: str) -> DataFrame:
    """Warehouse-typed rows that fail the whole job on the first refused line.

    The check sits inside the projection that is written, so validation and
    the write share one pass over the lines, and a failing job commits
    nothing.
    """
    bad = bad_column(flow)
    message = F.concat_ws(" ", F.lit("refused line"), F.col("src_file"), F.col("line_no").cast("string"),
                          F.lit("in column"), bad)
    typed = typed_columns(flow)
    guarded_year = F.when(bad.isNotNull(), F.raise_error(message)).otherwise(typed[0]).cast("smallint")
    return tag_flow(lines.select(guarded_year.alias("co_ano"), *typed[1:]), flow).select(*STORED_COLUMNS[flow])


def conforming_facts(lines: DataFrame, flow: str) -> DataFrame:
    """Warehouse-typed rows of the lines that a typed load accepts; the others are left out."""
    accepted = lines.where(bad_column(flow).isNull())
    return tag_flow(accepted.select(*typed_columns(flow)), flow).select(*STORED_COLUMNS[flow])


def quarantine_lines(lines: DataFrame, flow: str) -> DataFrame:
    """Every raw line of one flow that a typed load must refuse.

    Keeps all raw fields and adds ``bad_column``, the first failing column.
    """
    return lines.withColumn("bad_column", bad_column(flow)).where(F.col("bad_column").isNotNull())


def all_quarantined(export_lines: DataFrame, import_lines: DataFrame) -> DataFrame:
    """``src_file, line_no, bad_column`` over both flows."""
    parts = [
        quarantine_lines(lines, flow).select("src_file", "line_no", "bad_column")
        for flow, lines in ((EXPORT, export_lines), (IMPORT, import_lines))
    ]
    return parts[0].unionByName(parts[1])


__all__ = [
    "FACT_VIEW_COLUMNS",
    "FLOWS",
    "VALUE_COLUMNS",
    "all_quarantined",
    "bad_column",
    "conform_facts",
    "conforming_facts",
    "current_facts",
    "filter_year",
    "has_rows",
    "numeric_codes",
    "quarantine_lines",
    "tag_flow",
    "typed_columns",
    "typed_lines",
]
