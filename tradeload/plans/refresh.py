"""The loader's jobs: refresh facts by year, replace lookups, record the marker.

Inputs are DataFrames of landed data (raw fact lines, landed file headers and
lookup bodies, page fetches); outputs are Parquet tables under a
``Warehouse`` root.  Only headers, per-year counts and the stamp reach the
Spark driver; every row-level step runs in the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeload.config import configure, materialize
from tradeload.functions.stamps import format_load_time, local_load_time
from tradeload.operators.facts import conform_facts, quarantine_lines
from tradeload.operators.reconcile import plan_refresh, source_counts, stored_counts
from tradeload.operators.stamps import current_page, first_marker
from tradeload.plans.warehouse import (
    Warehouse,
    append_facts,
    create_fact_table,
    read_fact_table,
    read_marker,
    read_quarantine,
    replace_marker,
    replace_months,
    replace_quarantine,
    replace_table,
    replace_years,
)
from tradeload.schema import (
    CLOSED_YEARS,
    EXPECTED_HEADER,
    EXPORT,
    IMPORT,
    LOOKUPS,
    MARKER_SCHEMA,
    MARKER_TEXT_LIMIT,
    OPEN_YEARS,
    fact_file_name,
)
from tradeload.sources.lookups import lookup_from_records, missing_lookup_columns, parse_bodies

PLAN_SCHEMA = "co_ano smallint, source_rows bigint, stored_rows bigint, reload boolean"
# Folder under the warehouse root where a lookup refresh stages its tables.
LOOKUP_STAGING = "_staging_lookups"


class LoadRefused(ValueError):
    """A landed file or page cannot be loaded; nothing was written."""


def check_headers(landed: DataFrame, flow: str, years: Iterable[int]) -> None:
    """Refuse unless every listed year's file landed with the expected header."""
    names = [fact_file_name(flow, y) for y in years]
    found = {r["file_name"]: r["header"] for r in landed.where(F.col("file_name").isin(names)).select("file_name", "header").collect()}
    for name in names:
        if name not in found:
            raise LoadRefused(f"{name}: file has not landed")
        if found[name] != EXPECTED_HEADER[flow]:
            raise LoadRefused(f"{name}: unexpected header {found[name]!r}")


def refresh_facts(spark: SparkSession, flow: str, lines: DataFrame, landed: DataFrame, warehouse: Warehouse,
                  closed_years: Iterable[int] = CLOSED_YEARS, open_years: Iterable[int] = OPEN_YEARS,
                  force: bool = False) -> DataFrame:
    """Reload the flow's years whose counts differ (closed) or that are open.

    Returns the reconciliation plan ``co_ano, source_rows, stored_rows,
    reload``, computed before anything is written.
    """
    configure(spark)
    closed_years, open_years = list(closed_years), list(open_years)
    years = closed_years + open_years
    check_headers(landed, flow, years)
    path = warehouse.fact_path(flow)
    create_fact_table(spark, path, flow)
    stored = read_fact_table(spark, path, flow)
    plan_rows = plan_refresh(
        spark, source_counts(lines, flow, years), stored_counts(stored, years), closed_years, open_years, force
    ).collect()
    reload = [r["co_ano"] for r in plan_rows if r["reload"]]
    # Lines that are reloaded are checked as they are written; those of the other listed years here.
    unread = [fact_file_name(flow, y) for y in years if y not in reload]
    refused = quarantine_lines(lines.where(F.col("src_file").isin(unread)), flow).select("src_file", "bad_column").head(1)
    if refused:
        raise LoadRefused(f"{refused[0]['src_file']}: a line has an unusable {refused[0]['bad_column']}")
    if reload:
        files = [fact_file_name(flow, y) for y in reload]
        rows = conform_facts(lines.where(F.col("src_file").isin(files)), flow)
        replace_years(spark, rows, path, flow, reload)
    return spark.createDataFrame([tuple(r) for r in plan_rows], PLAN_SCHEMA)


def refresh_exports(spark: SparkSession, lines: DataFrame, landed: DataFrame, warehouse: Warehouse,
                    closed_years: Iterable[int] = CLOSED_YEARS, open_years: Iterable[int] = OPEN_YEARS,
                    force: bool = False) -> DataFrame:
    return refresh_facts(spark, EXPORT, lines, landed, warehouse, closed_years, open_years, force)


def refresh_imports(spark: SparkSession, lines: DataFrame, landed: DataFrame, warehouse: Warehouse,
                    closed_years: Iterable[int] = CLOSED_YEARS, open_years: Iterable[int] = OPEN_YEARS,
                    force: bool = False) -> DataFrame:
    return refresh_facts(spark, IMPORT, lines, landed, warehouse, closed_years, open_years, force)


def quarantine_refused(spark: SparkSession, lines: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Replace the quarantine tables with every line of each flow that a typed load must refuse.

    The tables keep all raw fields and name the first failing column.  Returns
    ``src_file, line_no, bad_column`` of all flows, read from them.
    """
    listed = []
    for flow, raw in lines.items():
        path = warehouse.quarantine_path(flow)
        replace_quarantine(quarantine_lines(raw, flow), path)
        listed.append(read_quarantine(spark, path, flow).select("src_file", "line_no", "bad_column"))
    return reduce(DataFrame.union, listed)


def check_lookups(landed: DataFrame) -> None:
    """Refuse unless all nine lookup files landed with their listed columns."""
    problems = [
        (r["file_name"], r["missing"], r["landed"])
        for r in missing_lookup_columns(landed).collect()
        if r["missing"] or not r["landed"]
    ]
    if problems:
        raise LoadRefused(f"lookup files not loadable: {problems}")


def refresh_lookups(spark: SparkSession, landed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the nine lookup tables with the listed columns of their landed files.

    Fails before writing anything when a file is missing or lacks a listed
    column.  Returns ``table_name, row_count``.
    """
    check_lookups(landed)
    files = [file_name for file_name, _ in LOOKUPS.values()]
    # Split every body once; each table then picks its columns from the records.
    records = materialize(parse_bodies(landed.where(F.col("file_name").isin(files))))
    # All nine tables are written to a staging folder first: a failure there
    # leaves every current table as it was.  Installing then copies
    # already-validated, small tables.
    for name in LOOKUPS:
        replace_table(lookup_from_records(records, name), warehouse.path(f"{LOOKUP_STAGING}/{name}"))
    for name in LOOKUPS:
        replace_table(spark.read.parquet(warehouse.path(f"{LOOKUP_STAGING}/{name}")), warehouse.path(name))
    per_file = {r["file_name"]: r["n"] for r in records.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = [(name, int(per_file.get(file_name, 0))) for name, (file_name, _) in LOOKUPS.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _timestamp(now: datetime) -> Column:
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def build_marker(spark: SparkSession, stamp: str, now: datetime) -> DataFrame:
    """The one marker row: the stamp and the load time at UTC-3, day first."""
    row = spark.range(1).select(
        F.lit(stamp).cast("string").alias("ultima_atualizacao"),
        format_load_time(local_load_time(_timestamp(now))).alias("ultima_carga"),
    )
    limit = MARKER_TEXT_LIMIT
    checked = row.select(
        *[
            F.when(F.col(c).isNull() | (F.length(c) > limit), F.raise_error(F.lit(f"{c} is null or longer than {limit}")))
            .otherwise(F.col(c))
            .cast("string")
            .alias(c)
            for c in ("ultima_atualizacao", "ultima_carga")
        ]
    )
    return spark.createDataFrame(checked.collect(), MARKER_SCHEMA)


def page_stamp_now(pages: DataFrame) -> str:
    """The stamp of the latest status-200 fetch; refuses when there is none."""
    rows = current_page(pages).collect()
    if not rows or rows[0]["stamp"] is None:
        raise LoadRefused("the current page carries no update stamp")
    return rows[0]["stamp"]


def record_load(spark: SparkSession, pages: DataFrame, warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Replace the marker with the current stamp and load time; returns the marker."""
    configure(spark)
    now = now or utc_now()
    marker = build_marker(spark, page_stamp_now(pages), now)
    replace_marker(spark, marker, warehouse.marker_path())
    return marker


def previous_stamp(spark: SparkSession, warehouse: Warehouse) -> str | None:
    markers = read_marker(spark, warehouse.marker_path())
    if markers is None:
        return None
    rows = first_marker(markers).collect()
    return rows[0][0] if rows else None


def refresh_if_changed(spark: SparkSession, pages: DataFrame, landed: DataFrame, export_lines: DataFrame,
                       import_lines: DataFrame, warehouse: Warehouse, now: datetime | None = None,
                       closed_years: Iterable[int] = CLOSED_YEARS, open_years: Iterable[int] = OPEN_YEARS,
                       after_step: Callable[[str], None] | None = None) -> DataFrame:
    """Daily entry point: reload everything when the publisher's stamp changed.

    ``now`` is taken once, before any load.  Lookups, exports and imports run
    in that order and the marker is written last, so a failure at any step
    leaves the old marker and the next run repeats the whole refresh.
    ``after_step`` is called with each finished step's name (for monitoring
    or to stop a run part-way).
    Returns ``page_stamp, previous_stamp, changed``.
    """
    configure(spark)
    now = now or utc_now()
    stamp = page_stamp_now(pages)
    previous = previous_stamp(spark, warehouse)
    changed = previous is None or previous != stamp
    if changed:
        steps = (
            ("lookups", lambda: refresh_lookups(spark, landed, warehouse)),
            ("exports", lambda: refresh_exports(spark, export_lines, landed, warehouse, closed_years, open_years)),
            ("imports", lambda: refresh_imports(spark, import_lines, landed, warehouse, closed_years, open_years)),
            ("marker", lambda: replace_marker(spark, build_marker(spark, stamp, now), warehouse.marker_path())),
        )
        for name, step in steps:
            step()
            if after_step is not None:
                after_step(name)
    return spark.createDataFrame([(stamp, previous, changed)], "page_stamp string, previous_stamp string, changed boolean")


def append_fact_file(spark: SparkSession, lines: DataFrame, flow: str, file_name: str, warehouse: Warehouse) -> DataFrame:
    """Append every line of one file to its fact table, typed and tagged, in one job.

    Repeats are kept, so appending the same file twice doubles its rows; a
    refused line fails the job and nothing is appended.  Returns the table.
    """
    configure(spark)
    path = warehouse.fact_path(flow)
    create_fact_table(spark, path, flow)
    append_facts(conform_facts(lines.where(F.col("src_file") == file_name), flow), path)
    return read_fact_table(spark, path, flow)


def merge_monthly_revisions(spark: SparkSession, lines: DataFrame, flow: str, file_name: str,
                            warehouse: Warehouse) -> DataFrame:
    """Upsert a year month by month from one file.

    Stored months that occur in the file are replaced by the file's lines;
    stored months absent from the file stay, and so do their files.  Lines
    without a month make up a month of their own.  A failing write leaves every
    old row in place, and merging twice changes nothing.  Returns the table.
    """
    configure(spark)
    path = warehouse.fact_path(flow)
    create_fact_table(spark, path, flow)
    replace_months(conform_facts(lines.where(F.col("src_file") == file_name), flow), path)
    return read_fact_table(spark, path, flow)
