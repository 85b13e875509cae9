"""Yearly fact files in a landing folder: header check and raw-line scan.

A yearly file is ``;``-separated, Latin-1 by default, with a header of
double-quoted upper-case names.  Every field is read as text (never
inferred, so ``01`` keeps its zero) and an empty field is null.  The scan
yields the same raw-line layout as the landed line tables: ``src_file``,
``line_no`` and the fields in file order.

A quoted field may hold line breaks.  Many tasks read a large file, each one a
split of it, so a task can't see whether its first line starts a record.  That
follows from the number of quotes before it: an odd number leaves a field open.
Quotes are counted per split first.  Only the splits that such a field touches
are then put together line by line; all others parse each line on its own.

``line_no`` is unique within a file and grows with the position in it: it
is the byte offset of the file's split plus the line's place in the split.  A
line has at least one byte, so the numbers of one split end before the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradeload.config import materialize
from tradeload.schema import EXPORT, FILE_COLUMNS, IMPORT

# Spark's increasing ids hold a row's place within its task in their low 33 bits.
_PLACE_IN_TASK = (1 << 33) - 1


def line_number(split_start: Column, row_id: Column) -> Column:
    """A row's number from its split's byte offset and its increasing id."""
    return split_start + row_id.bitwiseAND(F.lit(_PLACE_IN_TASK)) + 2


def read_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``src_file, header``: the first line of every file (empty files have none).

    Reading a file stops after its first line.
    """
    found = []
    for path in paths:
        lines = spark.read.text(path).where(F.col("_metadata.file_block_start") == 0)
        found += lines.select("_metadata.file_name", "value").head(1)
    return spark.createDataFrame([tuple(row) for row in found], "src_file string, header string")


def text_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """``src_file, split, line_no, text`` of a file's lines, the header left out."""
    place, start = F.monotonically_increasing_id(), F.col("_metadata.file_block_start")
    return (
        spark.read.text(path, lineSep="\n")
        .select(
            F.col("_metadata.file_name").alias("src_file"), start.alias("split"), line_number(start, place).alias("line_no"),
            F.decode(F.col("value").cast("binary"), encoding).alias("text"),
        )
        .where(F.col("line_no") > line_number(F.lit(0), F.lit(0)))
    )


def _odd_quotes(text: Column) -> Column:
    """1 if a line has an odd number of quotes, else 0."""
    return (F.char_length(text) - F.char_length(F.translate(text, '"', ""))) % 2


def open_splits(lines: DataFrame) -> DataFrame:
    """``src_file, split, before`` of the splits that a field with a line break touches.

    ``before`` is 1 if the split starts inside such a field, else 0.
    """
    counted = lines.groupBy("src_file", "split").agg(F.sum(_odd_quotes(F.col("text"))).alias("odd"))
    earlier = Window.partitionBy("src_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2
    return counted.withColumn("before", before).where((F.col("odd") > 0) | (F.col("before") == 1)).drop("odd")


def whole_records(lines: DataFrame, touched: DataFrame) -> DataFrame:
    """``src_file, line_no, text`` of every record in the touched splits; ``line_no`` is its first line's."""
    in_split = Window.partitionBy("src_file", "split").orderBy("line_no")
    quotes = F.coalesce(F.sum(_odd_quotes(F.col("text"))).over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.when((F.col("before") + quotes) % 2 == 0, F.col("line_no"))
    found = lines.join(touched, ["src_file", "split"]).withColumn("starts", starts).withColumn(
        "record", F.last("starts", ignorenulls=True).over(in_split)
    )
    found = materialize(found.select("src_file", "split", "line_no", "text", "record"))
    # Lines ahead of a split's first record belong to the last record before.
    earlier = Window.partitionBy("src_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    last = found.groupBy("src_file", "split").agg(F.max("record").alias("last"))
    carried = last.withColumn("carried", F.last("last", ignorenulls=True).over(earlier)).drop("last")
    joined = found.join(carried, ["src_file", "split"]).groupBy(
        "src_file", F.coalesce("record", "carried").alias("line_no")
    ).agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
    return joined.select("src_file", "line_no", F.array_join("parts.text", "\n").alias("text"))


def scan_fact_csv(spark: SparkSession, paths: Sequence[str], flow: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Raw lines of the flow's yearly files, every field as text.

    Each path names one file.  Files are scanned apart, so that a task reads
    one split and a line's place in the task is its place in the split; leave
    ``spark.sql.files.maxPartitionNum`` unset, as it packs splits together.
    Check headers with ``read_headers`` first: a zero-byte file or an HTML
    error page reads as no lines at all.  A record with another number of fields
    fails the job when it is read.  Quotes may only stand around fields, or
    doubled inside them.
    """
    names = FILE_COLUMNS[flow]
    schema = ", ".join(f"{c} string" for c in names)
    # Without multiLine, "\\r\\n" inside quotes would become "\\n".
    options = {"sep": ";", "quote": '"', "escape": '"', "mode": "FAILFAST", "multiLine": "true"}
    lines = reduce(DataFrame.union, [text_lines(spark, path, encoding) for path in paths])
    touched = materialize(open_splits(lines))
    records = lines.select("src_file", "line_no", "text")
    if not touched.isEmpty():
        apart = lines.join(touched, ["src_file", "split"], "left_anti").select("src_file", "line_no", "text")
        records = apart.union(whole_records(lines, touched))
    text = F.rtrim("text", F.lit("\r"))
    parsed = records.where(F.trim(text) != "").select("src_file", "line_no", F.from_csv(text, schema, options).alias("fields"))
    # An empty field, quoted or not, is null.
    return parsed.select("src_file", "line_no", *[F.nullif(F.col(f"fields.{c}"), F.lit("")).alias(c) for c in names])


def scan_export_csv(spark: SparkSession, paths: Sequence[str], encoding: str = "ISO-8859-1") -> DataFrame:
    """Raw lines of yearly export files (eleven fields)."""
    return scan_fact_csv(spark, paths, EXPORT, encoding)


def scan_import_csv(spark: SparkSession, paths: Sequence[str], encoding: str = "ISO-8859-1") -> DataFrame:
    """Raw lines of yearly import files (thirteen fields, with freight and insurance)."""
    return scan_fact_csv(spark, paths, IMPORT, encoding)
