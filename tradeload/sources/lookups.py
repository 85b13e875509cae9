"""Lookup files: parsing landed bodies and scanning CSV files.

A lookup file is ``;``-separated text with a header line.  Double-quoted
fields may hold ``;``, doubled quotes and line breaks; a record ends at an
unquoted LF or CRLF; a trailing ``;`` adds an empty field that is ignored.
Columns are picked by their exact upper-case header name, and every value
stays text: unquoted, untrimmed, leading zeros kept, empty as null.

Landed bodies are split into records and fields with regular expressions in
the JVM.  Each body is one lookup file, whose size does not grow with the
fact data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeload.schema import LOOKUPS

# One record: quoted fields (which may span lines) and unquoted text up to an
# unquoted line break.
RECORD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^"\r\n]++)++'
# One field, preceded by its delimiter (a ';' is prepended to each record).
FIELD_PATTERN = r';("(?:[^"]++|"")*+"|[^;]*+)'


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
    return F.nullif(F.when(quoted, inner).otherwise(f), F.lit(""))


def _split_fields(record: Column) -> Column:
    fields = F.regexp_extract_all(F.concat(F.lit(";"), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(fields, _unquote)


def parse_bodies(landed: DataFrame) -> DataFrame:
    """Split every landed lookup body into records.

    Returns ``file_name, header array<string>, record_no int, fields array<string>``
    with one row per data record (the header line excluded).  Headers are
    taken separately (one row per file) and joined back, so exploded records
    never carry the whole body along.
    """
    bodies = landed.where(F.col("body").isNotNull()).select(
        "file_name", F.regexp_extract_all("body", F.lit(RECORD_PATTERN), 0).alias("records")
    )
    records = bodies.select("file_name", F.posexplode(F.slice("records", 2, 2**31 - 1)).alias("record_no", "record"))
    # One row per landed file.
    headers = F.broadcast(header_columns(landed))
    return records.join(headers, "file_name").select(
        "file_name", "header", (F.col("record_no") + 1).alias("record_no"), _split_fields(F.col("record")).alias("fields")
    )


def pick_columns(records: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Select the listed header columns by name, lower-cased, all as text."""
    picked = []
    for name in columns:
        pos = F.array_position("header", name)
        picked.append(F.when(pos > 0, F.element_at("fields", pos.cast("int"))).alias(name.lower()))
    return records.select(*picked)


def select_lookup_columns(df: DataFrame, name: str) -> DataFrame:
    """Keep a lookup's listed columns, by exact header name, lower-cased; refuse if one is missing."""
    _, columns = LOOKUPS[name]
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{name}: listed columns missing: {missing}")
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in columns])


def lookup_from_records(records: DataFrame, name: str) -> DataFrame:
    """One lookup table from records already split by ``parse_bodies``."""
    file_name, columns = LOOKUPS[name]
    return pick_columns(records.where(F.col("file_name") == file_name), columns)


def lookup(landed: DataFrame, name: str) -> DataFrame:
    """One lookup table (``pais``, ``ncm``, ...) parsed from the landed files.

    Records keep their repeats; a listed column absent from the header reads
    as null here (``missing_lookup_columns`` reports it, and the refresh job
    refuses to replace tables in that case).
    """
    file_name, columns = LOOKUPS[name]
    return pick_columns(parse_bodies(landed.where(F.col("file_name") == file_name)), columns)


def header_columns(landed: DataFrame) -> DataFrame:
    """``file_name, header array<string>`` from the first record of each body."""
    first = F.regexp_extract("body", RECORD_PATTERN, 0)
    return landed.where(F.col("body").isNotNull()).select(
        "file_name", F.transform(_split_fields(first), lambda h: F.regexp_replace(h, "^\\ufeff", "")).alias("header")
    )


def missing_lookup_columns(landed: DataFrame) -> DataFrame:
    """``file_name, missing array<string>, landed boolean`` for the nine lookup files."""
    rows = [(file_name, list(columns)) for file_name, columns in LOOKUPS.values()]
    listed = landed.sparkSession.createDataFrame(rows, "file_name string, listed array<string>")
    return listed.join(header_columns(landed), "file_name", "left").select(
        "file_name",
        F.filter("listed", lambda c: F.coalesce(~F.array_contains("header", c), F.lit(True))).alias("missing"),
        F.col("header").isNotNull().alias("landed"),
    )


def scan_lookup_csv(spark: SparkSession, path: str, name: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read one lookup file from a landing folder and keep its listed columns.

    ``multiLine`` is needed for quoted line breaks, so each file is read by a
    single task; lookup files are small catalogues.
    """
    df = spark.read.csv(path, sep=";", header=True, encoding=encoding, quote='"', escape='"',
                        multiLine=True, inferSchema=False)
    return select_lookup_columns(df, name)
