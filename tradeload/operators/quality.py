"""Checks on landed files and raw lines before and after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeload.functions.measures import DECIMAL_TEXT
from tradeload.operators.facts import all_quarantined, bad_column
from tradeload.operators.ordered import DEFAULT_BLOCK, prior_running_max
from tradeload.schema import (
    EXPECTED_HEADER,
    EXPORT,
    FILE_COLUMNS,
    IMPORT,
    LOOKUP_KEYS,
    LOOKUPS,
)
from tradeload.sources.lookups import header_columns, lookup, parse_bodies

FACT_FILE_PATTERN = r"^(EXP|IMP)_([0-9]{4})\.csv$"


def _both(export_lines: DataFrame, import_lines: DataFrame):
    return ((EXPORT, export_lines), (IMPORT, import_lines))


def is_html(header):
    return F.lower(F.ltrim(header)).rlike(r"^(<!doctype|<html|<head|<body|<)")


def file_line_checks(export_lines: DataFrame, import_lines: DataFrame) -> DataFrame:
    """``src_file, line_count, bad_lines`` per file over both flows, in one pass each."""
    parts = [
        lines.groupBy("src_file").agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count(bad_column(flow)).alias("bad_lines"),
        )
        for flow, lines in _both(export_lines, import_lines)
    ]
    return parts[0].unionByName(parts[1])


def validate_fact_files(landed: DataFrame, export_lines: DataFrame, import_lines: DataFrame,
                        line_checks: DataFrame | None = None) -> DataFrame:
    """Per landed yearly file: header check, line count, refused lines, loadable.

    ``line_checks`` (from ``file_line_checks``) may be passed in when the
    caller also needs the per-file counts, so the lines are read once.
    """
    files = landed.where(F.col("file_name").rlike(FACT_FILE_PATTERN)).select(
        "file_name",
        "header",
        F.when(F.regexp_extract("file_name", FACT_FILE_PATTERN, 1) == "EXP", F.lit(EXPORT))
        .otherwise(F.lit(IMPORT)).alias("flow"),
        F.regexp_extract("file_name", FACT_FILE_PATTERN, 2).cast("smallint").alias("file_year"),
    )
    expected = F.when(F.col("flow") == EXPORT, F.lit(EXPECTED_HEADER[EXPORT])).otherwise(
        F.lit(EXPECTED_HEADER[IMPORT])
    )
    if line_checks is None:
        line_checks = file_line_checks(export_lines, import_lines)
    checks = line_checks.withColumnRenamed("src_file", "file_name")
    out = files.join(checks, "file_name", "left").select(
        "file_name",
        "flow",
        "file_year",
        F.coalesce(F.col("header") == expected, F.lit(False)).alias("header_ok"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"),
        is_html(F.col("header")).alias("_html"),
    )
    loadable = F.col("header_ok") & (F.col("bad_lines") == 0) & ~F.coalesce(F.col("_html"), F.lit(False))
    return out.withColumn("loadable", loadable).drop("_html")


def quarantine_fact_lines(export_lines: DataFrame, import_lines: DataFrame) -> DataFrame:
    return all_quarantined(export_lines, import_lines)


def duplicate_fact_lines(export_lines: DataFrame, import_lines: DataFrame) -> DataFrame:
    """Groups of lines equal in every field but ``line_no`` within a file.

    Grouping treats nulls as equal, which is what "copy" means here.
    """
    parts = []
    for flow, lines in _both(export_lines, import_lines):
        keys = ["src_file", *FILE_COLUMNS[flow]]
        parts.append(
            lines.groupBy(*keys)
            .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("src_file", "first_line_no", "copies")
        )
    return parts[0].unionByName(parts[1])


def profile_fact_columns(export_lines: DataFrame, import_lines: DataFrame) -> DataFrame:
    """Nulls, distinct values, lengths and non-numeric values per file and raw column."""
    parts = []
    for flow, lines in _both(export_lines, import_lines):
        cols = list(FILE_COLUMNS[flow])
        long = lines.unpivot(["src_file"], cols, "column_name", "value")
        parts.append(long)
    long = parts[0].unionByName(parts[1])
    v = F.col("value")
    # Two-level aggregation: per distinct value first (combined map-side),
    # then per column, instead of an expanded distinct count.
    per_value = long.groupBy("src_file", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("src_file", "column_name").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.count(v).alias("distinct_values"),
        F.min(F.length(v)).alias("min_length"),
        F.max(F.length(v)).alias("max_length"),
        F.coalesce(F.sum(F.when(v.isNotNull() & ~v.rlike(DECIMAL_TEXT), F.col("n"))), F.lit(0)).cast("long").alias("non_numeric"),
    )


def late_lines_report(export_lines: DataFrame, import_lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Lines arriving after a line of a later month in the same file, per file and month."""
    lines = export_lines.select("src_file", "line_no", "co_mes").unionByName(
        import_lines.select("src_file", "line_no", "co_mes")
    ).where(F.col("co_mes").isNotNull())
    scanned = prior_running_max(lines, ["src_file"], "line_no", "co_mes", "prior_max", block_size)
    return scanned.groupBy("src_file", "co_mes").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(F.col("prior_max") > F.col("co_mes"), F.lit(False))).alias("late_lines"),
    )


def hot_partner_skew_report(export_lines: DataFrame, import_lines: DataFrame) -> DataFrame:
    """Share of lines held by the largest country and product per file."""
    lines = export_lines.select("src_file", "co_pais", "co_ncm").unionByName(
        import_lines.select("src_file", "co_pais", "co_ncm")
    )
    totals = lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("lines"))

    def top(code: str, prefix: str) -> DataFrame:
        counts = lines.where(F.col(code).isNotNull()).groupBy("src_file", code).agg(F.count(F.lit(1)).alias("n"))
        w = Window.partitionBy("src_file").orderBy(F.col("n").desc(), F.col(code))
        return counts.withColumn("r", F.row_number().over(w)).where("r = 1").select(
            "src_file", F.col(code).alias(f"top_{prefix}"), F.col("n").alias(f"n_{prefix}")
        )

    out = totals.join(top("co_pais", "pais"), "src_file", "left").join(top("co_ncm", "ncm"), "src_file", "left")
    return out.select(
        "src_file",
        "lines",
        "top_pais",
        (F.col("n_pais") / F.col("lines")).alias("top_pais_share"),
        "top_ncm",
        (F.col("n_ncm") / F.col("lines")).alias("top_ncm_share"),
    )


def lookup_parse_report(landed: DataFrame) -> DataFrame:
    """Per lookup file: records, missing and extra columns, null and repeated keys."""
    spark = landed.sparkSession
    spec = spark.createDataFrame(
        [(fn, list(cols), list(LOOKUP_KEYS[name])) for name, (fn, cols) in LOOKUPS.items()],
        "file_name string, listed array<string>, key array<string>",
    )
    records = parse_bodies(landed.where(F.col("file_name").isin([fn for fn, _ in LOOKUPS.values()])))
    keyed = records.join(F.broadcast(spec), "file_name").select(
        "file_name",
        "header",
        "listed",
        F.transform(
            "key",
            lambda k: F.when(F.array_position("header", k) > 0, F.element_at("fields", F.array_position("header", k).cast("int"))),
        ).alias("key_values"),
    )
    per_file = keyed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("key_values")[0].isNull()).alias("null_keys"),
        F.count_distinct(F.when(F.forall("key_values", lambda x: x.isNotNull()), F.col("key_values"))).alias("distinct_keys"),
    )
    # Headers come from each body's first record, so a file without data
    # records still gets a row.
    headers = header_columns(landed.where(F.col("file_name").isin([fn for fn, _ in LOOKUPS.values()])))
    out = headers.join(F.broadcast(spec), "file_name").join(per_file, "file_name", "left")
    return out.select(
        "file_name",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.filter("listed", lambda c: ~F.array_contains("header", c)).alias("missing_columns"),
        F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"),
        (F.coalesce("records", F.lit(0)) - F.coalesce("distinct_keys", F.lit(0))).cast("long").alias("duplicate_keys"),
        F.filter("header", lambda c: c.isNotNull() & ~F.array_contains("listed", c)).alias("extra_columns"),
    )


# Fact code columns checked against their lookup: (fact column, lookup, lookup key).
ORPHAN_LINKS = (
    ("co_pais", "pais", "co_pais"),
    ("co_urf", "urf", "co_urf"),
    ("co_via", "via", "co_via"),
    ("co_ncm", "ncm", "co_ncm"),
    ("co_unid", "unidade", "co_unid"),
    ("sg_uf_ncm", "uf", "sg_uf"),
)


def orphan_codes_report(facts: DataFrame, landed: DataFrame) -> DataFrame:
    """Fact codes absent from their lookup, with lines and value they carry.

    One scan of the facts: the six code columns are unpivoted, reduced per
    (flow, column, code), and anti-joined with the lookup keys.
    """
    long = facts.select(
        "movimentacao",
        "vl_fob",
        F.explode(F.array(*[F.struct(F.lit(c).alias("code_column"), F.col(c).alias("code")) for c, _, _ in ORPHAN_LINKS])).alias("p"),
    ).select("movimentacao", "vl_fob", "p.code_column", "p.code").where(F.col("code").isNotNull())
    per_code = long.groupBy("movimentacao", "code_column", "code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("vl_fob").alias("fob")
    )
    keys = None
    for fact_col, table, key in ORPHAN_LINKS:
        k = lookup(landed, table).select(F.lit(fact_col).alias("code_column"), F.col(key).alias("code")).where(
            F.col("code").isNotNull()
        )
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.distinct()
    return per_code.join(keys, ["code_column", "code"], "left_anti").select(
        "movimentacao", "code_column", "code", "lines", "fob"
    )


def lookup_key_check(facts: DataFrame, landed: DataFrame) -> DataFrame:
    """Whether joining facts to each many-to-one lookup keeps every line once.

    One scan of the facts: the code columns are unpivoted and counted per
    (flow, column, code).  Each lookup contributes its row count per key;
    the product-side links go through the product lookup's rows.  Matched
    lines and inner-join rows then follow from the counts, so no fact line
    is ever multiplied by a join.
    """
    long = facts.select(
        "movimentacao",
        F.explode(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).alias("code")) for c, _, _ in ORPHAN_LINKS])).alias("p"),
    ).select("movimentacao", "p.col", "p.code")
    counts = long.groupBy("movimentacao", "col", "code").agg(F.count(F.lit(1)).alias("n"))

    def key_rows(table: str, key: str) -> DataFrame:
        return lookup(landed, table).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("r"))

    # (link name, fact column it counts, lookup rows per code of that column)
    links = [(c, c, key_rows(table, key).withColumnRenamed(key, "code")) for c, table, key in ORPHAN_LINKS]
    ncm = lookup(landed, "ncm").where(F.col("co_ncm").isNotNull())
    for link, mid, table, key in (
        ("ncm.co_sh6", "co_sh6", "ncm_sh", "co_sh6"),
        ("ncm.co_isic_classe", "co_isic_classe", "ncm_isic", "co_isic_classe"),
    ):
        # Inner-join rows per product code: summed over its ncm rows.
        through = (
            ncm.join(key_rows(table, key).withColumnRenamed(key, mid), mid, "left")
            .groupBy("co_ncm").agg(F.sum(F.coalesce("r", F.lit(0))).alias("r"))
            .withColumnRenamed("co_ncm", "code")
        )
        links.append((link, "co_ncm", through))
    rows = None
    for link, col, per_code in links:
        tagged = per_code.select(F.lit(link).alias("link"), F.lit(col).alias("col"), "code", "r")
        rows = tagged if rows is None else rows.unionByName(tagged)
    rows = rows
    # Every link of a column sees every count of that column.
    all_links = facts.sparkSession.createDataFrame([(link, col) for link, col, _ in links], "link string, col string")
    per_link = counts.join(all_links, "col").join(
        rows, ["link", "col", "code"], "left"
    )
    out = per_link.groupBy("movimentacao", "link").agg(
        F.sum("n").alias("fact_lines"),
        F.coalesce(F.sum(F.when(F.col("r") > 0, F.col("n"))), F.lit(0)).cast("long").alias("matched_lines"),
        F.coalesce(F.sum(F.col("n") * F.coalesce(F.col("r"), F.lit(0))), F.lit(0)).cast("long").alias("joined_rows"),
    )
    ok = (F.col("matched_lines") == F.col("fact_lines")) & (F.col("joined_rows") == F.col("fact_lines"))
    return out.select("movimentacao", "link", "fact_lines", "matched_lines", "joined_rows", ok.alias("ok"))
