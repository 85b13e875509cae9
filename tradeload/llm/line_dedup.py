"""Removal of lines that many documents repeat, such as menus, notices and footers.

Lines travel as hashes.  They are range-partitioned by hash and sorted by
document and position, so that one pass over a partition meets the first
occurrence in every document.  What comes back is a bitmap per document, not
text; documents without a repeated line get none.

Two lines are equal if they are so without white space at both ends and with A-Z
read as a-z.  Keys are 64-bit hashes: an unrelated line is taken for a given
repeated one with a probability of 1 in 18 quintillion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradeload.llm.tables import let, stored
from tradeload.llm.text_columns import SPACE

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A line of very many documents is counted in so many places.
SPANS = 64
BITS = 64
DOCUMENT = ("doc_id", "version")


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What a line is compared by."""
    ascii_only = F.octet_length(line) == F.char_length(line)
    lower = F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))
    return F.btrim(lower, F.lit(SPACE))


def version(text: Column) -> Column:
    """Tells texts apart that share a document id."""
    return F.xxhash64(text)


def _occurrences(documents: DataFrame) -> DataFrame:
    """``doc_id, version, line, key, span`` for every line that isn't blank."""
    keys = F.transform(lines_of(F.col("text")), lambda line: F.nullif(line_key(line), F.lit("")))
    lines = documents.select("doc_id", version(F.col("text")).alias("version"), F.posexplode(keys).alias("line", "words"))
    return lines.where(F.col("words").isNotNull()).select(
        *DOCUMENT, "line", F.xxhash64("words").alias("key"), F.pmod(F.xxhash64(*DOCUMENT), F.lit(SPANS)).alias("span")
    )


def _repeated(occurrences: DataFrame, least_documents: int) -> DataFrame:
    """``key, first`` of the lines in at least so many documents; ``first`` is the earliest occurrence."""
    sorted_lines = Window.partitionBy("key", "span").orderBy(*DOCUMENT, "line")
    document = F.struct(*DOCUMENT)
    firsts = (
        occurrences.repartitionByRange("key", "span")
        .withColumn("before", F.lag(document).over(sorted_lines))
        .where(~document.eqNullSafe(F.col("before")))
    )
    counted = firsts.groupBy("key").agg(F.count("*").alias("documents"), F.min(F.struct(*DOCUMENT, "line")).alias("first"))
    return counted.where(F.col("documents") >= least_documents).select("key", "first")


def keep_bitmaps(documents: DataFrame, least_documents: int, keep_first: bool = False) -> DataFrame:
    """``doc_id, version, keep`` of every document that loses a line.

    ``documents`` has ``doc_id, text``.  A line that at least ``least_documents``
    documents hold goes everywhere, or with ``keep_first`` everywhere but at its
    first occurrence by document and position.  Blank lines always stay.  Equal
    rows count as one document.

    ``keep`` lists ``word, bits`` in order: bit ``i`` of word ``w`` is 0 if line
    ``64 * w + i`` goes.  Words whose lines all stay are left out.
    """
    occurrences = stored(_occurrences(documents), "lines")
    dropped = occurrences.join(_repeated(occurrences, least_documents), "key")
    if keep_first:
        dropped = dropped.where(~F.struct(*DOCUMENT, "line").eqNullSafe(F.col("first")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("line") % BITS).cast("int"))
    words = dropped.groupBy(*DOCUMENT, F.floor(F.col("line") / BITS).cast("int").alias("word")).agg(
        F.bit_and(F.bitwise_not(bit)).alias("bits")
    )
    return words.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def lines_dropped(keep: Column) -> Column:
    """How many lines a bitmap drops."""
    gone = F.transform(keep, lambda w: F.bit_count(F.bitwise_not(w["bits"])).cast("long"))
    return F.coalesce(F.aggregate(gone, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long"))


def _all_words(keep: Column) -> Column:
    """The bitmap's words up to the last one listed, those left out included."""

    def with_gap(word: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(keep, i - 1)["word"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), word["word"] - before - 1), F.array(word["bits"]))

    return F.flatten(F.transform(keep, with_gap))


def kept_text(text: Column, keep: Column) -> Column:
    """The text without the lines that its bitmap drops; unchanged without a bitmap."""

    def apply(bits: Column) -> Column:
        def stays(_: Column, i: Column) -> Column:
            word = F.coalesce(F.get(bits, F.floor(i / BITS).cast("int")), F.lit(-1).cast("long"))
            return F.getbit(word, i % BITS) == 1

        return F.array_join(F.filter(lines_of(text), stays), "\n")

    return F.when(keep.isNull(), text).otherwise(let(_all_words(keep), apply))


def with_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``document`` (all columns of the row) and ``keep``, null if the document keeps every line."""
    rows = documents.select(F.struct("*").alias("document"))
    same = F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (version(F.col("document.text")) == F.col("version"))
    return rows.join(bitmaps, same, "left").select("document", "keep")


def drop_repeated_lines(documents: DataFrame, least_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """``documents`` without the lines that ``keep_bitmaps`` drops; all rows and columns stay.

    A null text stays null.  An empty table gives an empty one.
    """
    found = with_bitmaps(documents, keep_bitmaps(documents.select("doc_id", "text"), least_documents, keep_first))
    text = kept_text(F.col("document.text"), F.col("keep")).alias("text")
    return found.select(*[text if c == "text" else F.col(f"document.`{c}`") for c in documents.columns])


def line_report(documents: DataFrame, least_documents: int = 10) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_sha256`` for every row; the digest is that of the text left."""
    documents = documents.select("doc_id", "text")
    found = with_bitmaps(documents, keep_bitmaps(documents, least_documents))
    text = F.coalesce("document.text", F.lit(""))
    return found.select(
        "document.doc_id",
        F.size(lines_of(text)).cast("long").alias("n_lines"),
        lines_dropped(F.col("keep")).alias("n_dropped"),
        F.sha2(kept_text(text, F.col("keep")).cast("binary"), 256).alias("kept_sha256"),
    )
