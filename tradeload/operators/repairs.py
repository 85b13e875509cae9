"""Suggestions for fact codes that their lookup doesn't know.

Codes are counted in one scan of the lines.  The unknown ones are then joined with
the lookup's codes: first by what is left without padding, then by what is left
after deleting one character, which any two codes a single edit apart share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeload.config import materialize
from tradeload.functions.codes import numeric_code
from tradeload.operators.quality import ORPHAN_LINKS
from tradeload.sources.lookups import lookup

# Spaces, tabs, line breaks and no-break spaces.
PADDING = " \t\n\r "
KEYS = ("code_column", "code")


def unpadded(code: Column) -> Column:
    """A code without white space at its ends and then without leading zeros."""
    return F.ltrim(F.btrim(code, F.lit(PADDING)), F.lit("0"))


def shortened(code: Column) -> Column:
    """The code itself and all texts that deleting one of its characters gives."""
    places = F.filter(F.sequence(F.lit(0), F.char_length(code)), lambda i: i > 0)
    without = F.transform(places, lambda i: F.concat(F.left(code, i - 1), F.substr(code, i + 1)))
    return F.array_distinct(F.concat(F.array(code), without))


def code_counts(lines: DataFrame) -> DataFrame:
    """``form, code_column, code, lines``: how often each code occurs, as written and in its legacy form."""
    columns = [c for c, _, _ in ORPHAN_LINKS]
    pairs = F.array(*[F.struct(F.lit(c).alias("code_column"), F.col(c).alias("code")) for c in columns])
    written = lines.select(F.inline(pairs)).where(F.col("code").isNotNull()).groupBy(*KEYS).agg(F.count("*").alias("lines"))
    legacy = F.when(F.col("code_column") == "sg_uf_ncm", F.col("code")).otherwise(numeric_code(F.col("code")))
    forms = F.array(
        F.struct(F.lit("source").alias("form"), F.col("code").alias("code")),
        F.struct(F.lit("legacy").alias("form"), legacy.alias("code")),
    )
    return written.select("code_column", "lines", F.inline(forms)).groupBy("form", *KEYS).agg(F.sum("lines").alias("lines"))


def known_codes(landed: DataFrame) -> DataFrame:
    """``code_column, candidate``: the distinct codes of every lookup that facts refer to."""
    found = [
        lookup(landed, table).select(F.lit(column).alias("code_column"), F.col(key).alias("candidate"))
        for column, table, key in ORPHAN_LINKS
    ]
    return reduce(DataFrame.union, found).where(F.col("candidate").isNotNull()).distinct()


def repair_orphan_codes(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """The code that was probably meant by each code absent from its lookup.

    ``lines`` are raw lines of either flow.  ``rule`` is ``padding`` if lookup codes
    differ by white space or leading zeros only, else ``typo`` if one inserted,
    deleted or replaced character turns them into the code, else null.  A
    suggestion is made only where exactly one code fits.
    """
    known = materialize(known_codes(landed))
    counts = code_counts(lines)
    orphans = materialize(counts.join(known.withColumnRenamed("candidate", "code"), list(KEYS), "left_anti"))
    codes = orphans.select(*KEYS).distinct()

    def met(by) -> DataFrame:
        left = codes.withColumn("key", F.explode(by(F.col("code"))))
        right = known.withColumn("key", F.explode(by(F.col("candidate"))))
        return left.join(right, ["code_column", "key"])

    padded = met(lambda code: F.array(unpadded(code))).select(*KEYS, "candidate", F.lit(1).alias("order"))
    typos = met(shortened).where(F.levenshtein("code", "candidate", 1) == 1).select(*KEYS, "candidate", F.lit(2).alias("order"))
    by_rule = padded.union(typos).groupBy(*KEYS, "order").agg(
        F.count_distinct("candidate").alias("candidates"), F.min("candidate").alias("first")
    )
    best = by_rule.groupBy(*KEYS).agg(F.min(F.struct("order", "candidates", "first")).alias("best"))
    return orphans.join(best, list(KEYS), "left").select(
        "form", *KEYS, "lines",
        F.when(F.col("best.order") == 1, "padding").when(F.col("best.order") == 2, "typo").alias("rule"),
        F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.first")).alias("suggestion"),
    )
