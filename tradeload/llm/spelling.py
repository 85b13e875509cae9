"""Groups of words that are spelling variants of each other.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  To find such pairs, every letter is mapped to one of a few symbols.
Near words have equal reduced forms or ones that are a single edit apart, so
each reduced word's one-edit neighbourhood is generated in full and joined with
the reduced vocabulary; the words themselves are compared afterwards.

A pair is generated from one side only: by the longer word, or the one whose
reduced form is smaller where the difference is a replaced symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeload.llm.tables import stored

NO_LETTERS = "[^a-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = "01234567"
# Letters that have a symbol of their own choice; any other character gets the first symbol.
REDUCED_LETTERS = LOWER + "".join(map(chr, range(0xC0, 0x100)))


def letter_runs(text: Column) -> Column:
    """Maximal runs of Latin letters, A-Z read as a-z; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lower, NO_LETTERS), lambda run: run != "")


def vocabulary(occurrences: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n``: words of a minimum length with their number of occurrences, rare ones left out."""
    counted = occurrences.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least_count)


def reduced(word: Column) -> Column:
    """The word with every character mapped to one of eight symbols."""
    symbols = "".join(SYMBOLS[ord(letter) % len(SYMBOLS)] for letter in REDUCED_LETTERS)
    return F.regexp_replace(F.translate(word, REDUCED_LETTERS, symbols), f"[^{SYMBOLS}]", SYMBOLS[0])


def neighbourhood(word: Column) -> Column:
    """A reduced word and its neighbours by one deletion or one replacement with a later symbol."""

    def edited(i: Column) -> Column:
        before, after = F.left(word, i - 1), F.substr(word, i + 1)
        later = F.filter(F.array(*map(F.lit, SYMBOLS)), lambda symbol: symbol > F.substr(word, i, F.lit(1)))
        return F.concat(F.array(F.concat(before, after)), F.transform(later, lambda symbol: F.concat(before, symbol, after)))

    edits = F.flatten(F.transform(F.sequence(F.lit(1), F.char_length(word)), edited))
    return F.array_distinct(F.concat(F.array(word), edits))


def near_pairs(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for every two near words, once in either direction.

    ``words`` has distinct non-empty ``word`` and their count ``n``.
    """
    known = words.withColumn("own", reduced(F.col("word")))
    others = known.select(F.col("own").alias("code"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    met = known.withColumn("code", F.explode(neighbourhood(F.col("own")))).join(others, "code")
    # Words with equal reduced forms meet from both sides.
    once = (F.col("code") != F.col("own")) | (F.col("word") < F.col("other"))
    pairs = met.where(once & (F.levenshtein("word", "other", 1) == 1))

    def side(*columns: str) -> Column:
        return F.struct(*[F.col(c).alias(name) for c, name in zip(columns, ("word", "n", "other", "other_n"), strict=True)])

    return pairs.select(F.inline(F.array(side("word", "n", "other", "other_n"), side("other", "other_n", "word", "n"))))


def followed(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the last word that following the forms leads to.

    Every pass doubles the steps taken, so a chain of a thousand forms ends after ten passes.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        if roots.where(F.col("further").isNotNull()).isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of a vocabulary.

    ``words`` has distinct ``word`` and their count ``n``.  A word's form is the
    most frequent of its ``n_near`` near words (the first in code-point order
    among equals), if that is at least ``ratio`` times as frequent; else null.
    Its root is where following the forms ends, the word itself without a form.
    An empty vocabulary gives an empty table.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    alone = words.select("word", "n", F.lit(None).cast("string").alias("other"), F.lit(None).cast("long").alias("other_n"))
    frequent_first = F.when(F.col("other").isNotNull(), F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("word")))
    near = near_pairs(words).union(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.count("other").alias("n_near"), F.min(frequent_first).alias("best")
    )
    has_form = -F.col("best.rank") >= ratio * F.col("n")
    found = stored(
        near.select(
            "word", "n", "n_near",
            F.when(has_form, F.col("best.word")).alias("form"),
            F.when(has_form, -F.col("best.rank")).alias("form_n"),
        ),
        "variants",
    )
    roots = followed(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
