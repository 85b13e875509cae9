"""Quality rules judged per document and per host.

Every document is measured and held against fixed rules.  Failures are then
counted by host; each host's failure rate is shrunk towards the rate of all
hosts, so that a host with few documents isn't condemned by chance, and the
documents of hosts that fail too often are rejected as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeload.llm.tables import let, stored
from tradeload.llm.text_columns import matching, words

WINDOW = 8


@dataclass(frozen=True)
class HostRules:
    """Limits of the rules; a host is rejected if a shrunk failure rate exceeds ``max_host_rate``."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 50
    max_host_rate: float = 0.6


def _repeated_words(tokens: Column) -> Column:
    """Words inside 8-word windows that occur twice or more, first occurrences included."""

    def windows(hashes: Column) -> Column:
        return F.when(
            F.size(hashes) >= WINDOW,
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(1))),
                lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)),
            ),
        ).otherwise(F.array().cast("array<bigint>"))

    def covered(ordered: Column) -> Column:
        repeated = F.filter(
            ordered,
            lambda w, i: F.coalesce(w["hash"] == F.get(ordered, i - 1)["hash"], F.lit(False))
            | F.coalesce(w["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False)),
        )
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda w: w["at"])),
            start,
            lambda seen, at: F.struct(
                (at + WINDOW).alias("end"),
                (seen["total"] + at + WINDOW - F.greatest(at, seen["end"])).alias("total"),
            ),
            lambda seen: seen["total"],
        )

    def count(found: Column) -> Column:
        # Most texts repeat no window; only the others are sorted.
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            let(
                F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
                covered,
            )
        )

    return let(let(F.transform(tokens, lambda w: F.xxhash64(w)), windows), count).cast("long")


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id, source`` and the measures of every whole text; null texts have no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    duplicates = let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    return documents.select(
        "doc_id",
        "source",
        measured.alias("m"),
        matching(text, r"[^#*$%&|<>]+").alias("n_symbols"),
        duplicates.alias("n_dup_lines"),
    ).select(
        "doc_id", "source", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words"
    )


def _shrunk(failed: Column, rows: Column, mean: float | None, variance: float | None) -> Column:
    """Posterior mean of a host's rate under a beta prior with the hosts' mean and variance."""
    mean, variance = mean or 0.0, variance or 0.0
    if variance <= 0 or not 0 < mean < 1:
        return failed / rows  # hosts agree exactly, or there is one: nothing to shrink towards
    strength = max(mean * (1 - mean) / variance - 1, 1.0)
    return (failed + mean * strength) / (rows + strength)


def apply_host_rules(documents: DataFrame, rules: HostRules | None = None) -> DataFrame:
    """Measures and verdict of every document.

    ``documents`` has ``doc_id, text, source``; a row gives a row, repeated ids
    included, and further columns are ignored.  Returns ``doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    host_failed, kept``.  Documents without a source form one host.  An empty
    table gives no rows.
    """
    rules = rules or HostRules()
    short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    noisy = 100 * F.col("n_symbols") > rules.max_symbols_per_100_words * F.col("n_words")
    measured = stored(measure(documents).withColumn("base_failed", short | repetitive), "measures")

    checks = {"short": short, "repetitive": repetitive, "noisy": noisy}
    hosts = stored(
        measured.groupBy("source").agg(
            F.count("*").alias("rows"), *[F.count_if(failed).alias(name) for name, failed in checks.items()]
        ),
        "hosts",
    )
    prior = hosts.agg(
        *[F.avg(F.col(name) / F.col("rows")).alias(f"{name}_mean") for name in checks],
        *[F.var_pop(F.col(name) / F.col("rows")).alias(f"{name}_var") for name in checks],
    ).first()
    rates = [_shrunk(F.col(name), F.col("rows"), prior[f"{name}_mean"], prior[f"{name}_var"]) for name in checks]
    verdicts = hosts.select(
        F.col("source").alias("_host"), (F.greatest(*rates) > rules.max_host_rate).alias("host_failed")
    )
    judged = measured.join(verdicts, F.col("source").eqNullSafe(F.col("_host")), "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "host_failed", (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"),
    )
