"""URL filter: curated rules first, gradient-boosted trees on the URL's text for the rest."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeload.llm.tables import let, stored

# Labelled URLs used for fitting, at most; beyond it a sample by hash is drawn.
MAX_LABELLED_ROWS = 100_000

FEATURES = (
    "url_length", "host_length", "host_labels", "host_hyphens", "path_depth", "digit_ratio", "entropy",
    "parameters", "suffix_rate",
)

Rule = tuple[str, str]  # verdict ("allow" or "block") and host/path, e.g. ("allow", "org/")


def url_parts(url: Column) -> Column:
    """``host, path`` of a URL; both empty for null or text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.struct(host.alias("host"), F.regexp_extract(text, pattern, 2).alias("path"))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule, verdict`` of the longest rule that fits, else null.

    A rule fits its host and the subdomains, for paths that start with its own.
    The rules become one expression: meant for a curated list, not for millions.
    """
    fitting = []
    for verdict, rule in rules:
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting.append(F.when(fits, found))
    nothing = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.greatest(nothing, nothing, *fitting)


def _suffix(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""

    def of(characters: Column) -> Column:
        n = F.size(characters)
        terms = F.transform(
            F.array_distinct(characters),
            lambda c: let(F.size(F.array_remove(characters, c)), lambda rest: (n - rest) / n * F.log2(n / (n - rest))),
        )
        return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)

    return let(F.filter(F.split(text, ""), lambda c: c != ""), of)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add to ``url`` and other columns its host, path, suffix and lexical features."""
    url = F.coalesce("url", F.lit(""))

    def count(text: Column, others: str) -> Column:
        return F.char_length(F.regexp_replace(text, others, "")).cast("double")

    parts = urls.withColumn("_parts", url_parts(F.col("url")))
    host, path = F.col("_parts.host"), F.col("_parts.path")
    length = F.char_length(url).cast("double")
    return parts.select(
        *urls.columns,
        host.alias("host"),
        path.alias("path"),
        _suffix(host).alias("suffix"),
        length.alias("url_length"),
        F.char_length(host).cast("double").alias("host_length"),
        count(host, r"[^.]+").alias("host_labels"),
        count(host, r"[^-]+").alias("host_hyphens"),
        count(path, r"[^/]+").alias("path_depth"),
        (count(url, r"[^0-9]+") / F.greatest(length, F.lit(1.0))).alias("digit_ratio"),
        _entropy(url).alias("entropy"),
        count(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), r"[^=]+").alias("parameters"),
    )


def _with_suffix_rate(rows: DataFrame, rates: DataFrame, usual: float) -> DataFrame:
    joined = rows.join(rates, "suffix", "left")
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        joined.withColumn("suffix_rate", F.coalesce("suffix_rate", F.lit(usual)))
    )


class UrlModel:
    """Boosted trees with the block rates of host suffixes they were trained on."""

    def __init__(self, trees: GBTClassificationModel | None, rates: DataFrame, usual: float):
        self.trees, self.rates, self.usual = trees, rates, usual

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``block_score`` (0 to 1) to rows with lexical features."""
        if self.trees is None:
            return rows.withColumn("block_score", F.lit(self.usual))
        scored = self.trees.transform(_with_suffix_rate(rows, self.rates, self.usual))
        return scored.withColumn("block_score", vector_to_array("probability")[1])


def train_urls(labelled: DataFrame, max_rows: int = MAX_LABELLED_ROWS, rounds: int = 12, depth: int = 4) -> UrlModel:
    """Fit boosted trees to ``url, blocked`` (0 or 1; rows with null in either are ignored).

    With one class only, or no rows, the model scores every URL alike.
    """
    labelled = labelled.where("url is not null and blocked in (0, 1)").select("url", F.col("blocked").cast("double"))
    rows = labelled.count()
    if rows > max_rows:
        labelled = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1_000_000 * max_rows / rows))
    features = stored(lexical_features(labelled), "urls")
    usual = features.agg(F.avg("blocked")).first()[0] or 0.0
    # Rates lean on the overall one as if ten more URLs had been seen.
    rates = features.groupBy("suffix").agg(
        ((F.sum("blocked") + 10 * usual) / (F.count("*") + 10)).alias("suffix_rate")
    )
    if not 0 < usual < 1:
        return UrlModel(None, rates, usual)
    rates = stored(rates, "suffixes")
    trees = GBTClassifier(labelCol="blocked", maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=11)
    return UrlModel(trees.fit(_with_suffix_rate(features, rates, usual)), rates, usual)


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule] = (), min_block_score: float = 0.5
) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every page.

    ``pages`` has ``page_id, url``; further columns are ignored and repeated
    rows each give a row.  The longest fitting rule decides; without one, the
    trees trained on ``labelled`` do.  Null URLs have empty parts and are
    judged by the trees like any other.
    """
    scored = train_urls(labelled).score(lexical_features(pages.select("page_id", "url")))
    by_trees = F.when(F.col("block_score") >= min_block_score, "block").otherwise("allow")
    found = longest_rule(F.col("host"), F.col("path"), rules)
    return scored.withColumn("_found", found).select(
        "page_id", "host", "path", F.col("_found.rule").alias("rule"),
        F.coalesce("_found.verdict", by_trees).alias("verdict"), "block_score",
    )
