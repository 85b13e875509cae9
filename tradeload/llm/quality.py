"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents; the path to each tree node is a
rule, a conjunction of comparisons.  A lasso-penalised logistic regression
keeps the few rules that matter, and the result is compiled into one Spark
column expression, so scoring needs no Python and no model object.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeload.llm.tables import let, stored
from tradeload.llm.text_columns import matching, words

# Rows used for fitting, at most; beyond it a sample by hash is drawn.
MAX_LABELLED_ROWS = 200_000

STATISTICS = (
    "log_words", "word_length", "distinct_words", "repeated_neighbours", "repeated_lines", "capitals",
    "symbols", "bars", "exclamations", "digits", "stops",
)


def text_statistics(text: Column) -> Column:
    """A struct of the statistics rules may use; all are 0 for a text without words."""
    text = F.coalesce(text, F.lit(""))

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    def of_words(w: Column) -> Column:
        n = F.size(w)
        neighbours = F.filter(w, lambda x, i: F.coalesce(x == F.get(w, i - 1), F.lit(False)))
        return F.struct(
            F.log1p(n.cast("double")).alias("log_words"),
            share(F.char_length(F.array_join(w, "")), n).alias("word_length"),
            share(F.size(F.array_distinct(w)), n).alias("distinct_words"),
            share(F.size(neighbours), n).alias("repeated_neighbours"),
            share(matching(text, r"\P{Lu}+"), n).alias("capitals"),
            share(matching(text, r"[^#*$%&<>]+"), n).alias("symbols"),
            share(matching(text, r"[^|]+"), n).alias("bars"),
            share(matching(text, r"[^!]+"), n).alias("exclamations"),
            share(matching(text, r"[^0-9]+"), n).alias("digits"),
            share(matching(text, r"[^.,;:?]+"), n).alias("stops"),
            let(
                F.filter(F.split(text, "\n"), lambda line: F.btrim(line) != ""),
                lambda x: share(F.size(x) - F.size(F.array_distinct(x)), F.size(x)),
            ).alias("repeated_lines"),
        )

    return let(words(text), of_words)


Rule = tuple[tuple[str, bool, float], ...]  # (statistic, at most the threshold?, threshold), all of which hold


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability that a document is good."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """The score over a struct column with the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(_holds(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule, statistics: Column) -> Column:
    tests = [statistics[name] <= at if low else statistics[name] > at for name, low, at in rule]
    return reduce(lambda a, b: a & b, tests)


def _paths(node, path: tuple = ()) -> list[Rule]:
    """The rule of every node below a node of a fitted tree, comparisons of one statistic merged."""
    found = [path] if path else []
    if node.subtreeDepth() == 0:
        return found
    name, at = STATISTICS[node.split().featureIndex()], node.split().threshold()
    for child, low in ((node.leftChild(), True), (node.rightChild(), False)):
        rest = tuple(test for test in path if test[:2] != (name, low))  # the deeper comparison is the stricter
        found += _paths(child, tuple(sorted((*rest, (name, low, at)))))
    return found


def fit_rules(
    labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.0005, seed: int = 7
) -> RuleEnsemble:
    """Fit the ensemble to rows of ``statistics`` (a struct) and ``label`` (0 or 1).

    Rows with a null label are ignored.  With one class only, or no rows, the
    ensemble has no rules and scores the smoothed share of label 1.
    """
    labelled = labelled.where("label in (0, 1)").select(F.col("label").cast("double"), "statistics")
    rows, good = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < good < rows:
        return RuleEnsemble(math.log((good + 1) / (rows - good + 1)), {})
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(
        labelled.select("label", "statistics", *[F.col(f"statistics.{s}") for s in STATISTICS])
    )
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird", minInstancesPerNode=5
    ).fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"))})
    if not rules:
        return RuleEnsemble(math.log((good + 1) / (rows - good + 1)), {})
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(
        labelled.select("label", *[_holds(r, F.col("statistics")).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    )
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    model = lasso.fit(held.select("label", "features"))
    kept = {rule: float(w) for rule, w in zip(rules, model.coefficients, strict=True) if w}
    return RuleEnsemble(float(model.intercept), kept)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never used for fitting."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def train_quality(measured: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS) -> RuleEnsemble:
    """Fit on the labelled rows of ``measured`` (``doc_id, statistics``) outside the held-out quarter.

    At most about ``max_rows`` labelled rows are used, chosen by a hash of the
    id.  Ids that are labelled twice count once, with the higher label.
    """
    marked = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("label"))
    )
    rows = marked.count()
    if rows > max_rows:
        marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * max_rows / rows))
    return fit_rules(stored(measured.join(marked, "doc_id").select("statistics", "label"), "labelled"))


def score_quality(documents: DataFrame, labels: DataFrame, min_score: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``documents`` has ``doc_id, text``, ``labels`` has ``doc_id, quality``;
    other columns are never read.  Each row gives a row, whatever its text;
    null and empty texts are scored on statistics of 0.
    """
    measured = stored(documents.select("doc_id", text_statistics(F.col("text")).alias("statistics")), "statistics")
    score = train_quality(measured, labels).score(F.col("statistics"))
    return measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= min_score).cast("int")
    )


def keep_good(documents: DataFrame, labels: DataFrame, min_score: float = 0.7) -> DataFrame:
    """The documents the classifier accepts, with all their columns as they were."""
    marked = documents.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    model = train_quality(marked.select("doc_id", text_statistics(F.col("text")).alias("statistics")), labels)
    # Bound once per row, the statistics aren't computed again for every rule.
    return documents.where(let(text_statistics(F.col("text")), model.score) >= min_score)
