"""Line removal, spelling variants and ranked search against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeload.llm import decontamination, lexical_search, line_dedup, spelling

LOWER = {i: i + 32 for i in range(65, 91)}
DOCUMENTS = "doc_id long, text string"


def line_documents():
    rows = [(i, f"  Shared FOOTER é\nown line {i}\n\nShared footer é ") for i in range(12)]
    rows += [(20 + i, "pair\nÉ shared") for i in range(3)] + [(30, "é shared"), (31, None), (32, ""), (None, "pair\n \n x")]
    rows += [(40, "\n".join(f"line {i}" if i % 70 else "pair" for i in range(500)))]
    return rows + [(41, "twice"), (41, "twice"), (41, "other"), (42, "other\r\ntwice")]


@pytest.mark.parametrize("keep_first", [False, True])
def test_lines_of_many_documents_go(spark, keep_first):
    rows = line_documents()

    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    holders, first = defaultdict(set), {}
    ordered = sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0))
    for doc_id, text in ordered:
        for i, line in enumerate((text or "").split("\n")):
            holders[key(line)].add((doc_id, text))
            first.setdefault(key(line), (doc_id, i))

    def stays(doc_id, i, line):
        common = key(line) and len(holders[key(line)]) >= 4
        return not common or (keep_first and first[key(line)] == (doc_id, i))

    expected = Counter(
        (d, t and "\n".join(line for i, line in enumerate(t.split("\n")) if stays(d, i, line)), 7) for d, t in rows
    )
    documents = spark.createDataFrame(rows, DOCUMENTS).withColumn("keep", F.lit(7))  # a name that the operation uses too
    left = line_dedup.drop_repeated_lines(documents, least_documents=4, keep_first=keep_first)
    assert left.columns == ["doc_id", "text", "keep"]
    assert Counter(map(tuple, left.collect())) == expected


def test_bitmaps_leave_out_words_whose_lines_all_stay(spark):
    rows = [(i, "\n".join("x" if j in (3, 200) else f"{i} {j}" for j in range(300))) for i in range(2)]
    found = line_dedup.keep_bitmaps(spark.createDataFrame(rows, DOCUMENTS), least_documents=2).collect()
    assert [[(w.word, w.bits) for w in r.keep] for r in found] == [[(0, ~(1 << 3)), (3, ~(1 << 8))]] * 2


def test_line_report_of_an_empty_table(spark):
    assert line_dedup.line_report(spark.createDataFrame([], DOCUMENTS)).collect() == []


def brute_variants(counts, ratio):
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    forms, number = {}, {}
    for word in counts:
        others = [o for o in counts if near(word, o)]
        number[word] = len(others)
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= ratio * counts[word]:
            forms[word] = best
    found = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        found.add((word, forms.get(word), root, n, number[word], counts.get(forms.get(word))))
    return found


def test_spelling_variants_match_a_comparison_of_all_words(spark):
    draw = np.random.default_rng(3)
    letters = list("abiéÿ日9")  # some share a symbol, some aren't Latin letters
    words = {"".join(draw.choice(letters, draw.integers(1, 7))) for _ in range(500)}
    counts = {word: int(5 ** draw.integers(0, 6)) for word in sorted(words)}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == brute_variants(counts, 5)


def test_long_chains_of_forms_lead_to_their_end(spark):
    counts = {"a" * (i + 1): 2**i for i in range(40)}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), ratio=2)
    assert {r.root for r in found.collect()} == {"a" * 40}


def test_vocabulary_takes_runs_of_latin_letters(spark):
    documents = spark.createDataFrame([(1, "Éclairs éclairs ÉCLAIRS, to-day x1y"), (2, None), (3, "")], DOCUMENTS)
    runs = documents.select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    found = spelling.vocabulary(runs, least_length=1, least_count=1).collect()
    expected = {("Éclairs", 2), ("éclairs", 1), ("to", 1), ("day", 1), ("x", 1), ("y", 1)}
    assert {tuple(r) for r in found} == expected
    assert spelling.spelling_variants(spelling.vocabulary(runs.limit(0))).collect() == []


def brute_search(documents, items, number):
    def terms(text):
        return Counter(t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))

    held = [(d, t, t.total()) for d, t in ((d, terms(text)) for d, text in documents) if t]
    words, having = sum(n for _, _, n in held), Counter(w for _, t, _ in held for w in t)
    expected = Counter()
    for item, text in set(items):
        scores = []
        for doc_id, found, n in held:
            scale = 75 + (25 * n * len(held)) // words
            score = 0
            for term, times in terms(text).items():
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * having[term] + 1)))
                score += times * weight * ((1_000_000_000 * found[term]) // (1000 * found[term] + 12 * scale))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        expected.update((item, i + 1, d, -s) for i, (s, _, _, d) in enumerate(sorted(scores)[:number]))
    return expected


@pytest.mark.parametrize("grid_documents", [1 << 14, 50])
def test_search_matches_scores_of_all_documents(spark, monkeypatch, grid_documents):
    monkeypatch.setattr(lexical_search, "GRID_DOCUMENTS", grid_documents)
    draw = np.random.default_rng(5)
    common = np.minimum(draw.zipf(1.3, 20_000), 400)
    documents = [(int(i), " ".join(f"T{w}" for w in common[i * 60 : i * 60 + i % 60])) for i in range(300)]
    documents += [(5, documents[59][1]), (None, documents[59][1]), (900, None), (901, ""), (902, "é-É")]
    items = [(1, "t1 t2 t300 t300 t17"), (1, "t5"), (2, None), (3, "unknown"), (None, "T9, t11"), (4, "É"), (4, "É"), (6, "t1 " * 50)]
    found = lexical_search.best_documents(
        spark.createDataFrame(documents, DOCUMENTS).withColumn("score", F.lit("x")).repartition(3),
        spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit(0)), 7,
    )
    assert Counter(map(tuple, found.collect())) == brute_search(documents, items, 7)


def test_search_of_empty_tables(spark):
    documents, items = [(1, "a b")], [(1, "a")]
    for left, right in ((documents, []), ([], items)):
        found = lexical_search.best_documents(
            spark.createDataFrame(left, DOCUMENTS), spark.createDataFrame(right, "item_id long, text string")
        )
        assert found.collect() == []


def test_overlapping_passages_are_cut_by_their_bytes(spark):
    text, spans = "añb cd éf gh", [(2, 3, 8, 11), (0, 1, 0, 7), (1, 1, 5, 7)]  # first and last word, first byte, end
    rows = spark.createDataFrame([(text, spans), ("é", [])], "text string, spans array<struct<first: int, last: int, start: int, end: int>>")
    found = [r[0] for r in rows.select(decontamination.without(F.col("text"), F.col("spans"))).collect()]
    data = text.encode()
    assert found == [(data[7:8] + data[11:]).decode(), "é"]
