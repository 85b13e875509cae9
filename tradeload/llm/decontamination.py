"""Benchmark decontamination with a suffix automaton of the test items.

The automaton holds every passage of every item.  Streaming a document's words
through it gives, at each word, the longest passage of an item that ends there;
passages of a full window, and short items found whole, are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeload.llm.tables import let, small_batches, stored
from tradeload.llm.words import ALPHANUMERIC, blocks, mix

WINDOW = 10
# Item words in one automaton (about 100 MB in a Python worker); more items take more passes.
WORDS_PER_PASS = 200_000

FOUND = "struct<n_words: bigint, spans: array<struct<first: int, last: int, start: int, end: int>>, items: array<string>>"


class SuffixAutomaton:
    """All passages of several word sequences, and which sequences hold each window."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[tuple[str, list[int]]] = []
        self.words = 0

    def add(self, item: str, words: list[int]):
        if words:
            self.items.append((item, words))
            self.words += len(words)
            last = 0
            for word in words:
                last = self._extend(last, word)

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.moves.append(moves)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state for ``parent`` followed by ``word``, split off from longer passages if need be."""
        target = self.moves[parent][word]
        if self.length[target] == self.length[parent] + 1:
            return target
        copy = self._state(self.length[parent] + 1, dict(self.moves[target]), self.link[target])
        self.link[target] = copy
        while parent >= 0 and self.moves[parent].get(word) == target:
            self.moves[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._split(last, word)
        new, parent = self._state(self.length[last] + 1, {}, 0), last
        while parent >= 0 and word not in self.moves[parent]:
            self.moves[parent][word] = new
            parent = self.link[parent]
        if parent >= 0:
            self.link[new] = self._split(parent, word)
        return new

    def finish(self) -> SuffixAutomaton:
        """Note the items of every window; call it once, after the last item."""
        self.holders: dict[int, set[str]] = {}  # by the state that holds a window
        self.whole: dict[int, dict[int, set[str]]] = {}  # short items by state and length
        for item, words in self.items:
            state = 0
            for i, word in enumerate(words):
                state = self.moves[state][word]
                if i + 1 >= self.window:
                    self.holders.setdefault(self._ancestor(state, self.window), set()).add(item)
            if len(words) < self.window:
                state = self._ancestor(state, len(words))
                self.whole.setdefault(state, {}).setdefault(len(words), set()).add(item)
        self.shortest = min([self.window, *(len(words) for _, words in self.items)])
        pairs = {(a, b) for _, words in self.items for a, b in zip(words, words[1:], strict=False)}
        self.known = np.array(sorted({w for _, words in self.items for w in words}), dtype=np.uint64)
        self.pairs = np.sort(_pair_keys(*np.array(sorted(pairs), dtype=np.uint64).reshape(-1, 2).T))
        self.items = []
        return self

    def _ancestor(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a passage."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def search(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans (first word, last word) that items share with ``words``, and those items."""
        state = matched = 0
        spans: list[tuple[int, int]] = []
        items: set[str] = set()

        def mark(end: int, length: int, found: set[str]):
            items.update(found)
            first = end - length + 1
            while spans and spans[-1][1] >= first - 1:
                first = min(first, spans.pop()[0])
            spans.append((first, end))

        for i, word in enumerate(words):
            while state and word not in self.moves[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.moves[state]:
                continue
            state, matched = self.moves[state][word], matched + 1
            if matched >= self.window:
                mark(i, self.window, self.holders[self._ancestor(state, self.window)])
            suffix = state if self.whole else 0
            while suffix:
                for length, found in self.whole.get(suffix, {}).items():
                    if length <= matched:
                        mark(i, length, found)
                suffix = self.link[suffix]
        return spans, items

    def search_texts(self, texts: pa.Array) -> pa.Array:
        """``search`` for every text of a column.

        A word or a pair of neighbours that no item has ends every match, so
        the automaton only walks stretches free of them that are long enough.
        """
        results = []
        for block in blocks(texts, ALPHANUMERIC):
            hashes = block.hashes()
            known = _contains(self.known, hashes)
            joined = np.zeros(len(hashes), dtype=bool)  # word i goes on from word i - 1
            at = np.flatnonzero(known[1:] & known[:-1]) + 1
            joined[at] = _contains(self.pairs, _pair_keys(hashes[at - 1], hashes[at]))
            firsts = block.first_word[:-1]
            joined[firsts[firsts < len(joined)]] = False
            starts = np.flatnonzero(known & ~joined)
            ends = np.searchsorted(np.flatnonzero(~joined), starts, "right")
            ends = np.append(np.flatnonzero(~joined), len(hashes))[ends]
            rows = [{"n_words": int(n), "spans": [], "items": set()} for n in np.diff(block.first_word)]
            long = ends - starts >= self.shortest
            texts_of = np.searchsorted(block.first_word, starts[long], "right") - 1
            for start, end, row in zip(starts[long].tolist(), ends[long].tolist(), texts_of.tolist(), strict=True):
                spans, items = self.search(hashes[start:end].tolist())
                shift = start - int(block.first_word[row])
                rows[row]["spans"] += [
                    {
                        "first": a + shift, "last": b + shift,
                        "start": int(block.starts[start + a] - block.offsets[row]),
                        "end": int(block.ends[start + b] - block.offsets[row]),
                    }
                    for a, b in spans
                ]
                rows[row]["items"] |= items
            results += [row | {"items": sorted(row["items"])} for row in rows]
        span = pa.struct([(name, pa.int32()) for name in ("first", "last", "start", "end")])
        kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])
        return pa.array(results, kind)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first) + second


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def automata(benchmark: DataFrame, words_per_pass: int = WORDS_PER_PASS) -> Iterator[SuffixAutomaton]:
    """Automata over the items in turn, each of bounded size."""
    automaton = SuffixAutomaton()
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        for block in blocks(pa.array([row.text], pa.string()), ALPHANUMERIC):
            automaton.add(row.item_id or "", block.hashes().tolist())
        if automaton.words >= words_per_pass:
            yield automaton.finish()
            automaton = SuffixAutomaton()
    if automaton.words:
        yield automaton.finish()


def find_passages(documents: DataFrame, benchmark: DataFrame, words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """Add ``passages``: number of words, spans shared with items, and the items' ids as text.

    A span has its first and last word, and where it starts and ends in the text's bytes.

    ``documents`` has ``text`` and any other columns; ``benchmark`` has
    ``item_id, text``.  Words are runs of ASCII letters and digits and of
    non-ASCII characters, A-Z read as a-z.  A null text has no words; an empty
    benchmark, or items without words, mark nothing.
    """
    found, passes = small_batches(documents), 0
    for automaton in automata(benchmark, words_per_pass):
        held = documents.sparkSession.sparkContext.broadcast(automaton)

        @F.arrow_udf(FOUND)
        def search(texts: pa.Array) -> pa.Array:
            return held.value.search_texts(texts)

        if passes:
            found = stored(found, "passages")
            both = F.struct(
                F.col("passages.n_words"),
                F.concat("passages.spans", "more.spans").alias("spans"),
                F.array_union("passages.items", "more.items").alias("items"),
            )
            found = found.withColumn("more", search("text")).withColumn("passages", both).drop("more")
        else:
            found = found.withColumn("passages", search("text"))
        passes += 1
    if not passes:
        nothing = SuffixAutomaton().finish()
        found = found.withColumn("passages", F.arrow_udf(nothing.search_texts, FOUND)("text"))
    return found


def words_hit(spans: Column) -> Column:
    """Words inside any of the spans, each counted once."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(
        F.sort_array(spans),
        start,
        lambda seen, span: F.struct(
            F.greatest(seen["last"], span["last"]).alias("last"),
            (
                seen["total"] + F.greatest(span["last"] - F.greatest(span["first"] - 1, seen["last"]), F.lit(0))
            ).alias("total"),
        ),
        lambda seen: seen["total"],
    )


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every document.

    ``items_sha256`` is the digest of the sorted, comma-joined item ids.
    Repeated rows each give a row.
    """
    found = find_passages(documents.select("doc_id", "text"), benchmark).select("doc_id", "passages.*")
    return found.select(
        "doc_id",
        "n_words",
        words_hit(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def without(text: Column, spans: Column) -> Column:
    """The text with the spans cut out."""
    data = text.cast("binary")

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(data, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["kept"], between).alias("kept"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").cast("binary").alias("kept"))
    rest = F.aggregate(
        F.sort_array(spans), begin, cut,
        lambda done: F.concat(done["kept"], F.substring(data, done["at"] + 1, F.octet_length(data))),
    )
    return rest.cast("string")


def remove_passages(documents: DataFrame, benchmark: DataFrame, max_coverage: float = 0.5) -> DataFrame:
    """``documents`` without the passages they share with the benchmark.

    Shared spans are cut out of the text; a document of which they cover more
    than ``max_coverage`` goes altogether.  Other documents keep their text as
    it was, and all columns stay; ``n_chars``, if there, follows the text.
    """
    columns = documents.columns
    found = find_passages(documents.select(F.struct("*").alias("document"), "text"), benchmark)
    spans = F.col("passages.spans")
    found = found.where(words_hit(spans) <= max_coverage * F.col("passages.n_words"))
    clean = F.when(F.size(spans) > 0, without(F.col("text"), spans)).otherwise(F.col("text"))
    found = found.select("document", clean.alias("_clean"), (F.size(spans) > 0).alias("_cut"))
    changed = {"text": F.col("_clean")}
    if "n_chars" in columns:
        changed["n_chars"] = F.when(F.col("_cut"), F.char_length("_clean")).otherwise(F.col("document.n_chars"))
    kinds = dict(documents.dtypes)
    return found.select(*[changed.get(c, F.col(f"document.`{c}`")).cast(kinds[c]).alias(c) for c in columns])
