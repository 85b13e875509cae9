"""Interpolated modified Kneser-Ney trigram model, counted in Spark.

Below the trigrams, a pair of words counts as often as there are distinct words
before it, and a word as often as there are distinct words before that.  Pairs
at the start of a text have nothing before them and keep their own counts.

Counts live in the shared folder as sorted arrays of hashes, cut into shards of
bounded size.  Workers memory-map the arrays to score texts, so the model may
be larger than a worker's memory.

Word ids are positions in the sorted vocabulary (32 bits: a vocabulary of more
than 4.2 billion words raises an error).  A pair of ids, scrambled by an odd
factor, is the key of a bigram; the factor's inverse gives the ids back.  The
trigrams that start with the bigrams of one shard make up a shard of their own;
their keys are the bigram's place in its shard and the last word's id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeload.llm.shared_files import map_array, write_array
from tradeload.llm.tables import new_folder, small_batches, stored
from tradeload.llm.words import SPACED, blocks

END = np.uint64(0x5EED0FE4D0FBAD01)  # the token behind each text, also the context of its first word
SPREAD = 0x9E3779B97F4A7C15
_SPREAD, _GATHER = np.uint64(SPREAD), np.uint64(pow(SPREAD, -1, 2**64))
KEYS_PER_PART = 1 << 22
PARTS = "shard int, keys binary, counts binary"
SCORES = "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>"


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of consecutive texts' words with an end behind each text, and the ends' positions."""
    for block in blocks(texts, SPACED):
        hashes = np.insert(block.hashes(), block.first_word[1:], END)
        yield hashes, block.first_word[1:] + np.arange(block.rows)


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their number or the sum of their counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]])[: len(keys)])
    if counts is None:
        return keys[starts], np.diff(np.append(starts, len(keys))).astype(np.uint32)
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers byte by byte of their width, since the upper bytes are mostly equal."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _unpack(packed: list[bytes], kind: str) -> np.ndarray:
    width, found = np.dtype(kind).itemsize, [np.zeros(0, kind)]
    for data in packed:
        planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1)
        found.append(np.ascontiguousarray(planes.T).view(kind).ravel())
    return np.concatenate(found)


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of keys of equal width."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _parts(keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut keys at ``bounds``, a row per shard that has any; a shard's keys are sorted and sent as differences."""
    for shard, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if a < b:
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([_pack(np.diff(keys[a:b], prepend=keys.dtype.type(0)))]), pa.array([_pack(counts[a:b])])],
                ["shard", "keys", "counts"],
            )


def _keys(packed: list[bytes], kind: str) -> np.ndarray:
    """The keys of some rows of ``_parts``, one row after the other."""
    return np.concatenate([np.zeros(0, kind), *(np.cumsum(_unpack([data], kind), dtype=kind) for data in packed)])


def _dealt(keys: np.ndarray, counts: np.ndarray, shards: int, factor: np.uint64) -> Iterator[pa.RecordBatch]:
    """Sorted keys by the shard in which they lie once multiplied by ``factor``."""
    shard = _shard_of(keys * factor, shards).astype(np.min_scalar_type(shards))
    order = np.argsort(shard, kind="stable")
    return _parts(keys[order], counts[order], np.searchsorted(shard[order], np.arange(shards + 1)))


def _count(
    texts: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray], shards: int, factor: np.uint64 = np.uint64(1)
) -> DataFrame:
    """Count keys map-side; a row holds one task's counts for one shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def flush():
            keys, counts = _summed(np.concatenate(waiting))
            waiting.clear()
            return _dealt(keys, counts, shards, factor)

        for batch in batches:
            for hashes, _ in _tokens(batch.column(0)):
                waiting.append(keys_of(hashes))
                held += len(waiting[-1])
                if held >= KEYS_PER_PART:
                    yield from flush()
                    held = 0
        if waiting:
            yield from flush()

    return texts.mapInArrow(count, PARTS)


def _frequencies(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3, 4, and more."""
    found = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)
    return found[1:].tolist()


SHARD = "shard int, keys string, counts string, size long, total long, frequencies array<long>"


def _write_counts(parts: DataFrame, folder: str, name: str, factor: np.uint64 = np.uint64(1), with_keys: bool = True) -> list:
    """Add up each shard's counts and write them in the order of the keys times ``factor``; the files' names and sizes."""

    def merge(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        keys = _keys(table["keys"].to_pylist(), "u8") * factor
        keys, counts = _summed(keys, _unpack(table["counts"].to_pylist(), "u4").astype(np.uint64))
        total = int(counts.sum())
        counts = counts.astype(np.min_scalar_type(counts.max()))
        return pa.table(
            {
                "shard": pa.array([shard], pa.int32()),
                "keys": pa.array([write_array(folder, f"{name}-keys", keys) if with_keys else None], pa.string()),
                "counts": [write_array(folder, f"{name}-counts", counts)],
                "size": [len(keys)], "total": [total], "frequencies": [_frequencies(counts)],
            }
        )

    return stored(parts.groupBy("shard").applyInArrow(merge, SHARD), name).orderBy("shard").collect()


class SortedShards:
    """Sorted keys over several memory-mapped arrays."""

    def __init__(self, folder: str, shards: list):
        self.folder = folder
        self.names = [(r["keys"], r["counts"]) for r in shards]
        self.number = [r["shard"] for r in shards]
        self.width = max(self.number, default=0) + 1
        self.first = np.concatenate([[0], np.cumsum([r["size"] for r in shards])]).astype(np.int64)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "arrays"}

    def open(self) -> list[tuple[np.ndarray, np.ndarray]]:
        if "arrays" not in self.__dict__:
            self.arrays = [tuple(map_array(self.folder, n) for n in names) for names in self.names]
        return self.arrays

    def find(self, ordered: np.ndarray, counts: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Position (-1 where missing) and count of each of some sorted keys."""
        at, found = np.full(len(ordered), -1, np.int64), np.zeros(len(ordered), np.int64)
        edges = [keys[0] for keys, _ in self.open()]
        cuts = np.append(np.searchsorted(ordered, np.array(edges, np.uint64)), len(ordered))
        for i in np.flatnonzero(np.diff(cuts)).tolist():
            keys, numbers = self.arrays[i]
            own = ordered[cuts[i] : cuts[i + 1]]
            place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            hit = np.flatnonzero(keys[place] == own)
            at[cuts[i] + hit] = self.first[i] + place[hit]
            if counts:
                found[cuts[i] + hit] = numbers[place[hit]]
        return at, found


def _each(values: np.ndarray, look_up) -> list[np.ndarray]:
    """Apply ``look_up`` to the distinct values in order, and spread its arrays over ``values``."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    which = np.empty(len(values), np.int64)
    which[order] = np.cumsum(new) - 1
    return [found[which] for found in look_up(ordered[new])]


def _pairs(ids: np.ndarray, end: int) -> np.ndarray:
    """Each token's id below that of the one before it; ``ids`` starts with a text."""
    before = np.concatenate([[end], ids[:-1]]).astype(np.uint64)
    return (before << np.uint64(32)) | ids.astype(np.uint64)


@dataclass(frozen=True)
class Discounts:
    """What modified Kneser-Ney takes off counts of 1, 2, and 3 or more."""

    values: tuple[float, float, float, float]

    @staticmethod
    def of(frequencies: list[int]) -> Discounts:
        n = [max(f, 0) for f in frequencies]
        if not n[0]:
            return Discounts((0.0, 0.5, 0.5, 0.5))
        y = n[0] / (n[0] + 2 * n[1])
        found = [(k + 1) - (k + 2) * y * n[k + 1] / n[k] if n[k] else 0.5 for k in range(3)]
        return Discounts((0.0, *[min(max(d, 0.05), k + 0.95) for k, d in enumerate(found)]))

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return np.array(self.values)[np.minimum(counts, 3).astype(np.int64)]


def _continued(hashes: np.ndarray) -> np.ndarray:
    """Positions of the tokens with a word before them in their text."""
    return np.flatnonzero(hashes[:-1] != END) + 1


def _by_shard(at: np.ndarray, pairs: SortedShards) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard of pairs: which of the positions ``at`` lie in it, and their places there."""
    order = np.argsort(at, kind="stable")
    cuts = np.searchsorted(at[order], pairs.first)
    for i in np.flatnonzero(np.diff(cuts)).tolist():
        own = order[cuts[i] : cuts[i + 1]]
        yield i, own, (at[own] - pairs.first[i]).astype(np.uint64)


@dataclass(frozen=True)
class Triples:
    """Counts of words after each pair of words."""

    folder: str
    shards: dict[int, tuple[str, str, str]]  # by shard of pairs: keys, counts, discounted mass by pair
    discounts: Discounts

    def score(self, pairs: SortedShards, at: np.ndarray, totals: np.ndarray, ids: np.ndarray, usual: np.ndarray) -> np.ndarray:
        """Probability of the words ``ids`` (-1: unknown) after the pairs ``at``, ``usual`` being that after one word."""
        found = usual.copy()
        for i, own, places in _by_shard(at, pairs):
            if i not in self.shards:
                continue
            keys, counts, mass = (map_array(self.folder, name) for name in self.shards[i])
            wanted = (places << np.uint64(32)) | np.maximum(ids[own], 0).astype(np.uint64)
            spot = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            together = np.where((keys[spot] == wanted) & (ids[own] >= 0), counts[spot], 0).astype(np.int64)
            found[own] = (together - self.discounts(together) + mass[places.astype(np.int64)] * usual[own]) / totals[own]
        return found


def _count_triples(texts: DataFrame, folder: str, words: SortedShards, pairs: SortedShards) -> Triples:
    end = int(words.find(np.array([END]), counts=False)[0][0]) if words.names else 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = {}, 0

        def flush():
            for shard, found in waiting.items():
                keys, counts = _summed(np.concatenate(found))
                for part in _parts(keys, counts, np.array([0, len(keys)])):
                    yield part.set_column(0, "shard", pa.array([shard], pa.int32()))
            waiting.clear()

        for batch in batches:
            for hashes, _ in _tokens(batch.column(0)):
                (ids,) = _each(hashes, lambda ordered: words.find(ordered, counts=False)[:1])
                (at,) = _each(_pairs(ids, end) * _SPREAD, lambda ordered: pairs.find(ordered, counts=False)[:1])
                later = _continued(hashes)
                for shard, own, places in _by_shard(at[later - 1], pairs):
                    waiting.setdefault(shard, []).append((places << np.uint64(32)) | ids[later[own]].astype(np.uint64))
                held += len(later)
                if held >= KEYS_PER_PART:
                    yield from flush()
                    held = 0
        yield from flush()

    found = _write_counts(texts.mapInArrow(count, PARTS), folder, "triples")
    discounts = Discounts.of(np.sum([r["frequencies"] for r in found], axis=0).tolist() if found else [0] * 5)
    sizes = np.diff(pairs.first).tolist()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = (map_array(folder, row["keys"]) >> np.uint64(32)).astype(np.int64)
                taken = discounts(map_array(folder, row["counts"]))
                mass = np.bincount(places, taken, sizes[row["shard"]]).astype(np.float32)
                names = [row["keys"], row["counts"], write_array(folder, "pair-mass", mass)]
                columns = [pa.array([row["shard"]], pa.int32()), *(pa.array([name]) for name in names)]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "keys", "counts", "mass"])

    files = [(r["shard"], r["keys"], r["counts"]) for r in found]
    files = texts.sparkSession.createDataFrame(files, "shard int, keys string, counts string")
    files = files.repartitionByRange(max(len(found), 1), "shard")
    rows = stored(files.mapInArrow(weigh, "shard int, keys string, counts string, mass string"), "pair-mass").collect()
    return Triples(folder, {r["shard"]: (r["keys"], r["counts"], r["mass"]) for r in rows}, discounts)


def _count_contexts(
    spark: SparkSession, folder: str, words: SortedShards, pairs: SortedShards, triples: Triples, shards: int
) -> list:
    """Distinct words before each pair, in the order of ``pairs``; for pairs that start a text, their counts."""
    end = np.uint64(words.find(np.array([END]), counts=False)[0][0]) if words.names else np.uint64(0)
    low = np.uint64(2**32 - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = map_array(folder, row["keys"]) * _GATHER
                first = np.flatnonzero(keys >> np.uint64(32) == end)
                order = np.argsort(keys[first])
                yield from _dealt(keys[first][order], map_array(folder, row["counts"])[first][order].astype(np.uint32), shards, _SPREAD)
                if row["triples"]:
                    found = map_array(folder, row["triples"])
                    middle = (keys & low)[(found >> np.uint64(32)).astype(np.int64)]
                    yield from _dealt(*_summed((middle << np.uint64(32)) | (found & low)), shards, _SPREAD)

    files = [(i, *names, triples.shards.get(i, (None,))[0]) for i, names in enumerate(pairs.names)]
    files = spark.createDataFrame(files, "shard int, keys string, counts string, triples string")
    parts = files.repartitionByRange(max(len(pairs.names), 1), "shard").mapInArrow(count, PARTS)
    return _write_counts(parts, folder, "pair-contexts", _SPREAD, with_keys=False)


@dataclass
class KneserNey:
    """A trained model; ``score`` is a column expression over texts."""

    words: SortedShards
    pairs: SortedShards
    folder: str
    pair_contexts: list[str]  # by shard of pairs: distinct words before each
    word_values: dict[int, tuple[str, str, str]]  # by vocabulary shard: see ``_values``
    discounts: Discounts
    context_discounts: Discounts
    context_total: int
    spare: float  # mass of the context counts left for the uniform distribution
    tokens: int
    triples: Triples

    def _values(self, at: np.ndarray) -> list[np.ndarray]:
        """By sorted position of a word, 0 for -1.

        Discounted mass and total count of the pairs that start with the word,
        and the number of distinct words before it.
        """
        values = [np.zeros(len(at)), np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)]
        cuts = np.searchsorted(at, self.words.first)
        for i in np.flatnonzero(np.diff(cuts)).tolist():
            own = slice(cuts[i], cuts[i + 1])
            for value, name in zip(values, self.word_values.get(i, ()), strict=False):
                value[own] = map_array(self.folder, name)[at[own] - self.words.first[i]]
        return values

    def _pair(self, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, count and number of distinct words before, of each of some sorted pairs."""
        at, counts = self.pairs.find(ordered)
        contexts = np.zeros(len(at), np.int64)
        for i, own, places in _by_shard(at, self.pairs):
            contexts[own] = map_array(self.folder, self.pair_contexts[i])[places.astype(np.int64)]
        return at, counts, contexts

    def score_texts(self, texts: pa.Array) -> pa.Array:
        distinct = int(self.words.first[-1])
        scale = self.tokens + 0.1 * (distinct + 1)
        columns = [[], [], [], []]

        def word(ordered):
            at, counts = self.words.find(ordered)
            order = np.argsort(at)
            back = np.empty_like(order)
            back[order] = np.arange(len(at))
            return at, counts, *(value[back] for value in self._values(at[order]))

        for hashes, ends in _tokens(texts):
            at, counts, mass, total, contexts = _each(hashes, word)
            end = ends[0]
            before = np.concatenate([[end], np.arange(len(at) - 1)])
            usual = np.maximum(contexts - self.context_discounts(contexts), 0) / max(self.context_total, 1)
            usual += self.spare / (distinct + 1)
            seen = np.flatnonzero((at >= 0) & (at[before] >= 0))
            together, distinct_before = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
            keys = ((at[before[seen]].astype(np.uint64) << np.uint64(32)) | at[seen].astype(np.uint64)) * _SPREAD
            pair_at = np.full(len(at), -1, np.int64)
            pair_at[seen], together[seen], distinct_before[seen] = _each(keys, self._pair)
            own = distinct_before - self.discounts(distinct_before) + mass[before] * usual
            chance = np.where(total[before] > 0, own / np.maximum(total[before], 1), usual)
            later = _continued(hashes)
            later = later[pair_at[later - 1] >= 0]
            chance[later] = self.triples.score(self.pairs, pair_at[later - 1], together[later - 1], at[later], chance[later])
            starts = np.concatenate([[0], ends[:-1] + 1])
            columns[0].append(ends - starts + 1)
            columns[1].append(np.add.reduceat((counts > 0).astype(np.int64), starts))
            columns[2].append(np.add.reduceat(np.log10((counts + 0.1) / scale), starts))
            columns[3].append(np.add.reduceat(np.log10(chance), starts))
        names = ["n_tokens", "n_known", "base_score", "score"]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        arrays = [pa.array(np.concatenate(c) if c else [], k) for c, k in zip(columns, kinds, strict=True)]
        return pa.StructArray.from_arrays(arrays, names)

    def score(self, text: str) -> Column:
        return F.arrow_udf(self.score_texts, SCORES)(text)


def train(documents: DataFrame) -> KneserNey:
    """Count the words, pairs and triples of words of all whole texts and store the model.

    ``documents`` has ``text``; a null text counts as empty, which is an end
    without words.  Without rows, every token is unknown to the model.
    """
    texts = small_batches(documents).select("text")
    folder = new_folder(documents.sparkSession, "language-model")
    shards = max(texts.rdd.getNumPartitions() // 2, 1)
    found = _write_counts(_count(texts, lambda hashes: hashes, shards), folder, "words")
    words = SortedShards(folder, found)
    if words.first[-1] >= 1 << 32:
        raise ValueError("the vocabulary has more than 4.2 billion words")
    tokens = sum(r["total"] for r in found)

    def pair_keys(hashes: np.ndarray) -> np.ndarray:
        (ids,) = _each(hashes, lambda ordered: words.find(ordered, counts=False)[:1])
        return _pairs(ids, int(words.find(np.array([END]), counts=False)[0][0]))

    paired = _write_counts(_count(texts, pair_keys, 2 * shards, _SPREAD), folder, "pairs", _SPREAD)
    pairs = SortedShards(folder, paired)
    triples = _count_triples(texts, folder, words, pairs)
    contexts = _count_contexts(documents.sparkSession, folder, words, pairs, triples, 2 * shards)
    discounts = Discounts.of(np.sum([r["frequencies"] for r in contexts], axis=0).tolist() if contexts else [0] * 5)

    # Every distinct pair adds to the counts behind its first word, and gives its second word one more context.
    def by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts = map_array(folder, row["keys"]) * _GATHER, map_array(folder, row["counts"])
                first, second = keys >> np.uint64(32), keys & np.uint64(2**32 - 1)
                values = {"mass": (first, discounts(counts)), "total": (first, counts.astype(float)), "contexts": (second, None)}
                for kind, (ids, numbers) in values.items():
                    ids, numbers = _summed(ids, numbers)
                    bounds = np.searchsorted(ids, words.first.astype(np.uint64))
                    for part in _parts(ids.astype(np.uint32), numbers.astype(float), bounds):
                        yield part.append_column("kind", pa.array([kind]))

    def merge(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        size = int(words.first[shard + 1] - words.first[shard])
        sums = {kind: np.zeros(size) for kind in ("mass", "total", "contexts")}
        for row in table.to_pylist():
            sums[row["kind"]][_keys([row["keys"]], "u4") - words.first[shard]] += _unpack([row["counts"]], "f8")
        names = [write_array(folder, "mass", sums["mass"].astype(np.float32))]
        for kind in ("total", "contexts"):
            numbers = sums[kind].astype(np.int64)
            names.append(write_array(folder, kind, numbers.astype(np.min_scalar_type(numbers.max()))))
        return pa.table(
            {
                "shard": pa.array([shard], pa.int32()), "files": pa.array([names]),
                "total": [int(numbers.sum())], "frequencies": [_frequencies(numbers)],
            }
        )

    spark = documents.sparkSession
    files = [(r["shard"], r["keys"], c["counts"]) for r, c in zip(paired, contexts, strict=True)]
    files = spark.createDataFrame(files, "shard int, keys string, counts string")
    files = files.repartitionByRange(max(len(paired), 1), "shard")
    values = files.mapInArrow(by_word, f"{PARTS}, kind string").groupBy("shard")
    values = values.applyInArrow(merge, "shard int, files array<string>, total long, frequencies array<long>")
    values = stored(values, "word-values").collect()
    context_frequencies = np.sum([r["frequencies"] for r in values], axis=0).tolist() if values else [0] * 5
    context_discounts = Discounts.of(context_frequencies)
    total = sum(r["total"] for r in values)
    taken = np.dot(context_discounts(np.arange(1, 6)), context_frequencies)
    return KneserNey(
        words, pairs, folder, [r["counts"] for r in contexts], {r["shard"]: tuple(r["files"]) for r in values},
        discounts, context_discounts, total, float(taken / total) if total else 1.0, tokens, triples,
    )


def held_out(doc_id: Column) -> Column:
    """A fixed tenth of the documents, never learnt from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def score_documents(documents: DataFrame) -> DataFrame:
    """Score every whole text by a model of the documents outside the held-out tenth.

    ``documents`` has ``doc_id, text``; further columns are ignored and each
    row gives a row.  Returns ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``: tokens are the words and an end;
    ``base_score`` is the log10 probability by smoothed word counts alone,
    ``score`` that of the trigram model.
    """
    model = train(documents.where(~held_out(F.col("doc_id"))))
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score("text").alias("s")
    )
    return scored.select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "s.base_score", "s.score",
    )
