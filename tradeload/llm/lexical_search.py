"""Ranked search for the documents that share the most telling terms with given items.

Documents are scored by integer term impacts that favour rare terms and short
documents.  Spark splits the documents into ranges.  Each range is a grid of terms
by documents, kept as a K2-treap: a quadtree whose empty cells are left out and
whose other cells hold the largest impact inside.  An item's terms are rows of the
grid.  Their paths go down the tree together, one range of documents after
another, and the range with the largest sum of cell maxima comes first.  So most
documents are never scored, yet the best ones are exact.

Only the terms that occur in items have rows.  Items are read in blocks of bounded
size from the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradeload.llm.shared_files import file_system
from tradeload.llm.tables import new_folder, small_batches, stored
from tradeload.llm.words import ALPHANUMERIC, blocks

# One grid holds the documents of so many words, or a single longer one, and at most so many documents.
GRID_WORDS = 1 << 22
GRID_DOCUMENTS = 1 << 14
# Items searched for together, each with its terms.
BLOCK_ITEMS = 10_000
# Ranges of documents that a search opens at a time.
OPENED = 128

# Position of a cell's quarter among those that aren't empty, by the cell's mask and the quarter.
_RANK = np.array([[bin(mask & ((1 << quarter) - 1)).count("1") for quarter in range(4)] for mask in range(16)])


def _spread(values: np.ndarray) -> np.ndarray:
    """Put a zero bit before every bit of 32-bit values."""
    spread = values.astype(np.uint64)
    for shift, pattern in (
        (16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555),
    ):
        spread = (spread | (spread << np.uint64(shift))) & np.uint64(pattern)
    return spread


class ImpactGrid:
    """A K2-treap over rows (terms) and columns (documents).

    Cells of all levels are numbered; cell 0 stands for every empty one.  A
    cell's quarters follow each other from ``first`` on.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.depth = int(max(rows.max(initial=1), columns.max(initial=1))).bit_length()
        codes = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(codes)
        codes, largest = codes[order], impacts[order]
        levels = [(largest, np.zeros(len(codes), np.uint8), np.zeros(len(codes), np.int64))]
        for _ in range(self.depth):
            parents = codes >> np.uint64(2)
            starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
            quarters = np.left_shift(1, (codes & np.uint64(3)).astype(np.uint8)).astype(np.uint8)
            largest = np.maximum.reduceat(largest, starts)
            levels.append((largest, np.bitwise_or.reduceat(quarters, starts), starts))
            codes = parents[starts]
        levels.reverse()
        begins = np.cumsum([1, *(len(level[0]) for level in levels)])
        self.largest = np.concatenate([[0], *(level[0] for level in levels)])
        self.mask = np.concatenate([[0], *(level[1] for level in levels)])
        self.first = np.concatenate([[0], *(level[2] + begin for level, begin in zip(levels, begins[1:], strict=True))])

    def best(self, rows: np.ndarray, times: np.ndarray, number: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the largest sums over ``rows`` of impact by ``times``, and the sums.

        The first columns win among equals.  Sums below ``least`` don't count.
        """
        # Open ranges of columns: depth in the tree, number within the depth, each row's cell, bound of the sum.
        depth, place = np.zeros(1, np.int64), np.zeros(1, np.int64)
        cells = np.ones((1, len(rows)), np.int64)
        bound = self.largest[cells] @ times
        found, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(bound):
            start = place << (self.depth - depth)
            open_now = np.lexsort((start, -bound))[:OPENED] if len(bound) > OPENED else np.arange(len(bound))
            rest = np.ones(len(bound), bool)
            rest[open_now] = False
            below = depth[open_now] + 1
            row_bits = (rows[None, :] >> (self.depth - below)[:, None]) & 1
            halves = []
            for column_bit in (0, 1):
                quarter = 2 * row_bits + column_bit
                cell = cells[open_now]
                mask = self.mask[cell]
                inside = np.where((mask >> quarter) & 1, self.first[cell] + _RANK[mask, quarter], 0)
                halves.append((below, 2 * place[open_now] + column_bit, inside, self.largest[inside] @ times))
            depth, place, cells, bound = (
                np.concatenate([old[rest], *new]) for old, new in zip((depth, place, cells, bound), zip(*halves, strict=True), strict=True)
            )
            single = (depth == self.depth) & (bound >= least)
            if single.any():
                found, sums = np.append(found, place[single]), np.append(sums, bound[single])
                order = np.lexsort((found, -sums))[:number]
                found, sums = found[order], sums[order]
            hopeful = (depth < self.depth) & (bound >= least)
            if len(found) == number:
                start = place << (self.depth - depth)
                hopeful &= (bound > sums[-1]) | ((bound == sums[-1]) & (start < found[-1]))
            depth, place, cells, bound = depth[hopeful], place[hopeful], cells[hopeful], bound[hopeful]
        return found, sums


def _hashed(texts: pa.Array) -> pa.Array:
    """The hashes of every text's terms, in order."""
    terms, lengths = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for block in blocks(texts, ALPHANUMERIC):
        terms.append(block.hashes().view(np.int64))
        lengths.append(np.diff(block.first_word))
    offsets = np.cumsum(np.concatenate(lengths))
    return pa.LargeListArray.from_arrays(offsets, np.concatenate(terms)).cast(pa.list_(pa.int64()))


def _grids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids of consecutive documents, their numbers of terms, and all their terms, for one grid at a time."""
    ids, lengths, terms = [], [], []

    def grid():
        held = pa.concat_arrays(ids), np.concatenate(lengths), np.concatenate(terms)
        for part in (ids, lengths, terms):
            part.clear()
        return held

    for batch in batches:
        for block in blocks(batch.column(1), ALPHANUMERIC):
            ids.append(batch.column(0).slice(block.first_row, block.rows))
            lengths.append(np.diff(block.first_word))
            terms.append(block.hashes().view(np.int64))
            if sum(map(len, terms)) >= GRID_WORDS or sum(map(len, ids)) >= GRID_DOCUMENTS:
                yield grid()
    if ids:
        yield grid()


@lru_cache(maxsize=1)
def _block(folder: str, name: str) -> tuple[pa.Table, np.ndarray]:
    """A block of items and its distinct terms in order."""
    items = pq.read_table(name, filesystem=file_system(folder)[0])
    return items, np.unique(pc.list_flatten(items["terms"]).to_numpy())


def _blocks_of(folder: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    store, root = file_system(folder)
    files = store.get_file_info(fs.FileSelector(root))
    for name in sorted(f.path for f in files if f.path.endswith(".parquet")):
        yield _block(folder, name)


def _occurrences(known: np.ndarray, lengths: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and number of occurrences of every known term in every document that has it."""
    if not len(known):
        return (np.zeros(0, np.int64),) * 3
    row = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    here = known[row] == terms
    column = np.repeat(np.arange(len(lengths)), lengths)[here]
    pairs, times = np.unique(column * len(known) + row[here], return_counts=True)
    return pairs % len(known), pairs // len(known), times


def _written(items: DataFrame, name: str) -> str:
    """Write items to a new shared folder, a file per block; returns the folder."""
    folder = new_folder(items.sparkSession, name)
    items.write.option("maxRecordsPerFile", BLOCK_ITEMS).parquet(folder)
    return folder


def _count_terms(documents: DataFrame, folder: str) -> DataFrame:
    """``term, documents, words``: how many documents hold each item term.

    The row with a null term has the number of documents with a term and of all their terms.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lengths, terms in _grids(batches):
            found = [pa.array([None], pa.int64())], [[np.count_nonzero(lengths)]], [[len(terms)]]
            for _, known in _blocks_of(folder):
                rows, _, _ = _occurrences(known, lengths, terms)
                held = np.bincount(rows, minlength=len(known))
                for part, values in zip(found, (known, held, np.zeros(len(known), np.int64)), strict=True):
                    part.append(values)
            columns = [pa.concat_arrays([pa.array(p, pa.int64()) for p in part]) for part in found]
            yield pa.RecordBatch.from_arrays(columns, ["term", "documents", "words"])

    counted = documents.mapInArrow(count, "term long, documents long, words long")
    return stored(counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")), "terms")


def _search(documents: DataFrame, folder: str, held: int, words: int, number: int) -> DataFrame:
    """``item, doc_id, score`` of the best documents of every grid."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[int, int] = {}  # scores that enough documents of earlier grids have reached
        for ids, lengths, terms in _grids(batches):
            by_id = pc.sort_indices(ids).to_numpy()
            place = np.argsort(by_id)
            scale = 100 - 25 + (25 * lengths * held) // max(words, 1)
            for items, known in _blocks_of(folder):
                rows, columns, times = _occurrences(known, lengths, terms)
                if not len(rows):
                    continue
                flat = pc.list_flatten(items["terms"]).to_numpy()
                weights = np.zeros(len(known), np.int64)
                weights[np.searchsorted(known, flat)] = pc.list_flatten(items["weights"]).to_numpy()
                impacts = weights[rows] * ((1_000_000_000 * times) // (1000 * times + 12 * scale[columns]))
                grid = ImpactGrid(rows, place[columns], impacts)
                found: list[tuple[int, np.ndarray, np.ndarray]] = []
                for item, wanted, repeats in zip(*(items[c].to_pylist() for c in ("item", "terms", "times")), strict=True):
                    rows_of = np.searchsorted(known, np.array(wanted, np.int64))
                    best, scores = grid.best(rows_of, np.array(repeats, np.int64), number, least.get(item, 1))
                    if len(best) == number:
                        least[item] = int(scores[-1])
                    found.append((item, by_id[best], scores))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
                        ids.take(pa.array(np.concatenate([f[1] for f in found]), pa.int64())),
                        pa.array(np.concatenate([f[2] for f in found]), pa.int64()),
                    ],
                    ["item", "doc_id", "score"],
                )

    return documents.mapInArrow(search, f"item long, doc_id {dict(documents.dtypes)['doc_id']}, score long")


def best_documents(documents: DataFrame, benchmark: DataFrame, number: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the highest-scoring documents of every item.

    ``documents`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``;
    other columns are ignored.  Terms are runs of ASCII letters and digits and of
    non-ASCII characters, A-Z read as a-z.  Documents that share no term with an
    item aren't listed for it; among equal scores, smaller ids come first and a
    null id last.  Equal rows of ``benchmark`` are one item; rows that share only
    the id are ranked apart.  Items without terms, and empty tables, give no rows.
    """
    documents = small_batches(documents.select("doc_id", "text"))
    items = benchmark.select("item_id", "text").distinct().withColumn("terms", F.arrow_udf(_hashed, "array<bigint>")("text"))
    items = stored(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "terms"), "items")
    counts = _count_terms(documents, _written(items.select("item", "terms"), "item-terms"))
    total = counts.where(F.col("term").isNull()).head()
    held, words = (total["documents"], total["words"]) if total else (0, 0)
    weight = F.floor(1000 * F.log(F.lit(2 * held + 2) / (2 * F.col("documents") + 1)))
    weights = counts.where(F.col("documents") > 0).select("term", weight.alias("weight"))
    terms = items.select("item", F.explode("terms").alias("term")).groupBy("item", "term").agg(F.count("*").alias("times"))
    weighted = terms.join(weights, "term").groupBy("item").agg(F.collect_list(F.struct("term", "times", "weight")).alias("t"))
    wanted = weighted.select("item", F.col("t.term").alias("terms"), F.col("t.times").alias("times"), F.col("t.weight").alias("weights"))
    found = _search(documents, _written(wanted, "weighted-items"), held, words, number)
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= number)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
