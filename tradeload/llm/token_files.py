"""Token ids as Arrow files of equal-length sequences.

A shard is an Arrow IPC file whose columns ``ids`` and ``mask`` are fixed-size
lists, so a memory-mapped reader reaches any sequence without copying or
decoding.  Documents follow each other in the order of their ids, with an end
id behind each; the last sequence of a shard is padded and masked.  A second
small file per shard tells where each document lies.
"""

from __future__ import annotations

import os
import re
import string
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeload.llm.shared_files import file_system
from tradeload.llm.tables import small_batches
from tradeload.llm.words import SPACED, Block, blocks

SEQUENCES_PER_BATCH = 256
FILE_SCHEMA = "shard int, sequences string, documents string, n_tokens long, n_documents long"


class WordEncoder:
    """Encodes texts word by word, keeping the ids of words seen lately.

    Right for tokenizers that drop white space and never merge across it;
    ``suits`` tells whether one does.  The table of words has a fixed size.
    """

    SLOTS, MAX_KEPT_IDS, WORDS_AT_ONCE, BLOCK_BYTES = 1 << 21, 4_000_000, 1 << 10, 1 << 18

    def __init__(self, tokenizer, end_id: int):
        self.tokenizer, self.end_id = tokenizer, end_id
        letters = string.ascii_uppercase
        self.caseless = all(
            tokenizer.encode(x).ids == tokenizer.encode(x.lower()).ids for x in (letters, *letters)
        )
        added = [re.escape(t.content.encode()) for t in tokenizer.get_added_tokens_decoder().values() if t.content]
        self.added = re.compile(b"|".join(added), re.IGNORECASE) if added and self.caseless else None
        self._clear()

    def _clear(self):
        self.keys = np.zeros(self.SLOTS, np.uint64)
        self.at = np.zeros(self.SLOTS, np.int32)
        self.length = np.zeros(self.SLOTS, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 1
        self.ids[0] = self.end_id

    def _hashes(self, block: Block) -> np.ndarray:
        """Hashes of a block's words; words with an added token in any case keep theirs, as such tokens have one case."""
        hashes = block.hashes(lower=self.caseless)
        found = [m.start() for m in self.added.finditer(block.data.tobytes())] if self.added else []
        if found and len(hashes):
            which = np.maximum(np.searchsorted(block.starts, found, side="right") - 1, 0)
            hashes[which] = block.hashes(lower=False)[which]
        return hashes

    @staticmethod
    def suits(tokenizer) -> bool:
        def ids(text):
            return tokenizer.encode(text, add_special_tokens=False).ids

        samples = ("The", "end,", "of", "12", "é!", "A'b")
        return ids(" \n".join(samples) + "\t ") == [i for s in samples for i in ids(s)]

    def _learn(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = []
        for i in range(0, len(texts), self.WORDS_AT_ONCE):
            some = self.tokenizer.encode_batch_fast(texts[i : i + self.WORDS_AT_ONCE], add_special_tokens=False)
            encoded += [e.ids for e in some]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum()))
        first, self.used = self.used, self.used + len(flat)
        if self.used > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(self.used, len(self.ids)), np.uint32)])
        self.ids[first : self.used] = flat
        return first + np.cumsum(lengths) - lengths, lengths

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of consecutive texts, and how many each text has, the end id included."""
        for block in blocks(texts, SPACED, self.BLOCK_BYTES):
            if self.used > self.MAX_KEPT_IDS:
                self._clear()
            hashes = self._hashes(block)
            order = np.argsort(hashes)
            ordered = hashes[order]
            new = np.ones(len(ordered), dtype=bool)
            new[1:] = ordered[1:] != ordered[:-1]
            words, first = ordered[new], order[new]
            slot = (words % np.uint64(self.SLOTS)).astype(np.int64)
            at, length = self.at[slot].astype(np.int64), self.length[slot].astype(np.int64)
            unknown = np.flatnonzero((self.keys[slot] != words) | (at == 0))
            if len(unknown):
                data, starts, ends = block.data.tobytes(), block.starts[first[unknown]], block.ends[first[unknown]]
                at[unknown], length[unknown] = self._learn(
                    [data[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                )
                self.keys[slot[unknown]] = words[unknown]
                self.at[slot[unknown]], self.length[slot[unknown]] = at[unknown], length[unknown]
            which = np.empty(len(hashes), np.int64)
            which[order] = np.cumsum(new) - 1
            closing = block.first_word[1:]
            word_at, word_length = np.insert(at[which], closing, 0), np.insert(length[which], closing, 1)
            before = np.concatenate([[0], np.cumsum(word_length)])
            ids = self.ids[np.repeat(word_at - before[:-1], word_length) + np.arange(before[-1])]
            yield ids, np.diff(before[block.first_word + np.arange(block.rows + 1)])


class TextEncoder:
    """Encodes whole texts; right for every tokenizer."""

    def __init__(self, tokenizer, end_id: int):
        self.tokenizer, self.end_id = tokenizer, end_id

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for first in range(0, len(texts), 256):
            some = [t or "" for t in texts.slice(first, 256).to_pylist()]
            ids = [[*e.ids, self.end_id] for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            yield np.array([i for x in ids for i in x], np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))


@cache
def _encoder(tokenizer_file: str, end_id: int) -> tuple[WordEncoder | TextEncoder, bool]:
    """An encoder that a Python worker keeps for its next tasks, and whether ids fit 16 bits."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = (WordEncoder if WordEncoder.suits(tokenizer) else TextEncoder)(tokenizer, end_id)
    return encoder, max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16


class _SequenceFile:
    """Writes ids as they come; keeps less than one batch of them in memory."""

    def __init__(self, sink, length: int, id_type: pa.DataType):
        self.length, self.id_type = length, id_type
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, ids: np.ndarray):
        self.waiting.append(ids.astype(self.id_type.to_pandas_dtype()))
        self.held += len(ids)
        if self.held >= self.length * SEQUENCES_PER_BATCH:
            self._write(self.held // self.length * self.length)

    def _write(self, n: int):
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, self.id_type.to_pandas_dtype())
        self.waiting, self.held = [ids[n:]], max(self.held - n, 0)
        padded = np.zeros(-(-min(n, len(ids)) // self.length) * self.length, ids.dtype)
        padded[: min(n, len(ids))] = ids[:n]
        mask = np.arange(len(padded)) < min(n, len(ids))
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self):
        if self.held:
            self._write(self.held)
        self.writer.close()


def write_token_files(
    documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1, sequence_length: int = 2048,
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write ``documents`` (``doc_id, text``) as token files below ``folder``; one row per shard.

    Shards follow the columns of ``order``, null first; rows that are equal there
    all stay, ordered by text.  A null text counts as empty and has the end id only.
    Further columns are ignored, and an empty table may give no shard.  A task
    that is run again writes files with new names, and only the files named in
    the returned rows count, so lost executors leave no half-written shard.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, small = _encoder(tokenizer_file, end_id)
        shard = TaskContext.get().partitionId()
        store, root = file_system(folder)
        names = [f"{shard:06d}-{uuid.uuid4().hex}.{kind}.arrow" for kind in ("sequences", "documents")]
        index_schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        total = rows = 0
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{names[0]}") as sink, store.open_output_stream(
            f"{root}/{names[1]}"
        ) as index_sink, pa.ipc.new_file(index_sink, index_schema) as index:
            sequences = _SequenceFile(sink, sequence_length, pa.uint16() if small else pa.uint32())
            for batch in batches:
                counts = []
                for ids, lengths in encoder.encode(batch.column("text")):
                    sequences.add(ids)
                    counts.append(lengths)
                if counts:
                    lengths = np.concatenate(counts)
                    starts = total + np.cumsum(lengths) - lengths
                    columns = [batch.column("doc_id"), pa.array(starts), pa.array(lengths)]
                    index.write_batch(pa.record_batch(columns, schema=index_schema))
                    total, rows = total + int(lengths.sum()), rows + len(lengths)
            sequences.close()
        if rows:
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([shard], pa.int32()), "sequences": [names[0]], "documents": [names[1]],
                    "n_tokens": [total], "n_documents": [rows],
                }
            )

    places = {f"_place{i}": F.col(column) for i, column in enumerate(order)}
    ordered = small_batches(documents).select(
        F.col("doc_id").cast("long"), "text", *(c.alias(name) for name, c in places.items()), F.xxhash64("text").alias("_tie")
    )
    ordered = ordered.repartitionByRange(*places, "_tie").sortWithinPartitions(*places, "_tie", "text")
    return ordered.select("doc_id", "text").mapInArrow(write, FILE_SCHEMA)


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """The documents in token files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the
    unsigned checksum of a document's ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)

        def open_file(name):
            if isinstance(store, fs.LocalFileSystem):
                return pa.memory_map(f"{root}/{name}")
            return store.open_input_file(f"{root}/{name}")

        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["sequences"]) as source, open_file(row["documents"]) as index_source:
                    sequences, index = pa.ipc.open_file(source), pa.ipc.open_file(index_source)
                    ids, loaded = np.zeros(0, "<u4"), 0
                    for i in range(index.num_record_batches):
                        part = index.get_batch(i)
                        sums = []
                        for n in part.column("n_tokens").to_pylist():
                            while len(ids) < n:
                                values = sequences.get_batch(loaded).column("ids").flatten().to_numpy()
                                ids, loaded = np.concatenate([ids, values.astype("<u4")]), loaded + 1
                            sums.append(zlib.crc32(ids[:n].tobytes()))
                            ids = ids[n:]
                        start = part.column("start").to_numpy() + row["before"]
                        yield pa.RecordBatch.from_arrays(
                            [part.column("doc_id"), pa.array(start), part.column("n_tokens"), pa.array(sums, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = shards.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    placed = placed.repartitionByRange(max(shards.count(), 1), "shard")
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
