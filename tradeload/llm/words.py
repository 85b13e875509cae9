"""Words and word hashes of whole Arrow text batches, computed with numpy.

A batch's texts lie end to end in one byte buffer, so words are found and
hashed for thousands of documents at once, without a Python step per word.
Texts are cut into blocks of bounded size first; a single text larger than a
block forms a block of its own and is never shortened.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C17 | 3
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that near values become unrelated (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x *= _M1
    x ^= x >> np.uint64(27)
    x *= _M2
    x ^= x >> np.uint64(31)
    return x


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    inside = np.zeros(256, dtype=bool)
    for low, high in ranges:
        inside[low : high + 1] = True
    return inside


# Bytes that belong to words.  SPACED: anything but ASCII white space.
# ALPHANUMERIC: ASCII digits and letters, and every byte of a non-ASCII character.
SPACED = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_LOWER_VALUES = _BYTE_VALUES[_LOWER]

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        back = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
        back[0] = 1
        powers, inverses = np.multiply.accumulate(steps), np.multiply.accumulate(back)
        if size > 16 * BLOCK_BYTES:
            return powers, inverses  # one giant text; not kept for later blocks
        _powers, _inverses = powers, inverses
    return _powers, _inverses


@dataclass
class Block:
    """Consecutive texts of a batch with their words.

    ``first_word[i] : first_word[i + 1]`` are the words of text ``i``;
    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of every word, by default with A-Z read as a-z."""
        powers, inverses = _power_tables(len(self.data) + 1)
        prefix = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[self.data] * powers[: len(self.data)], out=prefix[1:])
        return mix((prefix[self.ends] - prefix[self.starts]) * inverses[self.starts])


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give freed memory back to the system; a Python worker lives on after its task."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def blocks(texts: pa.Array, word_bytes: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks and find their words; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield _block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], word_bytes)
        row = end
    release_memory()


def _block(first_row: int, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Block:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Block(first_row, data, offsets, starts, ends, np.searchsorted(starts, offsets))
