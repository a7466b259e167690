"""Texts as NumPy byte arrays: words and their hashes without a Python object per word.

A column of texts arrives as one Arrow buffer. Sums of byte values times powers
of an odd number give the hash of any stretch of bytes from two entries, so
words, groups of words and fixed windows are all hashed by array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(5)).integers(1, 2**63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words that end at ASCII blanks only, and of words of letters, digits and non-ASCII characters.
NOT_BLANK = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that any of their bits can be used."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


class Texts:
    """Some texts in one byte array; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self._sums = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the stretches from ``starts`` to ``ends``; equal bytes give equal hashes."""
        size = max(CHUNK_BYTES, 1 << int(len(self.data)).bit_length()) + 1
        powers, inverse = _powers(size)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * powers[:len(self.data)], out=self._sums[1:])
        return mixed((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def words(self, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and how many of them lie before each text (one more entry than texts)."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = word_bytes[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        return starts, ends, np.searchsorted(starts, self.offsets)


def column_texts(column: pa.Array, lower: bool = True) -> Texts:
    """The texts of an Arrow string or binary column; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    return Texts(LOWER[data] if lower else data, offsets - offsets[0])


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts take about ``chunk_bytes``; a longer text comes alone."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64))
        start = 0
        while start < len(batch):
            taken = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, taken + chunk_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def shingles(texts: Texts, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``length`` consecutive words, and how many lie before each text.

    A text with fewer words, but not none, has one shingle of all its words.
    """
    starts, ends, before = texts.words(ALPHANUMERIC)
    words = texts.hashes(starts, ends)
    counts = np.diff(before)
    run = np.minimum(counts, length)
    shingle_counts = np.where(counts > 0, counts - run + 1, 0)
    offsets = np.concatenate(([0], np.cumsum(shingle_counts)))
    text = np.repeat(np.arange(len(counts)), shingle_counts)
    first = before[text] + np.arange(offsets[-1]) - offsets[text]
    out = np.zeros(len(first), dtype=np.uint64)
    for k in range(length):
        there = k < run[text]
        out = np.where(there, mixed(out * np.uint64(_BASE) + words[np.minimum(first + k, len(words) - 1)]), out) \
            if len(words) else out
    return out, offsets
