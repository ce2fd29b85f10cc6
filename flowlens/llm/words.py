"""Words of whole Arrow text columns as numpy arrays of byte offsets and 64-bit hashes.

The corpus jobs compare billions of words.  Splitting and hashing whole column
buffers at once costs a few nanoseconds a byte, where a Python loop over words
costs hundreds.  Word boundaries are single ASCII bytes, so the UTF-8 bytes can
be cut without decoding them.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The bytes that separate plain words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
# Text handled at once; temporary arrays take about 40 bytes for each byte of text.
SLICE_BYTES = 4 << 20

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of consecutive texts: ``start`` and ``end`` are offsets into ``data``,
    ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def release_memory() -> None:
    """Return freed memory to the system.

    A Python worker lives on between tasks, and would keep the peak of its largest one."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces with at most ``limit`` bytes of text (one longer text stands alone)."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
    release_memory()


def split_words(texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Maximal runs of bytes outside ``separators`` in every text; ``lower`` turns A-Z into a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False  # a text's first byte follows nothing
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:] = inside[1:]
    ends_text = offsets[1:][offsets[1:] > 0] - 1
    after[ends_text] = False
    end = np.flatnonzero(inside[:-1] & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def byte_strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.LargeBinaryArray:
    """``data[start[i]:end[i]]`` as an Arrow column; the stretches are in order and do not overlap."""
    marks = np.zeros(len(data) + 1, np.int8)
    marks[start] += 1
    marks[end] -= 1
    offsets = np.append(0, np.cumsum(end - start)).astype(np.int64)
    inside = data[np.cumsum(marks[:-1], dtype=np.int8) > 0]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(start), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(inside.tobytes())])


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``values[first[i]:first[i + 1]]`` for every text, in whole numbers."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[first])


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (a fixed one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """One 64-bit hash per word, equal for equal words in any text or process."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    codes = _BYTE_CODES[words.data]
    # The n-th byte of a word is weighted by the n-th power of an odd base, so order matters.
    length = words.end - words.start
    powers = np.cumprod(np.full(int(length.max()), _BASE, np.uint64))
    flat = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    codes = codes[flat + np.repeat(words.start, length)] * powers[flat]
    return mix(np.add.reduceat(codes, np.cumsum(length) - length) + length.astype(np.uint64))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; the result has ``size - 1`` values fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i, weight in enumerate(np.cumprod(np.full(size, _BASE, np.uint64))):
        total += hashes[i:i + n] * weight
    return mix(total)


def hash_ranges(hashes: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """(range, from, to) of sorted ``hashes`` for each of the ``2 ** bits`` equal ranges that has any."""
    ranges = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(ranges, prepend=-1))
    return list(zip(ranges[first].tolist(), first.tolist(), np.append(first[1:], len(hashes)).tolist()))


def add_counts(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in ascending order, and the sum of the counts of each."""
    if not len(hashes):
        return hashes, counts
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes[first], np.add.reduceat(counts[order], first)


class HashIndex:
    """Positions of 64-bit hashes in a sorted array of distinct ones, without a binary search."""

    def __init__(self, hashes: np.ndarray, more_bits: int = -2):
        # By default one start for about four hashes: a small table, and few steps from a start to a hash.
        self.shift = np.uint64(64 - max(1, len(hashes).bit_length() + more_bits))
        starts = np.arange(1 << int(64 - self.shift), dtype=np.uint64) << self.shift
        self.starts = np.searchsorted(hashes, starts).astype(np.int32)
        self.hashes = np.append(hashes, np.uint64(2**64 - 1))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted hash, or -1."""
        at = self.starts[wanted >> self.shift].astype(np.int64)
        behind = np.flatnonzero(self.hashes[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < wanted[behind]]
        return np.where((self.hashes[at] == wanted) & (at < len(self.hashes) - 1), at, -1)
