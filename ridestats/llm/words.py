"""Words of whole texts as 64-bit hashes, computed with numpy over Arrow buffers.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). Equal words have equal hashes in
every process, so hashes computed in different tasks can be joined.

All functions work on one slice of a column at a time; ``slices`` bounds how
much text a slice holds, so memory does not grow with the size of a batch (one
single text longer than the bound makes a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridestats.tasks import ship_by_value

SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20170131).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
FACTOR = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value; a bijection."""
    x = x ^ (x >> np.uint64(32))
    x = x * FACTOR
    x = x ^ (x >> np.uint64(29))
    x = x * FACTOR
    return x ^ (x >> np.uint64(32))


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Split a text column into (first row, slice) pieces of about ``max_bytes``; null becomes empty.

    An empty column gives one empty slice.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    first = 0
    if not len(column):
        yield 0, column
    while first < len(column):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield first, column.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large_string slice without nulls, and the offset where each text starts and ends."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _powers(base: int, size: int) -> np.ndarray:
    """1, base, base**2 and so on, modulo 2**64. Made anew for each slice, as keeping them would cost more memory than time."""
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers, out=powers)


class RunHasher:
    """Hashes of any byte ranges of one buffer, from one running sum over it."""

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, size)[: len(data)], out=self._sums[1:])
        self._shifts = _powers(_BASE_INVERSE, size)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shifts[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of several texts: hashes, byte ranges, and where each text's words begin and end."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word the position of its text in the slice."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and their bounds by text; no word spans two texts."""
    word = ~_SPACE[data]
    first, last = word.copy(), word.copy()
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    first[inner] |= word[inner]
    last[inner - 1] |= word[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hashed_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words of a slice; with ``lower``, letters A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    starts, ends, bounds = word_ranges(data, offsets)
    return Words(RunHasher(data)(starts, ends), starts, ends, bounds)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the position of each run's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    joined = words.hashes[:n].copy()
    for k in range(1, size):
        joined = joined * FACTOR + words.hashes[k : k + n]
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))[:n]
    at = np.flatnonzero(np.arange(n) + size <= ends)
    return mix(joined[at]), at


ship_by_value(__name__)
