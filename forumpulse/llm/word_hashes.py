"""Words of whole Arrow string columns as 64-bit hashes, computed with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A-Z and a-z hash alike. All functions work on
slices of a column, so memory depends on the slice and not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


@lru_cache(1)
def _byte_values() -> np.ndarray:
    lowered = np.arange(256)
    lowered[65:91] += 32
    return mix(lowered.astype(U64) + U64(1_000_003))


@lru_cache(2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, U64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of the texts ``first`` to ``first + len(bounds) - 2`` of a column.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``first + i``; ``starts``
    and ``ends`` are byte positions in ``data``, and ``texts`` holds each
    text's first byte there.
    """

    first: int
    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """One hash for each word."""
        n = 1 << max(20, int(len(self.data)).bit_length())
        sums = np.zeros(len(self.data) + 1, U64)
        np.cumsum(_byte_values()[self.data] * _powers(n, _BASE)[: len(self.data)], out=sums[1:])
        inverse = _powers(n, pow(_BASE, -1, 1 << 64))
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, offsets of its texts and their end) for runs of whole texts of about ``limit`` bytes.

    A text longer than ``limit`` comes alone and whole. Null texts are empty.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def words(column: pa.Array, limit: int = SLICE_BYTES, space: np.ndarray = _SPACE) -> Iterator[Words]:
    """The words of every text of ``column``, slice by slice; ``space`` marks the bytes between words."""
    for first, data, offsets in slices(column, limit):
        gap = np.ones(len(data) + 1, bool)
        gap[:-1] = space[data]
        begins = ~gap[:-1]
        ends = begins.copy()
        begins[1:] &= gap[:-2]
        ends &= gap[1:]
        inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        begins[inner] = ~gap[inner]  # a text's end also ends a word
        ends[inner - 1] = ~gap[inner - 1]
        starts = np.flatnonzero(begins)
        yield Words(first, data, offsets[:-1], starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; run ``i`` starts at word ``i``."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    total = np.zeros(n, U64)
    for k in range(size):
        total = (total + hashes[k : k + n]) * U64(0xD6E8FEB86659FD93)
    return mix(total)
