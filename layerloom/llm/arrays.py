"""Vectorised helpers for whole columns of texts inside a task.

Texts arrive as Arrow binary columns.  All values of a column are handled as
one byte array with offsets, so the work per word or byte stays in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def bytes_of(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a binary column laid end to end, and their offsets (null: empty)."""
    array = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) and column.num_chunks else column
    if isinstance(array, pa.ChunkedArray):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    array = array.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset:array.offset + len(array) + 1]
    data = array.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(table: pa.Table, column: str, size: int = 1 << 20) -> Iterator[pa.Table]:
    """Slices of whole rows with about ``size`` bytes of text each; a longer text stands alone."""
    lengths = np.diff(bytes_of(table[column])[1])
    start, total = 0, 0
    for row, length in enumerate(lengths):
        if row > start and total + length > size:
            yield table.slice(start, row - start)
            start, total = row, 0
        total += length
    if start < len(lengths):
        yield table.slice(start)


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; all other bytes unchanged."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
        np.multiply.accumulate(out, out=out)
    return out


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range ``values[start:end]``; equal ranges hash alike wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(values) + 1)[starts])


def words(data: np.ndarray, offsets: np.ndarray,
          parts: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of its first word (one more than texts).

    ``parts`` tells for each byte value whether it stands between words.
    """
    inside = ~parts[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[edges - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return hash_ranges(_BYTE_VALUES[data], starts, ends)


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a range of ``length`` that begins at one of ``starts``."""
    depth = np.zeros(total + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + length, -1)
    return np.cumsum(depth[:-1]) > 0


def runs(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true flags; runs don't cross ``offsets``."""
    before = np.zeros(len(flags) + 1, bool)
    before[1:] = flags
    before[offsets] = False
    after = np.append(flags, False)
    after[offsets] = False
    return np.flatnonzero(flags & ~before[:-1]), np.flatnonzero(flags & ~after[1:]) + 1
