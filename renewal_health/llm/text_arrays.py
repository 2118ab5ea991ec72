"""Words and word windows of many texts at once, as numpy arrays of 64-bit hashes.

Texts come as Arrow string columns. A word is a run of bytes other than the six ASCII
white-space characters. Hashes are polynomials over bytes (or over word hashes) modulo
2**64, taken from prefix sums, so that the hash of any range costs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_SLICE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLAIN = np.arange(1, 257, dtype=U64)
_LOWER = _PLAIN.copy()
_LOWER[65:91] = _PLAIN[97:123]

_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, _SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, U64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made of one stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class Words(NamedTuple):
    """Words of consecutive texts: text i has hashes[first[i]:first[i + 1]]."""

    texts: range
    first: np.ndarray
    hashes: np.ndarray
    start: np.ndarray  # byte positions in `data`
    end: np.ndarray
    data: np.ndarray


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and text offsets of an Arrow string column; nulls are empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def words_of(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of a column's texts, in slices of about a megabyte of whole texts."""
    data, offsets = column_bytes(column)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + _SLICE_BYTES, "right")) - 1
        j = min(max(j, i + 1), n)
        yield _slice_words(range(i, j), data[offsets[i]:offsets[j]],
                           offsets[i:j + 1] - offsets[i], lower)
        i = j


def _slice_words(texts: range, data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    none = np.zeros(0, np.int64)
    if not len(data):
        return Words(texts, np.zeros(len(texts) + 1, np.int64), none.astype(U64), none, none,
                     data)
    inside = ~_IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((_LOWER if lower else _PLAIN)[data] * up[:-1], out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(U64))
    return Words(texts, np.searchsorted(start, offsets), hashes, start, end, data)


class Ranges:
    """Hashes of word ranges of one slice."""

    def __init__(self, hashes: np.ndarray) -> None:
        up, self._down = _power_tables(len(hashes) + 1)
        self._sums = np.zeros(len(hashes) + 1, U64)
        np.cumsum(hashes * up[:-1], out=self._sums[1:])

    def windows(self, size: int) -> np.ndarray:
        """Hash of the `size` words from every position on that has so many after it."""
        if len(self._sums) <= size:
            return np.zeros(0, U64)
        return mixed((self._sums[size:] - self._sums[:-size]) * self._down[:-size] + U64(size))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._down[start]
                     + (end - start).astype(U64))
