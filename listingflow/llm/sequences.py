"""Vectorised bytes, words and rolling hashes over Arrow batches of texts.

Texts are handled as the UTF-8 bytes Arrow already holds, so no Python string is made
for a document.  Batches are cut into pieces of bounded size, which bounds the memory
of a task however many or long its documents are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
    up, down = np.full(n, _MULTIPLIER), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Rolling:
    """Polynomial prefix hashes of a sequence; hashes any stretch in constant time."""

    def __init__(self, symbols: np.ndarray):
        size = 1 << max(16, int(len(symbols)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * up[: len(symbols)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the stretches ``[start, end)``."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all stretches of ``length``, by start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by start."""
    if len(x) < width:
        return x[:0]
    size, low = 1, x
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    n = len(x) - width + 1
    return np.minimum(low[:n], low[width - size: width - size + n])


def flat(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its row boundaries (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = column.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset: column.offset + len(column) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), bounds - bounds[0]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = flat(batch.column(batch.schema.get_field_index(column)))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


class Words:
    """Words of a piece of documents: byte positions, hashes and the words of each row."""

    def __init__(self, column, lower: bool = False):
        data, self.bounds = flat(column)
        self.data = _LOWER[data] if lower else data
        inside = ~_SEPARATOR[self.data]
        before = np.zeros(len(data) + 1, dtype=bool)
        before[1:] = inside
        before[self.bounds] = False
        after = np.zeros(len(data) + 1, dtype=bool)
        after[:-1] = inside
        after[self.bounds] = False
        self.start = np.flatnonzero(inside & ~before[:-1])
        self.end = np.flatnonzero(inside & ~after[1:]) + 1
        self.first = np.searchsorted(self.start, self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        return Rolling(_BYTE_CODES[self.data]).of(self.start, self.end)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """Random 64-bit codes of byte values, as input to ``Rolling``."""
    return _BYTE_CODES[data]


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds the items ``bounds[i]:bounds[i+1]`` of ``data``."""
    data = np.ascontiguousarray(data)
    offsets = (np.asarray(bounds, dtype=np.int64) * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data)])
