"""Words and hashes of many texts at once, computed with numpy on their UTF-8 bytes.

All functions work on the joined bytes of a slice of texts plus ``offsets``, the positions where each
text starts (and the end of the last one), so no Python loop runs over words or bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(7).integers(1, 1 << 64, 256, dtype=np.uint64)


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about ``SLICE_BYTES`` of text; yields (rows, bytes, offsets).

    A null text counts as empty.  A longer text makes a slice of its own.
    """
    for batch in batches:
        column = pc.fill_null(batch.column(batch.schema.get_field_index(text)), "").cast(pa.large_binary())
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, to - at), data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
            at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all positions."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _prefix(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(20, int(len(values)).bit_length())
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, size)[: len(values)], out=total[1:])
    return total, _powers(_INVERSE, size)


def spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``; equal runs of values have equal hashes."""
    total, inverse = _prefix(values)
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def windows(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive values."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    total, inverse = _prefix(values)
    return mix((total[length:] - total[:-length]) * inverse[: len(values) - length + 1])


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE[data]


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end position of each word, and the number of the first word of each text (plus the total)."""
    letter = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1] | edge[1:-1]
    last[:-1] &= ~letter[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return start, end, np.searchsorted(start, offsets)
