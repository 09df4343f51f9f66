"""Hashes of the words of whole Arrow columns, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: A random number for each byte; A-Z have those of a-z.
_CODES = np.random.default_rng(20).integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
#: Bytes of text that are hashed at once.
RUN = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(length + 1, _BASE, np.uint64), np.full(length + 1, pow(_BASE, -1, 2 ** 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def slices(batch: pa.RecordBatch, text: int, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice has at most ``most`` bytes of text, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(lengths), 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and where each row starts (with the end of the last); NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def hashed_words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words, and the number of the first word of each row (with the total).

    Words are runs of bytes other than ``SPACES``; A-Z count as a-z.  Equal
    words have equal hashes wherever they stand.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    inside = ~SPACES[data]
    first, last = np.ones(len(data), bool), np.ones(len(data), bool)
    first[1:], last[:-1] = ~inside[:-1], ~inside[1:]
    edges = rows[(rows > 0) & (rows < len(data))]
    first[edges] = last[edges - 1] = True
    starts, ends = np.flatnonzero(inside & first), np.flatnonzero(inside & last) + 1
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + RUN, "right")))
        part = data[starts[at]:ends[to - 1]]
        up, down = _powers(max(RUN, len(part)))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * up[:len(part)], out=total[1:])
        a, b = starts[at:to] - starts[at], ends[at:to] - starts[at]
        hashes[at:to] = (total[b] - total[a]) * down[a]
        at = to
    return mix(hashes), np.searchsorted(starts, rows)
