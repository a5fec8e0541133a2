"""Whole texts as numpy arrays inside Spark tasks.

Arrow hands a task its texts as one byte buffer with offsets. The functions here cut
that buffer into blocks of a bounded size and find words, hashes and n-grams with array
operations, so no Python code runs for single words. A text is never split: one that is
longer than a block forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

#: Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and return.
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: A random 64-bit value for each byte; the second table reads A-Z as a-z.
BYTE_CODES = np.random.default_rng(20250301).integers(1, 2**64, 256, np.uint64, endpoint=False)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each row's offsets in them; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield ``(rows, bytes, offsets)`` for runs of whole rows of about ``block_bytes``."""
    for batch in batches:
        data, at = column_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(at, at[row] + block_bytes, "right")) - 1)
            yield batch.slice(row, stop - row), data[at[row]:at[stop]], at[row:stop + 1] - at[row]
            row = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=3)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Rolling:
    """Hashes of any ranges of a sequence of 64-bit symbols, equal for equal content."""

    def __init__(self, symbols: np.ndarray):
        size = 1 << max(21, int(len(symbols)).bit_length())
        up, self.down = _powers(size)
        self.prefix = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[:len(symbols)], out=self.prefix[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.prefix[end] - self.prefix[start]) * self.down[start])

    def grams(self, size: int) -> np.ndarray:
        """The hash of ``size`` symbols from each position at which so many are left."""
        n = max(0, len(self.prefix) - size)
        return mix((self.prefix[size:size + n] - self.prefix[:n]) * self.down[:n])


def word_spans(data: np.ndarray, offsets: np.ndarray,
               word_bytes: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and each row's first word (with the total at the end)."""
    inside = word_bytes[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """One 64-bit hash per word; ``fold`` reads A-Z as a-z."""
    return Rolling((FOLDED_CODES if fold else BYTE_CODES)[data]).ranges(starts, ends)


def gram_rows(first: np.ndarray, size: int) -> np.ndarray:
    """The row of each run of ``size`` symbols that lies in one row, and -1 at other positions."""
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(row))
    return np.where(left >= size, row, -1)


def per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between each row's offsets, zero for rows without values."""
    total = np.zeros(len(values) + 1, values.dtype if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
