"""Words of whole Arrow text columns as NumPy arrays, without a Python step per row.

A word is a run of bytes other than space and 0x09-0x0D; in UTF-8 these bytes never occur
inside a longer character.  Words are named by a 64-bit polynomial hash with A-Z
lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is worked through in runs of rows of about this many bytes, to bound memory.
RUN_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2^64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values; another seed gives an independent order."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of a run of texts: ``hashes[firsts[d]:firsts[d + 1]]`` are those of text d."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @property
    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def prefix_hashes(self, n: int) -> np.ndarray:
        """Hashes of the first n bytes of each word; 0 for shorter words."""
        ends = np.minimum(self.starts + n, self.ends)
        found = _span_hashes(self.sums, self.inverse, self.starts, ends)
        found[self.ends - self.starts < n] = 0
        return found


def _span_hashes(sums: np.ndarray, inverse: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * inverse[starts], 1)


def text_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows; null texts count as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of texts that lie one after another in ``data``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[inside[borders] & inside[borders + 1]]  # a text that ends in a word before one that starts with a word
    opens[borders] = closes[borders] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power(_BASE, len(data)), out=sums[1:])
    inverse = _power(_INVERSE, len(data))
    hashes = _span_hashes(sums, inverse, starts, ends)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes, sums, inverse)
