"""Words, shingles and their 64-bit hashes for whole Arrow batches of text at once.

Words are runs of bytes other than the six ASCII white-space bytes, with A-Z lower-cased. All of it
is done on the UTF-8 bytes of a batch with array operations, so the cost is a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {_BASE: np.ones(1, _U), _INVERSE: np.ones(1, _U)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = np.asarray(x, _U)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_VALUE = mix(_LOWER.astype(_U) + _U(1))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, _U)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


@dataclass
class Words:
    """The words of a run of texts. ``text`` numbers the texts from 0; ``bounds`` has, for each text,
    the number of words before it, and one last entry with the number of all words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words within a text, with the text and the first word of each.

        A text with fewer words gives one shingle of all of them; one without words gives none.
        """
        n = len(self.hash)
        counts = np.diff(self.bounds)
        full = np.arange(n) + width <= self.bounds[1:][self.text] if n else np.zeros(0, bool)
        first = np.flatnonzero(full | ((counts[self.text] < width) & (np.arange(n) == self.bounds[self.text])))
        last = self.bounds[1:][self.text[first]]
        total = np.zeros(len(first), _U)
        for k in range(width):
            at = first + k
            there = at < last
            total = np.where(there, mix(total + self.hash[np.minimum(at, n - 1)] + _U(k)), total) if n else total
        return total, self.text[first], first


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, kind)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets.astype(np.int64)


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a longer text has a range of its own."""
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, to
        at = to


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the texts that ``offsets`` marks off in ``data``."""
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    n = len(data)
    inside = ~_SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    total = np.zeros(n + 1, _U)
    np.cumsum(_VALUE[data] * _power(_BASE, n), out=total[1:])
    hashed = mix((total[end] - total[start]) * _power(_INVERSE, n + 1)[start] + (end - start).astype(_U))
    bounds = np.searchsorted(start, offsets)
    return Words(data, start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(bounds)), hashed, bounds)


def word_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """The words of a column, a range of rows at a time: first row, row after the last, words."""
    data, offsets = texts(column)
    for at, to in slices(offsets, size):
        yield at, to, words(data, offsets[at : to + 1])
