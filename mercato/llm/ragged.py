"""Arrays of words over Arrow text columns.

A text column is one byte buffer plus row offsets.  The helpers here find the
words of every row in that buffer and hash them with whole-array operations,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time; a single longer text is handled whole.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words as byte spans: ``first[i]:first[i + 1]`` are the words of row ``i``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batch: pa.RecordBatch, text: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``max_bytes`` of the column ``text``."""
    sizes = pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = np.flatnonzero(np.diff(group)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(sizes)]):
        if high > low:
            yield batch.slice(low, high - low)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the row offsets; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_set(*spans: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in the given inclusive spans."""
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low : high + 1] = True
    return table


def find_words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> Words:
    """Maximal runs of bytes in the table ``member``; no word crosses a row."""
    inside = member[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[heads] = inside[heads]
    closes[tails] = inside[tails]
    start = np.flatnonzero(opens)
    return Words(start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
FOLD_CASE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@lru_cache(maxsize=4)
def _power_table(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    return _power_table(base, max(SLICE_BYTES, count))[:count]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes wherever they stand.

    Spans must be in order and not overlap.  With ``fold_case`` the letters
    A-Z count as a-z.
    """
    out = np.empty(len(start), np.uint64)
    letters = _LETTERS[FOLD_CASE] if fold_case else _LETTERS
    low = 0
    while low < len(start):
        at = int(start[low])
        high = max(low + 1, int(np.searchsorted(end, at + SLICE_BYTES, "right")))
        part = letters[data[at : int(end[high - 1])]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _powers(_BASE, len(part)), out=sums[1:])
        s, e = start[low:high] - at, end[low:high] - at
        out[low:high] = (sums[e] - sums[s]) * _powers(_BASE_INVERSE, len(part))[s] + (e - s).astype(np.uint64)
        low = high
    return mix(out)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive words within a row.

    Returns the index of each window's first word and the window's hash.
    """
    if len(hashes) < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    count = len(hashes) - size + 1
    code = np.zeros(count, np.uint64)
    for k in range(size):
        code = code * np.uint64(_BASE) + hashes[k : k + count]
    last = np.repeat(first[1:], np.diff(first))[:count]
    at = np.flatnonzero(np.arange(count) + size <= last)
    return at, mix(code[at])


def code_points(data: np.ndarray) -> np.ndarray:
    """Running count of code points: ``counts[j] - counts[i]`` is the length of ``data[i:j]``."""
    counts = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=counts[1:])
    return counts


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` per row, where ``first`` holds the row offsets."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
