"""Vectorised word splitting and hashing over whole Arrow text columns.

An Arrow string column is one byte buffer with row offsets.  The functions here find every word of every row with
a few numpy passes over that buffer and hash words, lines and word windows without creating a Python string each.
Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
CONTINUATION, LEAD_MASK = 0x80, 0xC0

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
FOLDED_BYTE_VALUES = BYTE_VALUES.copy()
FOLDED_BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base (``up``) or of its inverse (``down``), kept for later calls."""
    if len(_powers[kind]) < n:
        size = max(n, SLICE_BYTES + 1)
        table = np.full(size, _BASE if kind == "up" else _BASE_INVERSE, dtype=np.uint64)
        table[0] = 1
        _powers[kind] = np.multiply.accumulate(table)
    return _powers[kind][:n]


@dataclass
class TextSlice:
    """Some consecutive rows of a text column: their joined bytes and each row's bounds."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of whole rows of about ``max_bytes``; null rows are empty.

    A row longer than ``max_bytes`` gets a slice of its own, so texts are never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        end = min(max(end, at + 1), n)
        yield TextSlice(at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true bytes; runs end at row bounds."""
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hasher(data: np.ndarray, values: np.ndarray = BYTE_VALUES):
    """A function that hashes any byte spans of ``data`` from one running sum."""
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power_table("up", len(data)), out=running[1:])
    down = _power_table("down", len(data) + 1)

    def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((running[ends] - running[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    return hashes


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes, by the run's first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, length, np.uint64)
    for k in range(length):
        total = total * _BASE + words[k:k + n]
    return mixed(total)


def shingle_sets(piece: TextSlice, length: int) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its ``length``-word shingles, A-Z folded to lower case.

    A row of fewer words gives its whole word sequence as one shingle, a row without words an empty set.
    """
    starts, ends = spans(~IS_SPACE[piece.data], piece.bounds)
    words = span_hasher(piece.data, FOLDED_BYTE_VALUES)(starts, ends)
    windows = window_hashes(words, length)
    at = np.searchsorted(starts, piece.bounds)
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - begin >= length:
            own = np.sort(windows[begin:end - length + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif end > begin:
            yield window_hashes(words[begin:end], end - begin)
        else:
            yield np.empty(0, np.uint64)
