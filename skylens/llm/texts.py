"""Words of whole Arrow text columns as numpy arrays, without a Python loop over words.

Every function works on a slice of documents whose bytes lie in a row. Memory is
about 40 bytes for each byte of the slice, so a slice ends after ``SLICE_BYTES``
or after one longer document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: The bytes between words: space and tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


class Slice(NamedTuple):
    """Some documents: ``data`` holds their bytes, ``bounds`` where each begins and the last ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


class Words(NamedTuple):
    """Every word's first byte, the byte after it, its document and its 64-bit hash; ``bounds``: each document's first word."""

    start: np.ndarray
    end: np.ndarray
    document: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[Slice]:
    """The column's texts slice by slice; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1)
        yield Slice(low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _letters(fold: bool) -> np.ndarray:
    """A random number for each byte; ``fold`` gives A-Z those of a-z."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if fold:
        table[65:91] = table[97:123]
    return table


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(step: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """step**i and its inverse modulo 2**64 for i below n at least; the last table is kept."""
    if int(step) not in _POWERS or len(_POWERS[int(step)][0]) < n:
        n = max(n, SLICE_BYTES + 1)
        one = np.ones(n, np.uint64)
        up, down = one.copy(), one
        up[1:], down[1:] = step, np.uint64(pow(int(step), -1, 1 << 64))
        _POWERS[int(step)] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _POWERS[int(step)]


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, step: np.uint64 = _WORD_STEP) -> np.ndarray:
    """A hash of each run ``values[start:end]`` that doesn't depend on where the run lies."""
    up, down = _powers(step, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def words(part: Slice, fold: bool = False, between: np.ndarray = SPACE) -> Words:
    """The words (runs without bytes of ``between``) of all documents of a slice; ``fold`` hashes A-Z like a-z."""
    solid = ~between[part.data]
    edge = np.zeros(len(part.data) + 1, bool)
    edge[part.bounds] = True
    before, after = np.empty_like(solid), np.empty_like(solid)
    before[:1], after[-1:] = False, False
    before[1:], after[:-1] = solid[:-1], solid[1:]
    start = np.flatnonzero(solid & (~before | edge[:-1]))
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    document = np.searchsorted(part.bounds, start, "right") - 1
    hashes = run_hashes(_letters(fold)[part.data], start, end, _STEP)
    return Words(start, end, document, hashes, np.searchsorted(start, part.bounds))
