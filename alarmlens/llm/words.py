"""Words and word hashes of many texts at once, on Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled in slices of bounded size, so the
work arrays stay small however many rows an Arrow batch holds; a single text
longer than a slice gets a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text whose words are found together. The work arrays take up to about
# 60 bytes for each, in every Python worker.
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """Words of the texts ``first`` to ``first + len(counts)`` of a column.

    ``start`` and ``end`` are byte positions in ``data``; ``counts`` has the
    number of words of each text and ``bounds`` its first byte, with the end
    of the last text behind.
    """

    first: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a string column, and where each begins.

    A null counts as an empty text.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(column.buffers()[2], dtype=np.uint8), offsets


def word_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of every text of a string column, slice by slice in row order."""
    data, offsets = text_buffers(column)
    row, rows = 0, len(column)
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1)
        last = min(last, rows)
        bounds = offsets[row : last + 1] - offsets[row]
        part = data[offsets[row] : offsets[last]]
        solid = ~_SPACE[part]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        # A text's first and last byte end a word even where the next text goes on.
        filled = bounds[:-1][np.diff(bounds) > 0]
        begins[filled] = solid[filled]
        filled = bounds[1:][np.diff(bounds) > 0] - 1
        ends[filled] = solid[filled]
        start = np.flatnonzero(begins)
        yield Words(row, part, start, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(start, bounds)), bounds)
        row = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class WordHasher:
    """64-bit hashes of words, equal for equal words in every process.

    Each is a polynomial over the word's bytes, taken from running sums, so a
    slice costs a few passes of array arithmetic. With ``fold_case``, A-Z
    count as a-z.
    """

    def __init__(self, fold_case: bool = True):
        codes = _FOLD if fold_case else np.arange(256)
        self._codes = mixed(codes.astype(np.uint64) + np.uint64(1))
        self._power = self._inverse = np.ones(1, dtype=np.uint64)

    def __call__(self, words: Words) -> np.ndarray:
        size = len(words.data) + 1
        if len(self._power) < size:
            size = max(size, SLICE_BYTES + 1)
            for name, factor in (("_power", _ODD), ("_inverse", _ODD_INVERSE)):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        sums = np.zeros(len(words.data) + 1, dtype=np.uint64)
        np.cumsum(self._codes[words.data] * self._power[: len(words.data)], out=sums[1:])
        return mixed((sums[words.end] - sums[words.start]) * self._inverse[words.start])


def shingle_hashes(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside one text, in text order.

    Returns the hashes and the number of each text's runs. A text with fewer
    words, but at least one, gives its whole sequence as one run.
    """
    runs = np.maximum(counts - size + 1, (counts > 0).astype(counts.dtype))
    first = np.cumsum(counts) - counts
    starts = np.repeat(first - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    length = np.repeat(np.minimum(counts, size), runs)
    total = length.astype(np.uint64)
    for k in range(size):
        inside = length > k
        word = hashes[np.minimum(starts + k, max(len(hashes) - 1, 0))] if len(hashes) else hashes
        total = np.where(inside, mixed(total * _ODD + word), total)
    return total, runs
