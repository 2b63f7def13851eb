"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with NumPy.

A word is a longest run of bytes other than space and ``\\t`` to ``\\r``; A-Z
count as a-z.  Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A text column is taken in slices of about so many bytes; one longer text is a slice of its own.
SLICE_BYTES = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (one-to-one)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


def _powers(step: int, n: int) -> np.ndarray:
    out = np.full(n, step, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_VALUES = _byte_values()
_INVERSE = pow(int(_STEP), -1, 1 << 64)
_UP, _DOWN = _powers(int(_STEP), SLICE_BYTES), _powers(_INVERSE, SLICE_BYTES)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``(first row, rows)`` of consecutive slices of about ``limit`` bytes."""
    texts = texts.fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield row, texts.slice(row, stop - row)
        row = stop


class Words(NamedTuple):
    """All words of some texts in order."""

    hashes: np.ndarray
    bounds: np.ndarray  # the words of text i are bounds[i]:bounds[i + 1]
    starts: np.ndarray  # first byte of each word in data
    data: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.add.reduceat((_VALUES[self.data] != 0).astype(np.int64), self.starts) if len(self.starts) else self.starts


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``hashes`` and ``bounds`` of the words of ``texts``."""
    return words_of(texts)[:2]


def words_of(texts: pa.Array) -> Words:
    """The words of ``texts``, which holds no nulls."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64), none, none.astype(np.uint8))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets.astype(np.int64) - offsets[0]
    values = _VALUES[data]
    solid = values != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = solid[firsts]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), bounds, starts, data)
    fits = len(data) <= SLICE_BYTES
    up = _UP[:len(data)] if fits else _powers(int(_STEP), len(data))
    down = _DOWN if fits else _powers(_INVERSE, len(data))
    # Each byte counts by its place in the slice; the second factor turns that into the place in its word.
    return Words(mix(np.add.reduceat(values * up, starts) * down[starts]), bounds, starts, data)


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; empty with fewer words."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    out = words[:len(words) - n + 1].copy()
    for k in range(1, n):
        out *= _STEP
        out += words[k:len(words) - n + 1 + k]
    return mix(out)


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z, all other characters as they are."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))
