"""Vectorised views of text columns: raw UTF-8 bytes, words and rolling hashes.

Spark hands each task its rows as Arrow batches. The helpers here look at a
batch's text column as one byte array with document offsets, so hashing and
word splitting run as a few numpy passes instead of a Python loop over rows.
Batches are worked on in slices of a few megabytes, which bounds a task's
memory however many rows or bytes a batch holds; a longer document forms a
slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1_000_000

# White space as in the word pattern [^\x20\x09-\x0D]+.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


@dataclass
class TextSlice:
    """Rows ``first`` to ``last`` (exclusive) of a batch, their texts end to end in ``data``.

    Document i of the slice is ``data[bounds[i]:bounds[i + 1]]``; NULL texts are empty.
    """

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The batch's texts in slices of about ``limit`` bytes, at least one document each."""
    texts = batch.column(batch.schema.get_field_index(column)).fill_null("").cast(pa.large_binary())
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextSlice(first, last, whole[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def schema_with(rows: DataFrame, new: str) -> StructType:
    """The schema of ``rows`` followed by the columns that ``new`` declares."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(new).fields])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased; other characters stay."""
    return _LOWER[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHashes:
    """64-bit hashes of any byte spans of one array, each from two prefix sums.

    Equal spans have equal hashes wherever they lie, in this array or another.
    """

    def __init__(self, data: np.ndarray):
        global _powers, _inverse_powers
        if len(_powers) <= len(data):
            steps = np.full(2 * len(data) + 1, _BASE, dtype=np.uint64)
            steps[0] = 1
            _powers = np.multiply.accumulate(steps)
            steps[1:] = _BASE_INVERSE
            _inverse_powers = np.multiply.accumulate(steps)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers[: len(data)], out=self._sums[1:])

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[begins]) * _inverse_powers[begins])


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and for each document the index of its first word.

    Words are maximal runs of characters other than space, tab, line feed,
    vertical tab, form feed and carriage return, and never cross documents.
    The third array has one more entry than there are documents.
    """
    solid = ~_SPACE[data]
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    begins[starts] = solid[starts]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    stops = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    ends[stops] = solid[stops]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return begins, ends, np.searchsorted(begins, bounds)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive word hashes, across the whole array."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    total = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        total = total * np.uint64(_BASE) + words[k : len(words) - size + 1 + k]
    return mix(total)
