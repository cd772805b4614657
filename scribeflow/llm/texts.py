"""Text columns as numpy arrays: the common ground of the corpus operators.

``annotate`` sends a text column through Arrow in slices of bounded size and
appends what a function computes from each slice. ``Words`` finds the words of
a slice and fingerprints them with a handful of array operations instead of a
Python loop per word. Fingerprints are 64-bit: two different words (or word
sequences) agree with a chance of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 19
_TEXT = "__text"

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_PRIME_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask of the given inclusive byte ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes of words that end at ASCII white space, and of alphanumeric words
#: (digits, lower-case letters and everything beyond ASCII).
NOT_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit fingerprints evenly."""
    h = h ^ (h >> np.uint64(32))
    h *= _STEP
    h ^= h >> np.uint64(29)
    h *= _PRIME
    h ^= h >> np.uint64(32)
    return h


class _Powers:
    """Powers of the hash multiplier and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, factor in (("up", _PRIME), ("down", _PRIME_INVERSE)):
                steps = np.full(n, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column without nulls, and where each row starts (one more at the end)."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Numbering:
    """Numbers distinct 64-bit keys in the order they come: an open-addressing table searched for many keys at once."""

    def __init__(self, bits: int = 18):
        self.bits, self.count = bits, 0
        self.keys = np.zeros(1 << bits, np.uint64)
        self.numbers = np.full(1 << bits, -1, np.int32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _PRIME) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        at = self._slot(keys)
        wrong = np.flatnonzero(self.keys[at] != keys)
        while len(wrong):
            wrong = wrong[self.numbers[at[wrong]] >= 0]
            at[wrong] = (at[wrong] + 1) & ((1 << self.bits) - 1)
            wrong = wrong[self.keys[at[wrong]] != keys[wrong]]
        return self.numbers[at]

    def add(self, keys: np.ndarray) -> None:
        """Numbers keys that are new and distinct."""
        while (self.count + len(keys)) * 3 > 1 << self.bits:
            old = Numbering(self.bits + 1)
            held = np.flatnonzero(self.numbers >= 0)
            old._place(self.keys[held], self.numbers[held])
            self.bits, self.keys, self.numbers = old.bits, old.keys, old.numbers
        self._place(keys, np.arange(self.count, self.count + len(keys), dtype=np.int32))
        self.count += len(keys)

    def _place(self, keys: np.ndarray, numbers: np.ndarray) -> None:
        at = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.numbers[at] < 0)
            slots, first = np.unique(at[free], return_index=True)
            placed = free[first]
            self.keys[slots], self.numbers[slots] = keys[placed], numbers[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, numbers, at = keys[left], numbers[left], at[left]
            at = np.where(self.numbers[at] >= 0, (at + 1) & ((1 << self.bits) - 1), at)


class Words:
    """The words of a slice of texts: ``start`` and ``end`` byte positions and ``first`` word of each row."""

    def __init__(self, column: pa.Array, inside: np.ndarray = NOT_SPACE, lower: bool = False):
        self.data, self.rows = column_bytes(column)
        if lower:
            self.data = _LOWER[self.data]
        n = len(self.data)
        edge = np.zeros(n + 1, bool)
        edge[self.rows] = True
        within = inside[self.data]
        before = np.zeros(n, bool)
        before[1:] = within[:-1]
        after = np.zeros(n, bool)
        after[:-1] = within[1:]
        self.start = np.flatnonzero(within & (~before | edge[:-1]))
        self.end = np.flatnonzero(within & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, self.rows)
        self.per_row = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.per_row)), self.per_row)

    @property
    def hash(self) -> np.ndarray:
        if not hasattr(self, "_hash"):
            self._hash = spans_hash(self.data, self.start, self.end)
        return self._hash

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and fingerprints of all runs of ``size`` words within a row."""
        last = np.repeat(self.first[1:], self.per_row)
        at = np.flatnonzero(np.arange(len(self)) + size <= last)
        total = np.zeros(len(at), np.uint64)
        for k in range(size):
            total = total * _STEP + self.hash[at + k]
        return at, mix(total)

    def text(self, first: int, size: int) -> bytes:
        """The words from ``first`` on, joined by one blank."""
        return b" ".join(self.data[self.start[k] : self.end[k]].tobytes() for k in range(first, first + size))


def spans_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of byte spans; equal bytes give equal fingerprints wherever they stand."""
    n = len(data)
    up, down = _Powers.get(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:n], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring positions in ``first``."""
    sums = np.zeros(len(values) + 1, values.dtype if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that the column's bytes stay near ``most``; a longer text stands alone."""
    _, offsets = column_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def annotate(
    docs: DataFrame,
    keep: Sequence[str],
    fields: Sequence[T.StructField],
    start: Callable[[], Callable[[pa.Array], Sequence]],
    text: str | Column = "text",
) -> DataFrame:
    """The ``keep`` columns of ``docs`` and, for each row, ``fields`` computed from its text.

    ``start`` runs once in each task and returns a function from a string array
    (null texts are empty) to one array per field. Other columns of ``docs``
    are not read, so their names cannot clash with those of the results.
    """
    value = F.col(text) if isinstance(text, str) else text
    source = docs.select(*keep, F.coalesce(value.cast("string"), F.lit("")).alias(_TEXT))
    schema = T.StructType([*(source.schema[c] for c in keep), *fields])
    kinds = [T.StructType([f]) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = [to_arrow_schema(k).field(0).type for k in kinds]
        compute = None
        for batch in batches:
            for part in slices(batch, _TEXT):
                compute = compute or start()
                found = compute(part.column(_TEXT))
                arrays = [part.column(c) for c in keep]
                arrays += [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(found, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *(f.name for f in fields)])

    return source.mapInArrow(run, schema)


def whole_rows(docs: DataFrame, name: str = "row") -> DataFrame:
    """``docs`` with all its columns packed in one struct ``name`` beside its text, to carry them through ``annotate``."""
    return docs.select(F.struct("*").alias(name), F.col("text"))
