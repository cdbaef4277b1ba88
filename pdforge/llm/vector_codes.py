"""Compressed codes of vectors: each part of a vector is replaced by its nearest codebook entry.

Components are scaled and rounded down to whole numbers, of which each dimension has few.
So the squared differences of every distinct number to all entries are tabulated once
per batch, and the distance of a part is a sum of rows looked up in these tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pdforge.llm.vector_sums import as_matrix, sum_matrices

# Larger scaled components count as this one.
LARGEST = 2.0**24
# Rows whose distances to all entries are held at once.
ROWS_AT_ONCE = 2_048


@dataclass(frozen=True)
class Codebooks:
    """``entries`` [entry, dimension] holds the codebooks of all parts side by side."""

    scale: float
    parts: int
    entries: np.ndarray

    def slices(self) -> list[np.ndarray]:
        """Dimensions of every part, in order and as equal in number as can be."""
        return np.array_split(np.arange(self.entries.shape[1]), self.parts)

    def assign(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry [row, part], the first of equals, and its squared distance."""
        codes, errors = np.zeros((2, len(values), self.parts), np.int64)
        # Half the memory to move where every distance fits into 32 bits.
        span = int(max(values.max(initial=0), self.entries.max())) - int(min(values.min(initial=0), self.entries.min()))
        dtype = np.int32 if span**2 * self.entries.shape[1] < 2**31 else np.int64
        for part, dimensions in enumerate(self.slices()):
            dictionaries = []
            for d in dimensions:
                distinct, places = np.unique(values[:, d], return_inverse=True)
                dictionaries.append((((distinct[:, None] - self.entries[:, d]) ** 2).astype(dtype), places))
            for at in range(0, len(values), ROWS_AT_ONCE):
                rows = slice(at, at + ROWS_AT_ONCE)
                distances = np.zeros((len(values[rows]), len(self.entries)), dtype)
                for table, places in dictionaries:
                    distances += table[places[rows]]
                codes[rows, part] = distances.argmin(1)
                errors[rows, part] = distances.min(1)
        return codes, errors


def _whole(vectors: np.ndarray, scale: float) -> np.ndarray:
    return np.clip(np.floor(scale * vectors), -LARGEST, LARGEST).astype(np.int64)


def fit_codebooks(
    table: DataFrame, key: str, vector: str, parts: int = 4, entries: int = 256, rounds: int = 4, scale: float = 1024.0
) -> Codebooks:
    """Codebooks of all vectors of ``table`` (see ``finite_vectors``).

    They begin with the vectors of the smallest keys.  In each round every part goes to
    its nearest entry, and entries move to the mean, rounded down, of what they got;
    entries that got nothing stay.  A table with fewer vectors has as few entries.
    """
    first = table.select(vector).orderBy(key, vector).limit(entries).toArrow()[vector].combine_chunks()
    books = Codebooks(scale, parts, _whole(as_matrix(first), scale) if len(first) else np.zeros((0, 0), np.int64))
    size, most = len(first), max((len(s) for s in books.slices()), default=0)

    def received(m: np.ndarray) -> np.ndarray:
        values = _whole(m, scale)
        codes, _ = books.assign(values)
        total = np.zeros((parts * size, 1 + most), np.int64)
        for part, dimensions in enumerate(books.slices()):
            own = total[part * size : (part + 1) * size]
            own[:, 0] = np.bincount(codes[:, part], minlength=size)
            for k, d in enumerate(dimensions):  # sums within a batch are exact in double precision
                own[:, 1 + k] = np.bincount(codes[:, part], values[:, d], size)
        return total

    for _ in range(rounds if size else 0):
        moved = books.entries.copy()
        for row, (count, *sums) in sum_matrices(table, vector, received, "long").items():
            part, entry = divmod(row, size)
            dimensions = books.slices()[part]
            moved[entry, dimensions] = np.array(sums[: len(dimensions)]) // count
        books = Codebooks(scale, parts, moved)
    return books


def encode_vectors(vector: Column, books: Codebooks) -> Column:
    """A struct per vector: ``code``, an entry number per part, and ``error``, the squared
    distance to those entries in whole-numbered components.  Vectors must be finite and
    as long as those of the codebooks."""
    fields = [pa.field("code", pa.list_(pa.int32())), pa.field("error", pa.int64())]

    def encoded(vectors: pa.Array) -> pa.Array:
        codes, errors = books.assign(_whole(as_matrix(vectors), books.scale))
        offsets = pa.array(np.arange(len(codes) + 1) * books.parts, pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(codes.ravel(), pa.int32()))
        return pa.StructArray.from_arrays([lists, pa.array(errors.sum(1))], fields=fields)

    return F.arrow_udf(encoded, "code array<int>, error long")(vector)
