"""Whitening of embeddings: rotated to their principal components, each with variance one.

Entries are scaled and rounded down to whole numbers, so that sums over any number of
vectors are exact and a result never depends on how the table is split.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pdforge.llm.contour_eigen import leading_eigenpairs
from pdforge.llm.vector_sums import as_matrix, sum_matrices

# Larger scaled entries count as this one.
LARGEST = 2.0**36


@dataclass(frozen=True)
class Whitening:
    """``sums`` are those of the whole-numbered entries of all ``rows`` vectors;
    ``components`` are unit vectors, in columns, by falling variance."""

    scale: float
    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``rows`` times the distance of every entry from its mean, in whole numbers."""
        return self.rows * _whole(vectors, self.scale) - self.sums

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) / self.rows @ (self.components / np.sqrt(self.variances))


def _whole(vectors: np.ndarray, scale: float) -> np.ndarray:
    return np.clip(np.floor(scale * vectors), -LARGEST, LARGEST).astype(np.int64)


def fit_whitening(table: DataFrame, vector: str, components: int, scale: float = 64.0) -> Whitening:
    """Means and principal components of all vectors of ``table`` (see ``finite_vectors``).

    Only components with any variance are found, so there can be fewer than asked for:
    none for an empty table, a single vector, or equal ones.  The covariance has the
    number of vectors as divisor.
    """
    def count_and_sums(m: np.ndarray) -> np.ndarray:
        return np.array([[len(m), *_whole(m, scale).sum(0)]])

    rows, *sums = sum_matrices(table, vector, count_and_sums, "long").get(0, np.zeros(1, np.int64)).tolist()
    size = len(sums)
    # Entries are centred to the nearest whole number, which keeps their products exact,
    # and what is left of the mean is taken off in whole numbers too.
    centre = np.array([round(s / rows) for s in sums], np.int64)
    left = [s - rows * c for s, c in zip(sums, centre.tolist())]

    def products(m: np.ndarray) -> np.ndarray:
        near = (_whole(m, scale) - centre).astype(np.float64)
        return near.T @ near

    found = sum_matrices(table, vector, products, "double") if rows else {}
    covariance = np.zeros((size, size))
    for i, row in found.items():
        covariance[i] = [(rows * int(p) - left[i] * b) / rows**2 for p, b in zip(row, left)]
    variances, vectors = leading_eigenpairs(covariance, components) if size else (np.zeros(0), np.zeros((0, 0)))
    return Whitening(scale, rows, np.array(sums, np.int64), vectors, variances, float(np.trace(covariance)))


def whiten(vector: Column, fitted: Whitening) -> Column:
    """A struct per vector: ``whitened``, its coordinates on the components, each with
    mean zero and variance one over the fitted table; and ``deviation``, the exact sum
    of squares of ``fitted.centred``, null beyond 64 bits.  Vectors must be finite and
    as long as the fitted ones."""
    kind = pa.struct({"deviation": pa.int64(), "whitened": pa.list_(pa.float64())})

    def applied(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors)
        centred, whitened = fitted.centred(matrix), fitted.whitened(matrix)
        # Whole-number overflow wraps around, so a sum that fits is exact.
        deviation, size = (centred**2).sum(1), (centred.astype(np.float64) ** 2).sum(1)
        offsets = pa.array(np.arange(len(matrix) + 1) * whitened.shape[1], pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel()))
        return pa.StructArray.from_arrays([pa.array(deviation, mask=size > 9.2e18), lists], fields=list(kind))

    return F.arrow_udf(applied, "deviation long, whitened array<double>")(vector)


def identity_error(table: DataFrame, vector: str, fitted: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors of ``table``
    and the identity matrix, measured over all of them."""
    count = len(fitted.variances)

    def products(m: np.ndarray) -> np.ndarray:
        whitened = fitted.whitened(m)
        return np.vstack([whitened.T @ whitened, whitened.sum(0)])

    found = sum_matrices(table, vector, products, "double") if count else {}
    total = np.array([found.get(k, np.zeros(count)) for k in range(count + 1)]).reshape(count + 1, count) / max(fitted.rows, 1)
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(count)).max(initial=0))
