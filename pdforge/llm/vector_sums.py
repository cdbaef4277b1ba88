"""Vector columns as matrices, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector without null, infinite or NaN components; null or false otherwise."""
    return F.forall(vector, lambda x: F.abs(x) < float("inf"))


def finite_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Rows of ``table`` whose vector is finite and has the most frequent length (of
    several such lengths the smallest)."""
    kept = table.where(is_finite(F.col(vector)) & (F.size(vector) > 0))
    lengths = kept.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return kept.where(F.size(vector) == (lengths["length"] if lengths else 0))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """[row, dimension] in double precision; the vectors have equal lengths."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def sum_matrices(table: DataFrame, vector: str, of_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """The matrices that ``of_batch`` makes of the vectors, added up, as row number -> row.

    ``kind`` is ``long`` or ``double``.  Each task adds up its own part and passes on
    the rows that aren't zero; each row is then added up in a group of its own, batch by
    batch.  The shape of the matrix must not depend on the table, so what the driver
    receives doesn't grow.
    """
    dtype = pa.int64() if kind == "long" else pa.float64()
    schema = pa.schema({"row": pa.int32(), "total": pa.list_(dtype)})

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = of_batch(as_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            rows = np.flatnonzero(total.any(1))
            yield pa.record_batch([pa.array(rows, pa.int32()), pa.array(list(total[rows]), pa.list_(dtype))], schema=schema)

    def of_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, total = None, 0
        for batch in batches:
            row = batch.column(0)[:1]
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            total = total + flat.reshape(len(batch), -1).sum(0)
        yield pa.record_batch([row, pa.array([total], pa.list_(dtype))], schema=schema)

    ddl = f"row int, total array<{kind}>"
    added = table.select(vector).mapInArrow(of_task, ddl).groupBy("row").applyInArrow(of_row, ddl)
    return {r["row"]: np.array(r["total"]) for r in added.collect()}
