"""Histograms of many columns at once: of every pair of columns, and of two samples on
shared edges.

Each task fills all histograms from its rows and passes on their non-empty cells, so a
job takes one pass per step however many columns there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pdforge.operators.order_stats import column_quantiles

PERIOD_SCHEMA = (
    "column_name string, bin int, bin_left double, bin_right double, bin_label string, n_expected bigint, n_actual bigint, "
    "e_density double, a_density double"
)


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]


def _cell_counts(rows: DataFrame, cells_of: Callable[[list[np.ndarray]], Iterator[np.ndarray]], size: int) -> DataFrame:
    """(cell, n) summed over all rows.  For each batch ``cells_of`` yields arrays of cell
    numbers below ``size``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for cells in cells_of(_columns(batch)):
                np.add.at(total, *np.unique(cells, return_counts=True))
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["cell", "n"])

    return rows.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))


def _bin_starts(low: float, high: float, bins: int) -> np.ndarray:
    if low == high:
        low, high = low - 0.5, high + 0.5
    return low + np.arange(bins) * ((high - low) / bins)


def pair_densities(df: DataFrame, columns: list[str], bins: int = 50) -> DataFrame:
    """Counts on a grid of equal-width bins for every pair of columns, and for every
    column with itself: one row per non-empty cell.

    A pair uses the rows in which both values are finite, and its axes run from the
    smallest to the greatest of them.  A pair without such rows has no cells.
    """
    rows = df.select(*(F.col(c).cast("double").alias(f"c{k}") for k, c in enumerate(columns)))
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full((len(pairs), 2), np.inf), np.full((len(pairs), 2), -np.inf)
        for batch in batches:
            values = _columns(batch)
            finite = [np.isfinite(v) for v in values]
            for p, (i, j) in enumerate(pairs):
                both = finite[i] & finite[j]
                for axis, k in enumerate((i, j)):
                    low[p, axis] = min(low[p, axis], values[k].min(where=both, initial=np.inf))
                    high[p, axis] = max(high[p, axis], values[k].max(where=both, initial=-np.inf))
        yield pa.record_batch([pa.array(np.arange(low.size)), pa.array(low.ravel()), pa.array(high.ravel())], ["axis", "low", "high"])

    found = rows.mapInArrow(ranges, "axis long, low double, high double").groupBy("axis").agg(F.min("low"), F.max("high")).collect()
    limits = {divmod(axis, 2): (low, high) for axis, low, high in found if low <= high}
    starts = {key: _bin_starts(low, high, bins) for key, (low, high) in limits.items()}

    def cells_of(values: list[np.ndarray]) -> Iterator[np.ndarray]:
        finite, placed = [np.isfinite(v) for v in values], {}
        for p, pair in enumerate(pairs):
            if (p, 0) not in starts:
                continue
            both, places = finite[pair[0]] & finite[pair[1]], []
            for axis, k in enumerate(pair):
                key = (k, *limits[p, axis])  # most pairs share the range of a column
                if key not in placed:
                    placed[key] = np.clip(np.searchsorted(starts[p, axis], values[k], "right") - 1, 0, bins - 1)
                places.append(placed[key][both])
            yield (p * bins + places[0]) * bins + places[1]

    counts = _cell_counts(rows, cells_of, len(pairs) * bins * bins)
    edges = [
        (p, columns[i], columns[j], starts[p, 0].tolist(), starts[p, 1].tolist()) for p, (i, j) in enumerate(pairs) if (p, 0) in starts
    ]
    named = df.sparkSession.createDataFrame(edges, "pair int, x string, y string, x_starts array<double>, y_starts array<double>")
    grid = F.lit(bins * bins)
    x, y = (F.col("cell") % grid / bins).cast("int"), (F.col("cell") % bins).cast("int")
    return counts.withColumn("pair", (F.col("cell") / grid).cast("int")).join(F.broadcast(named), "pair").select(
        "x", "y", (x + 1).alias("x_bin"), (y + 1).alias("y_bin"),
        F.get("x_starts", x).alias("x_left"), F.get("y_starts", y).alias("y_left"), "n",
    )


def density_histograms(expected: DataFrame, actual: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """Density of two samples on shared edges, the quantiles of the expected values.

    Nulls, NaN and infinite values are left out.  Equal edges count once, and a column
    with fewer than two has no rows.  Bins are [left, right), the last one closed; values
    outside them are dropped.  A density is a bin's share of the sample's values in all
    bins, by unit of width; null for a sample without any.
    """

    def finite(c: str) -> Column:
        return F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double"))

    quantiles = column_quantiles(expected, {c: finite(c) for c in columns}, [k / bins for k in range(bins + 1)]).collect()
    edges = {c: np.unique([q.value for q in quantiles if q.column_name == c]) for c in columns}
    first = np.cumsum([0, *(max(len(e) - 1, 0) for e in edges.values())])
    samples = expected.select(F.lit(0.0).alias("s"), *(finite(c).alias(f"c{k}") for k, c in enumerate(columns))).unionAll(
        actual.select(F.lit(1.0).alias("s"), *(finite(c).alias(f"c{k}") for k, c in enumerate(columns)))
    )

    def cells_of(values: list[np.ndarray]) -> Iterator[np.ndarray]:
        sample = values[0].astype(int)
        for e, start, v in zip(edges.values(), first, values[1:]):
            if len(e) > 1:
                inside = (v >= e[0]) & (v <= e[-1])
                place = np.minimum(np.searchsorted(e, v[inside], "right") - 1, len(e) - 2)
                yield 2 * (start + place) + sample[inside]

    counts = np.zeros((int(first[-1]), 2), np.int64)
    for cell, n in _cell_counts(samples, cells_of, counts.size).collect() if counts.size else []:
        counts[divmod(cell, 2)] = n
    out = []
    for (c, e), start in zip(edges.items(), first):
        own = counts[start : start + max(len(e) - 1, 0)]
        for k, n in enumerate(own):
            left, right = float(e[k]), float(e[k + 1])
            density = [float(n[s] / (t * (right - left))) if (t := own[:, s].sum()) else None for s in (0, 1)]
            out.append((c, k + 1, left, right, f"{left:.1f}–{right:.1f}", *map(int, n), *density))
    return expected.sparkSession.createDataFrame(out, PERIOD_SCHEMA)
