"""Variance inflation factors from one distributed Gram pass.

G = X'X (uncentred, no intercept) is summed on the executors; the p x p
algebra happens on the driver.  VIF_i = G_ii / (G_ii - G_io pinv(G_oo) G_oi),
which equals G_ii * inv(G)_ii when G is regular and is +inf for every column
that is a linear combination of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdforge.operators.logit import total_over_tasks

VIF_LIMIT = 10.0


def gram(df: DataFrame, columns: list[str]) -> np.ndarray:
    """X'X of the columns; every task multiplies its rows as a matrix.  Nulls add nothing."""
    k = len(columns)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            x = np.column_stack([c.fill_null(0.0).to_numpy() for c in batch.columns])
            total += x.T @ x
        yield pa.record_batch([pa.array(np.arange(k * k)), pa.array(total.ravel())], ["cell", "value"])

    return total_over_tasks(df.select(*(F.col(c).cast("double") for c in columns)), summed, k * k).reshape(k, k) if k else np.zeros((0, 0))


def vif_from_gram(g: np.ndarray, tol: float = 1e-10) -> np.ndarray:
    k = g.shape[0]
    out = np.empty(k)
    for i in range(k):
        gii = g[i, i]
        if k == 1:
            out[i] = 1.0
            continue
        others = [j for j in range(k) if j != i]
        goo = g[np.ix_(others, others)]
        goi = g[others, i]
        explained = goi @ np.linalg.pinv(goo, rcond=1e-12, hermitian=True) @ goi
        resid = gii - explained
        out[i] = np.inf if gii <= 0 or resid <= tol * gii else gii / resid
    return out


def eliminate(g: np.ndarray, names: list[str], limit: float = VIF_LIMIT):
    """Drop the worst column (ties: earliest) until every VIF <= limit.

    Returns rows (variable, dropped_round, vif_at_drop, final_vif)."""
    alive = list(range(len(names)))
    dropped: dict[int, tuple[int, float]] = {}
    final: dict[int, float] = {}
    rnd = 0
    while alive:
        rnd += 1
        v = vif_from_gram(g[np.ix_(alive, alive)])
        worst = max(range(len(alive)), key=lambda a: (v[a], -a))
        if v[worst] > limit and len(alive) > 1:
            dropped[alive[worst]] = (rnd, float(v[worst]))
            alive.pop(worst)
            continue
        final = {alive[a]: float(v[a]) for a in range(len(alive))}
        break
    return [
        (names[i], dropped[i][0] if i in dropped else None, dropped[i][1] if i in dropped else None, final.get(i))
        for i in range(len(names))
    ]
