"""Group k-fold assignment balanced by row count.

The rule: take groups (loans) by descending row count, ties by ascending id,
and put each into the fold with the fewest rows so far (ties: lowest fold).

Run literally that is a sequential loop over every loan.  It has a closed
form: all loans of one size s arrive together, and while they are placed the
k folds' loads are L_f + j s, so the sequence of chosen folds is the merge of
the arithmetic sequences (L_f + j s, f).  Below the largest load the merge is
an irregular prefix (at most about k * max_size / s long, since greedy loads
never differ by more than the largest group); above it every band of width s
holds exactly one entry per fold in a fixed order, so the sequence cycles.

Spark supplies the two data-sized parts: the number of loans per size (a
small aggregate) and every loan's rank among the loans of its size (exact
prefix sums, no single-task window).  The driver only works on the per-size
table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdforge.operators.order_stats import broadcast_if_small, prefix_sums


def _class_schedule(loads: list[int], size: int, count: int):
    """Fold sequence for ``count`` groups of ``size`` given current loads:
    (prefix list, cycle list, new loads)."""
    k = len(loads)
    top = max(loads)
    steps = [max(0, math.ceil((top - loads[f]) / size)) for f in range(k)]
    prefix_pairs = sorted((loads[f] + j * size, f) for f in range(k) for j in range(steps[f]))
    prefix = [f for _, f in prefix_pairs]
    cycle = [f for _, f in sorted((loads[f] + steps[f] * size, f) for f in range(k))]
    taken = [0] * k
    for f in prefix[:count]:
        taken[f] += 1
    rest = count - len(prefix)
    if rest > 0:
        q, r = divmod(rest, k)
        for pos, f in enumerate(cycle):
            taken[f] += q + (1 if pos < r else 0)
    new_loads = [loads[f] + taken[f] * size for f in range(k)]
    return prefix, cycle, new_loads


def group_kfold(rows: DataFrame, group_col: str = "id", n_folds: int = 10) -> DataFrame:
    """One row per group: ``fold`` (0..n_folds-1) and ``n_rows``."""
    sizes = rows.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_rows")).persist()
    classes = sizes.groupBy("n_rows").agg(F.count(F.lit(1)).alias("m")).orderBy(F.col("n_rows").desc()).collect()
    loads = [0] * n_folds
    schedule = []
    for r in classes:
        prefix, cycle, loads = _class_schedule(loads, int(r["n_rows"]), int(r["m"]))
        schedule.append((int(r["n_rows"]), prefix, cycle))
    sched = rows.sparkSession.createDataFrame(
        schedule, "n_rows bigint, prefix array<int>, cycle array<int>"
    )
    ranked = prefix_sums(sizes.withColumn("_one", F.lit(1)), ["n_rows"], group_col, ["_one"])
    j = F.col("_one_before")
    plen = F.size("prefix")
    fold = F.when(j < plen, F.element_at("prefix", (j + 1).cast("int"))).otherwise(
        F.element_at("cycle", (F.pmod(j - plen, F.lit(n_folds)) + 1).cast("int"))
    )
    return ranked.join(broadcast_if_small(sched, len(schedule)), "n_rows").select(
        group_col, fold.cast("int").alias("fold"), F.col("n_rows").cast("bigint")
    )
