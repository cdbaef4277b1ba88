"""Exact order statistics without single-task windows.

A window without ``partitionBy`` (or one whose group holds a large share of
the rows) sends everything to one task.  The operators here instead

1. aggregate to one row per (group, value) with counts,
2. range-partition groups larger than one task by value (the ranges only balance
   the load, they never change the result),
3. total every bucket, cumulate the small bucket table, and
4. finish with a window inside each (group, bucket).

That gives exact prefix sums, exact interpolated quantiles, average ranks and
top-k rows whatever the skew of the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pdforge.functions.columns import nan_as_null
from pdforge.sources.sinks import write_table

# Largest number of distinct values one bucket should hold.
BUCKET_ROWS = 2_000_000
# Parts of a join over which the rows of a frequent value are spread.
SPREAD = 64
# So many groups are treated as columns of their own.
FEW_GROUPS = 32
# Largest lookup table joined by broadcast.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, n_rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a side whose row count is known to be within ``limit``."""
    return F.broadcast(df) if n_rows <= limit else df


def _group_key(df: DataFrame, group_cols: list[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def prefix_sums(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    sum_cols: list[str],
    descending: bool = False,
    bucket_rows: int = BUCKET_ROWS,
    largest: int | None = None,
) -> DataFrame:
    """For rows unique per (group, order value): adds ``<c>_before``, the sum of
    ``c`` over the group's rows that come strictly earlier in the order.

    Exact for any group size; the largest task handles about ``bucket_rows``
    rows.  Groups are counted first, unless ``largest`` says how large they can be.
    """
    src, groups = _group_key(df, group_cols)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    if small := largest is not None and largest <= bucket_rows:
        stats = None
    else:
        sizes = src.groupBy(*groups).count()
        stats = sizes.agg(F.max("count").alias("m"), F.count(F.lit(1)).alias("g"), F.sum("count").alias("n")).first()
    if small or (stats["m"] or 0) <= bucket_rows:
        w = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        out = src.select("*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}_before") for c in sum_cols])
        return out.drop("_all") if not group_cols else out

    # Written once, so that every later read sees the same buckets.
    n_buckets = math.ceil(stats["n"] / bucket_rows)
    ranged = src.repartitionByRange(n_buckets, *groups, order).withColumn("_bucket", F.spark_partition_id())
    ranged = write_table(ranged, "ordered_rows")
    totals = ranged.groupBy(*groups, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    wb = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(wb), F.lit(0)).alias(f"_o_{c}") for c in sum_cols]
    )
    # A bucket border splits at most one group.
    joined = ranged.join(broadcast_if_small(offsets, stats["g"] + n_buckets), groups + ["_bucket"])
    w = Window.partitionBy(*groups, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = joined.select(
        *[F.col(c) for c in src.columns],
        *[(F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(w), F.lit(0))).alias(f"{c}_before") for c in sum_cols],
    )
    return out.drop("_all") if not group_cols else out


def value_counts(values: DataFrame, group_cols: list[str], value_col: str, extra_sums: dict[str, Column] | None = None) -> DataFrame:
    """One row per (group, non-null value) with ``_n`` = its count."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for name, expr in (extra_sums or {}).items():
        aggs.append(F.sum(expr).alias(name))
    return values.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(*aggs)


def _ranks(n: int, p: float) -> tuple[int, int, float]:
    """1-based ranks of the two order statistics around share ``p`` of ``n`` values, and
    how far between them it lies."""
    at = (n - 1) * p
    low = math.floor(at)
    return low + 1, min(low + 2, n), at - low


def column_quantiles(df: DataFrame, columns: dict[str, Column], probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles of many columns of any length: ``column_name``, ``p``, ``n`` and ``value``.

    For the sorted non-missing values x_1..x_n of a column and share p:
    h = (n - 1) p, value = x_(floor h + 1) + (h - floor h)(x_(floor h + 2) - x_(floor h + 1)).
    A column without values has no rows.

    A first pass sketches every column, which brackets each wanted rank by two values a
    few ten-thousandths of the rows apart.  In the second, every task counts what lies
    below each bracket and passes on the distinct values inside it, and nothing else.
    """
    values = df.select(*(nan_as_null(c.cast("double")).alias(f"c{k}") for k, c in enumerate(columns.values())))
    margin = 2 / accuracy
    shares = sorted({min(max(p + d, 0.0), 1.0) for p in probs for d in (-margin, margin)})
    sketch = values.agg(*(f(c) for c in values.columns for f in (F.count, lambda c: F.percentile_approx(c, shares, accuracy)))).first()
    brackets: dict[tuple[int, float, float], int] = {}
    targets = []
    for k, name in enumerate(columns):
        n, found = sketch[2 * k], dict(zip(shares, sketch[2 * k + 1] or []))
        for p in probs if n else []:
            # Few values are all passed on; of many, the sketch is off by half the margin at most.
            many = n > 10 * accuracy
            low = found[max(p - margin, 0.0)] if many and p > margin else -math.inf
            high = found[min(p + margin, 1.0)] if many and p < 1 - margin else math.inf
            cell = brackets.setdefault((k, low, high), len(brackets))
            targets.append((cell, name, float(p), n, *_ranks(n, p)))

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below = np.zeros(len(brackets), np.int64)
        for batch in batches:
            cells, kept, counts = [], [], []
            ordered = [np.sort(c.drop_null().to_numpy(zero_copy_only=False)) for c in batch.columns]
            for (k, low, high), cell in brackets.items():
                start, end = np.searchsorted(ordered[k], low), np.searchsorted(ordered[k], high, "right")
                below[cell] += start
                distinct, n = np.unique(ordered[k][start:end], return_counts=True)
                cells.append(np.full(len(n), cell, np.int32))
                kept.append(distinct)
                counts.append(n)
            if cells:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in (cells, kept, counts)], ["cell", "value", "_n"])
        nothing = pa.nulls(len(below), pa.float64())
        yield pa.record_batch([pa.array(np.arange(len(below), dtype=np.int32)), nothing, pa.array(below)], ["cell", "value", "_n"])

    counts = values.mapInArrow(inside, "cell int, value double, _n long").groupBy("cell", "value").agg(F.sum("_n").alias("_n"))
    # What lies below a bracket has no value and so comes first.
    most = max([10 * accuracy, *(2 * int(margin * n) for _, _, _, n, *_ in targets)]) + 1
    ranked = prefix_sums(counts, ["cell"], "value", ["_n"], largest=most).where(F.col("value").isNotNull())
    wanted = df.sparkSession.createDataFrame(targets, "cell int, column_name string, p double, n long, _r1 long, _r2 long, _frac double")
    return _interpolated(ranked.join(F.broadcast(wanted), "cell"), ["column_name", "p", "n"], "value")


def _interpolated(ranked: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """``value`` per key between the values of ranks ``_r1`` and ``_r2``."""
    low, high, x = F.col("_n_before"), F.col("_n_before") + F.col("_n"), F.col(value_col)
    first = (low < F.col("_r1")) & (F.col("_r1") <= high)
    second = (low < F.col("_r2")) & (F.col("_r2") <= high)
    picked = ranked.filter(first | second).groupBy(*keys, "_frac").agg(
        F.max(F.when(first, x)).alias("_x1"), F.max(F.when(second, x)).alias("_x2")
    )
    between = F.col("_x1") + F.col("_frac") * (F.col("_x2") - F.col("_x1"))
    return picked.select(*keys, F.when(F.col("_frac") == 0, F.col("_x1")).otherwise(between).alias("value"))


def exact_quantiles(
    values: DataFrame, group_cols: list[str], value_col: str, probs: list[float], bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Exact quantiles per group, as in ``column_quantiles``: group columns, ``p``, ``n``
    and ``value``.

    A few groups are treated as so many columns, whatever their size.  Of many groups,
    the distinct values are counted and ranked.
    """
    src, groups = _group_key(values.where(F.col(value_col).isNotNull()), group_cols)
    sizes = src.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))
    first = sizes.limit(FEW_GROUPS + 1).collect()
    if len(first) <= FEW_GROUPS:
        names = {str(k): [r[g] for g in groups] for k, r in enumerate(first)}
        own = {
            name: F.when(reduce(and_, (F.col(g).eqNullSafe(F.lit(v)) for g, v in zip(groups, key))), F.col(value_col))
            for name, key in names.items()
        }
        keyed = src.sparkSession.createDataFrame(
            [(name, *key) for name, key in names.items()],
            StructType([StructField("column_name", StringType()), *(StructField(f"_{g}", src.schema[g].dataType) for g in groups)]),
        )
        found = column_quantiles(src, own, probs).join(F.broadcast(keyed), "column_name")
        res = found.select(*(F.col(f"_{g}").alias(g) for g in groups), "p", "n", "value")
        return res.drop("_all") if not group_cols else res
    ranked = prefix_sums(value_counts(src, groups, value_col), groups, value_col, ["_n"], bucket_rows=bucket_rows)
    at = (F.col("n") - 1) * F.col("p")
    wanted = (
        sizes.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("_r1", F.floor(at).cast("bigint") + 1)
        .withColumn("_r2", F.least(F.col("_r1") + 1, F.col("n")))
        .withColumn("_frac", at - F.floor(at))
    )
    return _interpolated(ranked.join(wanted, groups), [*groups, "p", "n"], value_col)


def with_average_ranks(rows: DataFrame, columns: list[str], hot_rows: int = 100_000) -> DataFrame:
    """``rows`` with every value of ``columns`` replaced by its average rank in the column;
    missing values stay null.

    Values on more than ``hot_rows`` rows, and on a thousandth of all, are spread over
    ``SPREAD`` parts of the join that looks up the ranks, so no task gets them all.
    There are fewer than a thousand of them.
    """
    out = rows.select("*", (F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD))).cast("int").alias("_own_part"))
    for c in columns:
        counts = value_counts(rows.select(F.col(c).alias("_value")), [], "_value")
        ranks = write_table(
            prefix_sums(counts, [], "_value", ["_n"]).select("_value", "_n", (F.col("_n_before") + (F.col("_n") + 1) / 2.0).alias("_rank")),
            "value_ranks",
        )
        limit = max(hot_rows, (ranks.agg(F.sum("_n")).first()[0] or 0) // 1000)
        hot = [r[0] for r in ranks.where(F.col("_n") > limit).select("_value").collect()]
        every = F.sequence(F.lit(0), F.lit(SPREAD - 1))
        ranks = ranks.withColumn("_part", F.explode(F.when(F.col("_value").isin(hot), every).otherwise(F.array(F.lit(0)))))
        # Missing values find no rank, wherever they go.
        part = F.when(F.col(c).isNull() | F.col(c).isin(hot), F.col("_own_part")).otherwise(0)
        found = out.withColumn("_at", part).join(ranks, (F.col(c) == F.col("_value")) & (F.col("_at") == F.col("_part")), "left")
        out = found.select(*(F.col("_rank").alias(c) if k == c else k for k in out.columns))
    return out.drop("_own_part")


def top_k(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    group_rows: int = BUCKET_ROWS,
    salt_cols: list[str] | None = None,
) -> DataFrame:
    """The first ``k`` rows of every group in ``order`` (which must be a total
    order), with their 1-based rank.

    Large groups are reduced in rounds: rows are salted into sub-groups of
    about ``group_rows`` (2 ``k`` at least), each keeps its own top k, and the survivors (at most
    k per sub-group) go to the next round.  The true top k always survives.
    """
    src, groups = _group_key(df, group_cols)
    salt_src = [F.col(c) for c in (salt_cols or src.columns)]
    current = src
    group_rows = max(group_rows, 2 * k)
    while (stats := current.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0) > group_rows:
        n_salts = math.ceil(stats / group_rows)
        salted = current.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(n_salts)))
        w = Window.partitionBy(*groups, "_salt").orderBy(*order)
        current = salted.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_salt", "_rn")
    w = Window.partitionBy(*groups).orderBy(*order)
    out = current.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
    return out.drop("_all") if not group_cols else out


def unpivot(df: DataFrame, id_cols: list[str], value_cols: list[str], name_col: str = "column_name",
            value_col: str = "value") -> DataFrame:
    """Long form (ids..., column name, value as double) of the given columns."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col)) for c in value_cols]
    )
    return df.select(*id_cols, F.explode(pairs).alias("_kv")).select(*id_cols, "_kv.*")
