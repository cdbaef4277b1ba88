"""Profiling of a raw table: shape, types, repeats, missing values, summary
statistics, quantiles, correlations, histograms and box-plot statistics.

All statistics skip null and NaN.  Wide one-pass aggregations are used where a
statistic is a plain aggregate; quantiles go through the exact, skew-safe
order statistics of :mod:`pdforge.operators.order_stats`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pdforge.functions.columns import fico_class, is_missing, nan_as_null, numeric_columns
from pdforge.operators.order_stats import broadcast_if_small, column_quantiles, exact_quantiles, unpivot


def _clean(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return nan_as_null(c)
    return c.cast("double")


def schema_summary(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark SQL type, table rows."""
    n_rows = df.count()
    # a naive parquet timestamp reads as timestamp_ntz; both are reported as "timestamp"
    names = {"timestamp_ntz": "timestamp"}
    rows = [
        (f.name, i + 1, names.get(f.dataType.simpleString(), f.dataType.simpleString()), n_rows)
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, position int, data_type string, n_rows bigint"
    )


def preview(df: DataFrame, order_cols: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (a top-n, not a full sort)."""
    return df.orderBy(*order_cols).limit(n)


def duplicate_rows(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Stored rows, distinct rows, exact repeats and keys stored more than once.

    The table is hash-partitioned on the key once; grouping by all columns and
    then by the key both reuse that partitioning.
    """
    per_row = df.repartition(*key_cols).groupBy(*df.columns).count()
    per_key = per_row.groupBy(*key_cols).agg(F.sum("count").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return per_key.agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_distinct").cast("bigint").alias("n_distinct"),
        F.count(F.when(F.col("_rows") > 1, 1)).cast("bigint").alias("n_repeated_keys"),
    ).select("n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicates"), "n_repeated_keys")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (null, or NaN in double columns), plus the
    '__any__' row counting rows with at least one missing value."""
    missing = {c: is_missing(df, c) for c in df.columns}
    any_missing = F.lit(False)
    for m in missing.values():
        any_missing = any_missing | m
    aggs = [F.count(F.when(m, 1)).alias(c) for c, m in missing.items()]
    aggs += [F.count(F.when(any_missing, 1)).alias("__any__"), F.count(F.lit(1)).alias("__rows__")]
    wide = df.agg(*aggs)
    names = list(df.columns) + ["__any__"]
    long = wide.select(
        F.col("__rows__"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("n")) for c in names])).alias("kv"),
    )
    return long.select(
        F.col("kv.column_name").alias("column_name"),
        F.col("kv.n").cast("bigint").alias("n_missing"),
        F.try_divide(F.col("kv.n").cast("double"), F.col("__rows__")).alias("share_missing"),
    )


def column_stats(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min and max of each numeric column."""
    cols = columns or numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        v = _clean(df, c)
        aggs += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("n"), F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("s")).select("s.*")


def long_values(df: DataFrame, columns: list[str], id_cols: list[str] | None = None) -> DataFrame:
    """(ids..., column_name, value) for the non-missing values of ``columns``."""
    cleaned = df.select(*(id_cols or []), *[_clean(df, c).alias(c) for c in columns])
    return unpivot(cleaned, id_cols or [], columns).filter(F.col("value").isNotNull())


def quantile_table(df: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """Exact interpolated quantiles: column_name, p, n, value."""
    return column_quantiles(df, {c: _clean(df, c) for c in columns}, probs)


def describe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, std, min, exact quartiles and max per numeric column."""
    cols = columns or numeric_columns(df)
    stats = column_stats(df, cols)
    q = quantile_table(df, cols, [0.25, 0.5, 0.75])
    wide_q = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for p, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
    )
    return stats.join(F.broadcast(wide_q), "column_name", "left").select(
        "column_name", F.col("n").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate quantiles (rank error at most n / accuracy): the
    values returned are values of the column."""
    aggs = []
    for i, c in enumerate(columns):
        v = _clean(df, c)
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, probs, accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("n"), F.col(f"q{i}").alias("qs"))
        for i, c in enumerate(columns)
    ]
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    nothing = F.transform(probs_arr, lambda p: F.lit(None).cast("double"))  # for a column without values
    return (
        wide.select(F.explode(F.array(*entries)).alias("s"))
        .select("s.column_name", "s.n", F.arrays_zip(probs_arr.alias("p"), F.coalesce("s.qs", nothing).alias("value")).alias("z"))
        .select("column_name", "n", F.explode_outer("z").alias("pv"))
        .select("column_name", F.col("pv.p").alias("p"), "n", F.col("pv.value").alias("value"))
    )


def pearson_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every ordered pair over pairwise complete rows.

    r is null with fewer than 2 pairs or a constant column.  Two passes: the
    first finds each column's mean, used as a shift that keeps the sums of the
    second pass well conditioned.  In the second every task reduces its rows
    with numpy to p x p pairwise-complete sums (pairs, sum x, sum x^2, sum xy)
    of the shifted values, and a groupBy over the p^2 cells adds the task
    partials.  Work per row is vectorised and the shuffle is p^2 small rows per
    task whatever the table size.
    """
    p = len(columns)
    clean = df.select(*[_clean(df, c).alias(c) for c in columns])
    means = clean.agg(*[F.avg(c).alias(c) for c in columns]).first()
    shifts = np.array([means[c] if means[c] is not None else 0.0 for c in columns], dtype=float)
    cells = "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double"

    def partial_sums(batches):
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan) - shifts
            present = ~np.isnan(x)
            m = present.astype(float)
            x0 = np.where(present, x, 0.0)
            part = np.stack([m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0])
            acc = part if acc is None else acc + part
        if acc is None:
            return
        n, sx, sxx, sxy = acc
        i, j = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
        yield pd.DataFrame({
            "i": i.ravel().astype("int32"), "j": j.ravel().astype("int32"), "n": n.ravel(),
            "sx": sx.ravel(), "sy": sx.T.ravel(), "sxx": sxx.ravel(), "syy": sxx.T.ravel(), "sxy": sxy.ravel(),
        })

    sums = clean.mapInPandas(partial_sums, cells).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]
    )
    grid = df.sparkSession.range(p * p).select(
        (F.col("id") / p).cast("int").alias("i"), (F.col("id") % p).cast("int").alias("j")
    )
    n = F.coalesce(F.col("n"), F.lit(0.0))
    mx, my = F.try_divide("sx", n), F.try_divide("sy", n)
    cov = F.try_divide("sxy", n) - mx * my
    # a variance within rounding of zero relative to the second moment is a constant column
    vx = F.try_divide("sxx", n) - mx * mx
    vy = F.try_divide("syy", n) - my * my
    vx_pos = vx > F.try_divide("sxx", n) * 1e-12
    vy_pos = vy > F.try_divide("syy", n) * 1e-12
    r = F.when((n >= 2) & vx_pos & vy_pos, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(cov, F.sqrt(vx * vy)))))
    names = F.array(*[F.lit(c) for c in columns])
    return grid.join(sums, ["i", "j"], "left").select(
        F.element_at(names, F.col("i") + 1).alias("x"),
        F.element_at(names, F.col("j") + 1).alias("y"),
        n.cast("bigint").alias("n_pairs"),
        r.alias("r"),
    )


def _bin_of(v, lo, width, bins):
    """Equal-width bin 1..bins for v in [lo, lo + bins * width]; the last bin is
    closed.  The floor estimate is corrected against the bin's own edges."""
    k0 = F.least(F.greatest(F.floor((v - lo) / width).cast("int") + 1, F.lit(1)), bins)
    left = lo + (k0 - 1) * width
    right = lo + k0 * width
    k1 = F.when(v < left, k0 - 1).when((v >= right) & (k0 < bins), k0 + 1).otherwise(k0)
    return F.least(F.greatest(k1, F.lit(1)), bins)


def equal_width_histograms(df: DataFrame, specs: list[tuple[str, int]]) -> DataFrame:
    """Histograms (column_name, bins, bin, bin_left, bin_right, n) for each
    (column, number of bins) in ``specs``; every bin appears, empty ones with 0."""
    columns = sorted({c for c, _ in specs}, key=[c for c, _ in specs].index)
    values = long_values(df, columns)
    ranges = values.groupBy("column_name").agg(F.min("value").alias("a"), F.max("value").alias("b"))
    lo = F.when(F.col("a") == F.col("b"), F.col("a") - 0.5).otherwise(F.col("a"))
    hi = F.when(F.col("a") == F.col("b"), F.col("b") + 0.5).otherwise(F.col("b"))
    spec_df = df.sparkSession.createDataFrame(specs, "column_name string, bins int")
    grid = (
        ranges.select("column_name", lo.alias("lo"), hi.alias("hi"))
        .join(F.broadcast(spec_df), "column_name")
        .withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))
    )
    binned = values.join(broadcast_if_small(grid, len(specs)), "column_name").withColumn(
        "bin", _bin_of(F.col("value"), F.col("lo"), F.col("width"), F.col("bins"))
    )
    counts = binned.groupBy("column_name", "bins", "bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = grid.select("column_name", "bins", "lo", "width", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    return (
        all_bins.join(counts, ["column_name", "bins", "bin"], "left")
        .select(
            "column_name", "bins", "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_left"),
            (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_right"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def box_stats(values: DataFrame, group_col: str, quartiles: DataFrame | None = None) -> DataFrame:
    """Box-plot statistics per group of a long (group, value) table: n, exact
    quartiles, IQR, 1.5 IQR whiskers and outlier count.  ``quartiles`` are those of the
    groups, where they are known."""
    q = quartiles or exact_quantiles(values, [group_col], "value", [0.25, 0.5, 0.75])
    wide = q.groupBy(group_col).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))],
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = wide.select(
        group_col, (F.col("q1") - 1.5 * F.col("iqr")).alias("lo_f"), (F.col("q3") + 1.5 * F.col("iqr")).alias("hi_f")
    )
    v = F.col("value")
    whisk = (
        values.join(F.broadcast(fences), group_col)
        .groupBy(group_col)
        .agg(
            F.min(F.when(v >= F.col("lo_f"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("hi_f"), v)).alias("whisker_high"),
        )
    )
    out_count = (
        values.join(F.broadcast(whisk), group_col)
        .groupBy(group_col)
        .agg(F.count(F.when((v < F.col("whisker_low")) | (v > F.col("whisker_high")), 1)).cast("bigint").alias("n_outliers"))
    )
    return (
        wide.join(whisk, group_col).join(out_count, group_col)
        .select(group_col, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "iqr",
                "whisker_low", "whisker_high", "n_outliers")
    )


def scatter_density(df: DataFrame, x: str, y: str, bins: int = 50) -> DataFrame:
    """2-D equal-width binned counts of (x, y) over rows where both are present."""
    pts = df.select(_clean(df, x).alias("x"), _clean(df, y).alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    r = pts.agg(F.min("x").alias("ax"), F.max("x").alias("bx"), F.min("y").alias("ay"), F.max("y").alias("by"))

    def lo_w(a, b):
        lo = F.when(F.col(a) == F.col(b), F.col(a) - 0.5).otherwise(F.col(a))
        hi = F.when(F.col(a) == F.col(b), F.col(b) + 0.5).otherwise(F.col(b))
        return lo, (hi - lo) / bins

    g = r.select(*lo_w("ax", "bx"), *lo_w("ay", "by")).first()
    xl, xw, yl, yw = (F.lit(v).cast("double") for v in g)
    cells = pts.select(
        _bin_of(F.col("x"), xl, xw, F.lit(bins)).alias("x_bin"),
        _bin_of(F.col("y"), yl, yw, F.lit(bins)).alias("y_bin"),
        xl.alias("xl"), xw.alias("xw"), yl.alias("yl"), yw.alias("yw"),
    )
    return cells.groupBy("x_bin", "y_bin", "xl", "xw", "yl", "yw").agg(F.count(F.lit(1)).alias("n")).select(
        "x_bin", "y_bin",
        (F.col("xl") + (F.col("x_bin") - 1) * F.col("xw")).alias("x_left"),
        (F.col("yl") + (F.col("y_bin") - 1) * F.col("yw")).alias("y_left"),
        "n",
    )


def group_mean(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Mean of the non-missing values per non-null group key."""
    v = _clean(df, value_col)
    return df.filter(F.col(group_col).isNotNull()).groupBy(group_col).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean")
    )


def class_counts(df: DataFrame, score_col: str) -> DataFrame:
    return df.groupBy(fico_class(F.col(score_col)).alias("fico_class")).agg(F.count(F.lit(1)).alias("n_rows"))


def complete_rows(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & ~is_missing(df, c)
    return df.filter(cond)


def mean_impute(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every missing value replaced by its column's mean (columns as double).

    The means are one aggregate row (one number per column) applied as
    literals, so the fill is a plain projection.
    """
    means = df.agg(*[F.avg(_clean(df, c)).alias(c) for c in columns]).first().asDict()
    return df.select(
        *[F.coalesce(_clean(df, c), F.lit(means[c]).cast("double")).alias(c) for c in columns]
    )
