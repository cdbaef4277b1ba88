"""Population stability: how far an actual distribution moved from an
expected one.

Quantile edges come from the expected values (exact, interpolated, duplicates
dropped); bins are [left, right) with the last one closed; actual values
outside the edge range are dropped; zero shares are floored at 1e-6;
PSI = sum over bins of (a - e) ln(a / e).  Any number of expected groups (edge
keys) and actual groups (a superset of the edge keys) run in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pdforge.operators.order_stats import broadcast_if_small, exact_quantiles

ZERO_SHARE = 1e-6
DECILES = [i / 10 for i in range(11)]


def quantile_edges(expected: DataFrame, keys: list[str], value_col: str, probs=DECILES) -> DataFrame:
    """Per key: the sorted distinct exact quantiles as an array ``edges``."""
    q = exact_quantiles(expected.select(*keys, value_col), keys, value_col, probs)
    return q.groupBy(*keys).agg(F.array_sort(F.array_distinct(F.collect_list("value"))).alias("edges"))


def _n_bins():
    return F.greatest(F.size("edges") - 1, F.lit(1))


def assign_bins(df: DataFrame, edges: DataFrame, keys: list[str], value_col: str, n_keys: int) -> DataFrame:
    """Rows inside the edge range with their bin number 1..m ([left, right),
    last bin closed)."""
    v = F.col(value_col)
    first, last = F.element_at("edges", 1), F.element_at("edges", -1)
    joined = df.join(broadcast_if_small(edges, n_keys), keys)
    return joined.filter((v >= first) & (v <= last)).withColumn(
        "bin", F.least(F.size(F.filter("edges", lambda e: e <= v)), _n_bins())
    )


def psi_bins(
    expected: DataFrame,
    actual: DataFrame,
    edge_keys: list[str],
    actual_keys: list[str],
    value_col: str,
) -> DataFrame:
    """One row per (actual group, bin): bin_left, bin_right, e_share, a_share,
    psi_contrib, plus n_actual (in-range actual rows of the group)."""
    src_e, src_a = expected, actual
    if not edge_keys:
        src_e, src_a = expected.withColumn("_k", F.lit(0)), actual.withColumn("_k", F.lit(0))
        edge_keys, actual_keys = ["_k"], ["_k"] + list(actual_keys)
    edges = quantile_edges(src_e, edge_keys, value_col)
    n_keys = edges.count()
    e_counts = (
        assign_bins(src_e, edges, edge_keys, value_col, n_keys)
        .groupBy(*edge_keys, "bin").agg(F.count(F.lit(1)).alias("e_n"))
    )
    a_binned = assign_bins(src_a, edges, edge_keys, value_col, n_keys)
    a_counts = a_binned.groupBy(*actual_keys, "bin").agg(F.count(F.lit(1)).alias("a_n"))
    groups = src_a.select(*actual_keys).distinct().join(broadcast_if_small(edges, n_keys), edge_keys)
    grid = groups.select(*actual_keys, "edges", F.explode(F.sequence(F.lit(1), _n_bins())).alias("bin"))
    full = grid.join(e_counts, edge_keys + ["bin"], "left").join(a_counts, actual_keys + ["bin"], "left").fillna(0, ["e_n", "a_n"])
    e_tot = F.sum("e_n").over(Window.partitionBy(*actual_keys))
    a_tot = F.sum("a_n").over(Window.partitionBy(*actual_keys))

    def share(n, tot):
        s = F.try_divide(n.cast("double"), tot)
        return F.when((s.isNull()) | (s == 0), F.lit(ZERO_SHARE)).otherwise(s)

    out = full.select(
        *actual_keys, "bin",
        F.element_at("edges", F.col("bin")).alias("bin_left"),
        F.element_at("edges", F.least(F.col("bin") + 1, F.size("edges"))).alias("bin_right"),
        share(F.col("e_n"), e_tot).alias("e_share"),
        share(F.col("a_n"), a_tot).alias("a_share"),
        a_tot.cast("bigint").alias("n_actual"),
    ).withColumn("psi_contrib", (F.col("a_share") - F.col("e_share")) * F.log(F.col("a_share") / F.col("e_share")))
    return out.drop("_k") if "_k" in out.columns else out


def psi(expected: DataFrame, actual: DataFrame, edge_keys: list[str], actual_keys: list[str], value_col: str) -> DataFrame:
    """One row per actual group: n_actual and psi."""
    bins = psi_bins(expected, actual, edge_keys, actual_keys, value_col)
    return bins.groupBy(*actual_keys).agg(F.first("n_actual").alias("n_actual"), F.sum("psi_contrib").alias("psi"))


def binned_stability(expected: DataFrame, actual: DataFrame, key_cols: list[str], bin_col: str) -> DataFrame:
    """Stability of already binned rows (e.g. scorecard bins): per key,
    csi = sum over the key's bins of (a - e) ln(a / e) with shares over each
    side's binned rows, plus the two row counts."""
    e = expected.groupBy(*key_cols, bin_col).agg(F.count(F.lit(1)).alias("e_n"))
    a = actual.groupBy(*key_cols, bin_col).agg(F.count(F.lit(1)).alias("a_n"))
    full = e.join(a, key_cols + [bin_col], "full").fillna(0, ["e_n", "a_n"])
    w = Window.partitionBy(*key_cols)
    e_tot, a_tot = F.sum("e_n").over(w), F.sum("a_n").over(w)

    def share(n, tot):
        s = F.try_divide(n.cast("double"), tot)
        return F.when((s.isNull()) | (s == 0), F.lit(ZERO_SHARE)).otherwise(s)

    shares = full.select(
        *key_cols, bin_col, share(F.col("e_n"), e_tot).alias("e"), share(F.col("a_n"), a_tot).alias("a"),
        e_tot.alias("ne"), a_tot.alias("na"),
    )
    return shares.groupBy(*key_cols).agg(
        F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("csi"),
        F.first("ne").cast("bigint").alias("n_expected"),
        F.first("na").cast("bigint").alias("n_actual"),
    )
