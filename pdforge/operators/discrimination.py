"""Discrimination of scores against 0/1 outcomes: ROC points, exact AUC and
Gini, Youden threshold, confusion metrics and Somers' D.

Everything starts from one row per (group, distinct score) with positive and
negative counts, then uses exact skew-safe prefix sums over the score order
(:func:`pdforge.operators.order_stats.prefix_sums`).  No metric is binned or
sampled; the approximate AUC is a separate, explicitly approximate operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pdforge.operators.order_stats import broadcast_if_small, prefix_sums, top_k


def score_counts(df: DataFrame, group_cols: list[str], score_col: str, label_col: str) -> DataFrame:
    """One row per (group, score): ``pos`` and ``neg`` counts."""
    y = F.col(label_col)
    return df.groupBy(*group_cols, score_col).agg(
        F.count(F.when(y == 1, 1)).alias("pos"), F.count(F.when(y == 0, 1)).alias("neg")
    )


def cumulative_counts(df: DataFrame, group_cols: list[str], score_col: str, label_col: str) -> DataFrame:
    """Per (group, score): pos, neg, pos_before/neg_before (strictly lower
    scores) and the group totals P and N."""
    return cumulate_score_counts(score_counts(df, group_cols, score_col, label_col), group_cols, score_col)


def cumulate_score_counts(sc: DataFrame, group_cols: list[str], score_col: str) -> DataFrame:
    """Prefix sums and totals for a table of (group, score, pos, neg); pos and
    neg may be weights."""
    cum = prefix_sums(sc, group_cols, score_col, ["pos", "neg"])
    totals = sc.groupBy(*group_cols).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    if not group_cols:
        t = totals.first()
        return cum.withColumn("_P", F.lit(t["_P"] or 0)).withColumn("_N", F.lit(t["_N"] or 0))
    return cum.join(broadcast_if_small(totals, 100_000), group_cols)


def auc_from_counts(cum: DataFrame, group_cols: list[str]) -> DataFrame:
    """n, n_events, auc (ties count one half) and gini per group."""
    concordant = F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg")))
    out = cum.groupBy(*group_cols).agg(
        F.first("_P").alias("_P"), F.first("_N").alias("_N"), concordant.alias("_c")
    )
    auc = F.try_divide(F.col("_c"), F.col("_P").cast("double") * F.col("_N"))
    return out.select(
        *group_cols,
        (F.col("_P") + F.col("_N")).cast("bigint").alias("n"),
        F.col("_P").cast("bigint").alias("n_events"),
        auc.alias("auc"),
        (2 * auc - 1).alias("gini"),
    )


def auc_of_score_counts(sc: DataFrame, group_cols: list[str], score_col: str) -> DataFrame:
    """AUC from pre-aggregated (group, score, pos, neg) rows."""
    return auc_from_counts(cumulate_score_counts(sc, group_cols, score_col), group_cols)


def auc(df: DataFrame, group_cols: list[str], score_col: str, label_col: str) -> DataFrame:
    """Exact AUC and Gini per group."""
    return auc_from_counts(cumulative_counts(df, group_cols, score_col, label_col), group_cols)


def roc_points(df: DataFrame, group_cols: list[str], score_col: str, label_col: str) -> DataFrame:
    """tpr and fpr of the rule score >= threshold at every distinct score."""
    cum = cumulative_counts(df, group_cols, score_col, label_col)
    return cum.select(
        *group_cols,
        F.col(score_col).alias("threshold"),
        F.try_divide((F.col("_P") - F.col("pos_before")).cast("double"), F.col("_P")).alias("tpr"),
        F.try_divide((F.col("_N") - F.col("neg_before")).cast("double"), F.col("_N")).alias("fpr"),
    )


def _youden_key(cum: DataFrame) -> Column:
    """(tpr - fpr) * P * N as an exact integer, so equal maxima compare equal."""
    tp = (F.col("_P") - F.col("pos_before")).cast("decimal(38,0)")
    fp = (F.col("_N") - F.col("neg_before")).cast("decimal(38,0)")
    return tp * F.col("_N").cast("decimal(38,0)") - fp * F.col("_P").cast("decimal(38,0)")


def youden(df: DataFrame, group_cols: list[str], score_col: str, label_col: str) -> DataFrame:
    """Per group with both outcomes: the distinct score maximising tpr - fpr
    (ties to the largest score), with its confusion counts."""
    cum = cumulative_counts(df, group_cols, score_col, label_col).filter((F.col("_P") > 0) & (F.col("_N") > 0))
    best = cum.groupBy(*group_cols).agg(
        F.max(F.struct(_youden_key(cum).alias("k"), F.col(score_col).alias("t"), "pos_before", "neg_before", "_P", "_N")).alias("b")
    )
    P, N = F.col("b._P"), F.col("b._N")
    tp, fp = P - F.col("b.pos_before"), N - F.col("b.neg_before")
    return best.select(
        *group_cols,
        F.col("b.t").alias("threshold"),
        (tp / P).alias("tpr"),
        (fp / N).alias("fpr"),
        (tp / P - fp / N).alias("j"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        F.col("b.neg_before").cast("bigint").alias("tn"),
        F.col("b.pos_before").cast("bigint").alias("fn"),
    )


def confusion_metrics(y: DataFrame) -> DataFrame:
    """Adds sensitivity, specificity, accuracy and precision to tp/fp/tn/fn
    columns; a zero denominator gives null."""
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    return y.select(
        "*",
        F.try_divide(tp, tp + fn).alias("sensitivity"),
        F.try_divide(tn, tn + fp).alias("specificity"),
        F.try_divide(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("precision"),
    )


def somers_d(df: DataFrame, group_cols: list[str], score_col: str, label_col: str) -> DataFrame:
    """(concordant - discordant) / pairs with different outcomes; 0 without
    such pairs.  Equal to 2 AUC - 1."""
    a = auc(df, group_cols, score_col, label_col)
    return a.select(*group_cols, "n", F.coalesce(F.col("gini"), F.lit(0.0)).alias("somers_d"))


def top_rows(df: DataFrame, group_col: str, score_col: str, tie_col: str, k: int) -> DataFrame:
    """The k rows with the highest score per group (ties by ascending tie_col)."""
    return top_k(df, [group_col], [F.col(score_col).desc(), F.col(tie_col).asc()], k, salt_cols=[tie_col])


def approx_auc(df: DataFrame, group_cols: list[str], score_col: str, label_col: str, cells: int = 2_000) -> DataFrame:
    """Approximate AUC in two passes, whatever the scale of the scores.

    Cells are cut at ``cells`` quantiles of the events' scores, and each cut value
    has a cell of its own.  Pairs inside one cell count as ties, so the error is at
    most half the share of events between two cuts, about 1 / (2 cells).  At most
    2 ``cells`` + 1 rows per group leave the partial aggregation.
    """
    shares = [k / cells for k in range(cells + 1)]
    event_score = F.when(F.col(label_col) == 1, F.col(score_col).cast("double"))
    cuts = F.array_sort(F.array_distinct(F.percentile_approx(event_score, shares, 50 * cells)))
    # Two short scans find a score among the cuts: first among every ``stride``-th, then between.
    stride = max(1, int(cells**0.5))
    found = df.groupBy(*group_cols).agg(F.coalesce(cuts, F.array().cast("array<double>")).alias("_cuts"))
    found = found.withColumn("_coarse", F.filter("_cuts", lambda _, k: k % stride == 0))
    score = F.col(score_col).cast("double")
    placed = df.join(found, group_cols).withColumn("_skip", F.greatest(F.size(F.filter("_coarse", lambda c: c < score)) - 1, F.lit(0)) * stride)
    below = F.col("_skip") + F.size(F.filter(F.slice("_cuts", F.col("_skip") + 1, F.lit(stride)), lambda c: c < score))
    cell = 2 * F.col("_below") + F.coalesce((F.get("_cuts", F.col("_below")) == score).cast("int"), F.lit(0))
    binned = placed.withColumn("_below", below).withColumn("_cell", cell.cast("bigint"))
    a = auc(binned.drop("_cuts", "_coarse", "_skip", "_below"), group_cols, "_cell", label_col)
    return a.select(*group_cols, "n", "n_events", F.col("auc").alias("auc_approx"), F.col("gini").alias("gini_approx"))
