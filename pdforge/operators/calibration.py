"""Calibration of predicted PDs against observed default rates.

Per group, PD deciles (exact quantile edges, duplicates dropped) define bins
(left, right], the first also holding its left edge.  Per bin the observed
default rate DR and mean PD are rounded half-to-even to 4 decimals before the
binomial test var = PD(1 - PD)/n, z = (DR - PD)/sqrt(var), two-sided p.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdforge.functions.columns import normal_two_sided_p_udf
from pdforge.operators.order_stats import broadcast_if_small
from pdforge.operators.stability import DECILES, quantile_edges


def calibration_table(df: DataFrame, group_cols: list[str], pd_col: str, label_col: str, probs=DECILES) -> DataFrame:
    edges = quantile_edges(df, group_cols, pd_col, probs)
    n_keys = edges.count()
    x = F.col(pd_col)
    binned = df.join(broadcast_if_small(edges, n_keys), group_cols).withColumn(
        "bin", F.greatest(F.lit(1), F.size(F.filter("edges", lambda e: e < x)))
    )
    per_bin = binned.groupBy(*group_cols, "bin").agg(
        F.first("edges").alias("edges"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(label_col)).cast("bigint").alias("events"),
        F.avg(x).alias("_pd"),
    )
    dr = F.bround(F.col("events") / F.col("n"), 4)
    pd = F.bround(F.col("_pd"), 4)
    out = per_bin.select(
        *group_cols, F.col("bin").cast("int").alias("bin"),
        F.element_at("edges", F.col("bin")).alias("bin_left"),
        F.try_element_at("edges", F.col("bin") + 1).alias("bin_right"),
        "n", "events", dr.alias("DR"), pd.alias("PD"),
    ).withColumn("_var", F.col("PD") * (1 - F.col("PD")) / F.col("n"))
    z = F.when(F.col("_var") > 0, (F.col("DR") - F.col("PD")) / F.sqrt(F.col("_var")))
    return out.withColumn("z", z).withColumn("p_value", normal_two_sided_p_udf(F.col("z"))).drop("_var")
