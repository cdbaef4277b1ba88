"""The monthly production run: deliveries in, scores and portfolio risk out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pdforge.functions.columns import sigmoid
from pdforge.operators import woe as W
from pdforge.plans.tapes import checked_tapes
from pdforge.session import new_table_path
from pdforge.sources import tapes as TP
from pdforge.sources.panel import read_loan_months, read_table
from pdforge.sources.panel_store import merge_deliveries
from pdforge.sources.sinks import write_table

# Smaller changes of a score are rounding.
SAME_PD = 1e-9


def monthly_portfolio_run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Takes in the delivered tapes, updates the panel, scores the delivered periods with
    every deployed scorecard and reports the open loans' risk per scorecard and period.

    A loan-month is worse or better than the loan's row before if its pd is higher or
    lower.  The scores are written as a table.  ``folder`` keeps the panel, see
    ``panel_upsert``; running the same tapes again changes nothing."""
    tapes = checked_tapes(spark, data_dir)
    rows = TP.parsed_rows(tapes.where("valid"))
    panel = merge_deliveries(read_loan_months(spark, data_dir), rows, folder or new_table_path(spark, "panel"))
    periods = [r.time for r in rows.select("time").distinct().collect()]
    bins, coefs = read_table(spark, data_dir, "scorecard_bins"), read_table(spark, data_dir, "scorecard_coefs")
    names = [r.scorecard for r in coefs.select("scorecard").distinct().collect()]
    pds = F.array(*(sigmoid(W.score_expr(W.load_bins(bins, n), W.load_coefs(coefs, n))) for n in names)).cast("array<double>")
    before = F.lag("pds").over(Window.partitionBy("id").orderBy("time"))
    scored = panel.withColumn("pds", pds).select("id", "time", "status_time", "balance_time", "pds", before.alias("before"))
    each = F.transform(F.array(*map(F.lit, names)), lambda n, k: F.struct(n.alias("scorecard"), F.get("pds", k).alias("pd"), F.get("before", k).alias("pd_before")))
    scores = write_table(scored.where(F.col("time").isin(periods)).select("id", "time", "status_time", "balance_time", F.inline(each)), "portfolio_scores")
    change = F.col("pd") - F.col("pd_before")
    is_open = ~F.coalesce(F.col("status_time").isin(1, 2), F.lit(False))
    return scores.where(is_open).groupBy("scorecard", "time").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("balance_time").alias("balance"), F.avg("pd").alias("mean_pd"),
        F.sum(F.col("pd") * F.col("balance_time")).alias("balance_at_risk"),
        F.count_if(change > SAME_PD).alias("n_worse"), F.count_if(change < -SAME_PD).alias("n_better"),
    )
