"""Validation jobs over scored back-test files (``pd_backtest``): discrimination,
concordance, fit, calibration, stability and the model benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pdforge.operators import discrimination as D
from pdforge.operators.calibration import calibration_table as _calibration
from pdforge.operators.model_differences import gini_differences
from pdforge.operators.stability import psi
from pdforge.sources.backtest import outcome_records, read_backtest, scored_records
from pdforge.sources.sinks import write_table

EPS = 1e-15
TOP_K = 1000


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_records(read_backtest(spark, data_dir)).select("obs_id", "model_name", "id", "time", "pd", "outcome")


def auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC and Gini of every back-tested model over all records."""
    return D.auc(_records(spark, data_dir), ["model_name"], "pd", "outcome")


def model_gini_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini difference of every pair of models on the same loan-months, with a
    loan-clustered confidence interval."""
    return gini_differences(_records(spark, data_dir))


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate AUC and Gini per model (scores on a fine grid)."""
    return D.approx_auc(_records(spark, data_dir), ["model_name"], "pd", "outcome")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of every model at every distinct PD."""
    return D.roc_points(_records(spark, data_dir), ["model_name"], "pd", "outcome")


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """PD threshold maximising tpr - fpr per model."""
    return D.youden(_records(spark, data_dir), ["model_name"], "pd", "outcome").select(
        "model_name", "threshold", "tpr", "fpr", "j"
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates of every model at its Youden threshold."""
    y = D.youden(_records(spark, data_dir), ["model_name"], "pd", "outcome")
    return D.confusion_metrics(y).select(
        "model_name", "threshold", "tp", "fp", "tn", "fn", "sensitivity", "specificity", "accuracy", "precision"
    )


def _loan_level(records: DataFrame) -> DataFrame:
    return records.groupBy("model_name", "id").agg(F.max("outcome").alias("y"), F.max("pd").alias("p"))


def gini_by_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-level Gini: one row per loan with its greatest outcome and PD."""
    a = D.auc(_loan_level(_records(spark, data_dir)), ["model_name"], "p", "y")
    return a.select("model_name", F.col("n").alias("n_loans"), F.col("n_events").alias("n_default_loans"), "auc", "gini")


def gini_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and Gini per model and scoring period."""
    return D.auc(_records(spark, data_dir), ["model_name", "time"], "pd", "outcome")


def somers_d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Somers' D per model over all records and over the 1,000 riskiest."""
    recs = _records(spark, data_dir)
    every = D.somers_d(recs, ["model_name"], "pd", "outcome").withColumn("scope", F.lit("all"))
    top = D.top_rows(recs, "model_name", "pd", "obs_id", TOP_K)
    top_d = D.somers_d(top, ["model_name"], "pd", "outcome").withColumn("scope", F.lit("top1000"))
    return every.unionByName(top_d).select("model_name", "scope", "n", "somers_d")


def _log_likelihood(records: DataFrame) -> DataFrame:
    y, p = F.col("outcome"), F.col("pd")
    ll = F.sum(y * F.log(p + EPS) + (1 - y) * F.log(1 - p + EPS))
    per = records.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"), ll.alias("ll"), F.sum(y).alias("n1"), F.sum(1 - y).alias("n0")
    )
    ybar = F.col("n1") / F.col("n")
    ll0 = F.when((ybar > 0) & (ybar < 1), F.col("n1") * F.log(ybar) + F.col("n0") * F.log(1 - ybar))
    return per.select("model_name", F.col("n").cast("bigint").alias("n"), "ll", ll0.alias("ll_null")).withColumn(
        "pseudo_r2", 1 - F.try_divide(F.col("ll"), F.col("ll_null"))
    )


def pseudo_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """McFadden pseudo R squared per model (1e-15 guard inside the logs)."""
    return _log_likelihood(_records(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed versus predicted default rate per PD decile, with a Z-test."""
    return _calibration(_records(spark, data_dir), ["model_name"], "pd", "outcome")


def top_risk_rows(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k records with the highest PD per model (ties by obs_id)."""
    recs = scored_records(read_backtest(spark, data_dir))
    top = D.top_rows(recs, "model_name", "pd", "obs_id", k)
    return top.select("model_name", F.col("rank").cast("int").alias("rank"), "obs_id", "id", "time", "pd", "outcome")


def score_stability_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each model's PD in every later period against its first period."""
    recs = scored_records(read_backtest(spark, data_dir)).select("model_name", "time", "pd")
    first = recs.groupBy("model_name").agg(F.min("time").alias("t0"))
    tagged = recs.join(F.broadcast(first), "model_name")
    expected = tagged.filter(F.col("time") == F.col("t0"))
    actual = tagged.filter(F.col("time") > F.col("t0"))
    return psi(expected, actual, ["model_name"], ["model_name", "time"], "pd").select(
        "model_name", "time", "n_actual", "psi"
    )


def model_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per back-tested model with the measures of :func:`benchmark`."""
    return benchmark(write_table(_records(spark, data_dir), "backtest_records"))


def benchmark(recs: DataFrame) -> DataFrame:
    """One row per model: Gini, loan-level Gini, pseudo R2 and confusion metrics at the
    Youden threshold.  ``recs`` (model_name, id, pd, outcome) is read several times."""
    models = recs.select("model_name").distinct()
    g = D.auc(recs, ["model_name"], "pd", "outcome").select("model_name", "gini")
    gl = D.auc(_loan_level(recs), ["model_name"], "p", "y").select("model_name", F.col("gini").alias("gini_by_id"))
    r2 = _log_likelihood(recs).select("model_name", "pseudo_r2")
    cm = D.confusion_metrics(D.youden(recs, ["model_name"], "pd", "outcome")).select(
        "model_name", "threshold", "sensitivity", "specificity", "accuracy", "precision"
    )
    both = recs.groupBy("model_name").agg(
        (F.max("outcome") == 1).alias("_has1"), (F.min("outcome") == 0).alias("_has0")
    )
    out = models.join(g, "model_name", "left").join(gl, "model_name", "left").join(r2, "model_name", "left").join(
        cm, "model_name", "left"
    ).join(both, "model_name", "left")
    ok = F.col("_has1") & F.col("_has0")
    cols = ["gini", "gini_by_id", "pseudo_r2", "threshold", "sensitivity", "specificity", "accuracy", "precision"]
    return out.select("model_name", *[F.when(ok, F.col(c)).alias(c) for c in cols])


JOBS_WITH_SQL = {
    "auc_gini": auc_gini,
    "roc_curve": roc_curve,
    "youden_threshold": youden_threshold,
    "confusion_metrics": confusion_metrics,
    "gini_by_loan": gini_by_loan,
    "gini_by_period": gini_by_period,
    "somers_d": somers_d,
    "pseudo_r2": pseudo_r2,
    "top_risk_rows": top_risk_rows,
    "score_stability_by_period": score_stability_by_period,
    "model_benchmark": model_benchmark,
}
