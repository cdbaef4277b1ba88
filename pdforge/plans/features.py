"""Feature jobs on the labelled public two-vintage cohort."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pdforge.operators import features as FE
from pdforge.operators.label import labelled_panel
from pdforge.operators.segments import cluster_integrity, cluster_profile as _cluster_profile, kmeans_segments as _kmeans
from pdforge.operators.stability import psi_bins
from pdforge.functions.columns import is_missing
from pdforge.sources.panel import VALUE_COLUMNS, current_panel, read_loan_months
from pdforge.sources.sinks import write_table

IMPUTED_COLUMNS = ["id", "time", "orig_time", "split", "TARGET", *VALUE_COLUMNS, "sample"]


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled cohort rows with all panel columns (persisted for reuse)."""
    return labelled_panel(current_panel(read_loan_months(spark, data_dir))).persist(StorageLevel.MEMORY_AND_DISK)


def imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled(spark, data_dir)
    return FE.median_impute(rows, FE.train_medians(rows)).select(*IMPUTED_COLUMNS)


def train_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled train and test rows with missing values set to train medians."""
    return imputed(spark, data_dir)


def ratio_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio, interaction and squared features of the imputed rows."""
    return FE.ratio_interactions(imputed(spark, data_dir)).select("id", "time", "split", "TARGET", *FE.RATIO_COLUMNS)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-based 3- and 6-row lags of unemployment and house prices per loan."""
    return FE.lags(imputed(spark, data_dir)).select("id", "time", "split", *FE.LAG_COLUMNS)


def diff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row differences per loan of six drivers."""
    return FE.diffs(imputed(spark, data_dir)).select("id", "time", "split", *FE.DIFF_SOURCES)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-row rolling means and 6-row rolling standard deviations per loan."""
    return FE.rolling(imputed(spark, data_dir)).select("id", "time", "split", *FE.ROLL_COLUMNS)


def loan_origination_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per loan with its origination attributes."""
    return FE.origination_features(imputed(spark, data_dir))


def standardize_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origination attributes standardised with train-loan means and stds."""
    return FE.standardize(FE.origination_features(imputed(spark, data_dir)))


def imputed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputed rows as a written table, for jobs that read them more than once."""
    rows = labelled(spark, data_dir)
    out = write_table(FE.median_impute(rows, FE.train_medians(rows)).select(*IMPUTED_COLUMNS), "imputed_rows")
    rows.unpersist()
    return out


def segments(origination: DataFrame) -> DataFrame:
    """Cluster of every loan from its standardised origination attributes, written once.

    Checks that every loan has exactly one non-null cluster."""
    assigned = write_table(_kmeans(origination, [f"z_{c}" for c in FE.ORIGINATION_COLUMNS])[0], "loan_clusters")
    bad = cluster_integrity(assigned).agg(F.sum("ids_in_several_clusters"), F.sum("null_clusters")).first()
    if (bad[0] or 0) or (bad[1] or 0):
        raise ValueError(f"cluster assignment broken: {bad}")
    return assigned


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means segments of train loans; test loans get the nearest centre.

    Also writes the imputed panel rows with their loan's cluster."""
    rows = imputed_table(spark, data_dir)
    assigned = segments(FE.standardize(FE.origination_features(rows)))
    write_table(with_clusters(rows, assigned), "segmented_rows")
    return assigned


def with_clusters(rows: DataFrame, assigned: DataFrame) -> DataFrame:
    """Joins cluster_id back to labelled panel rows (a loan-level table; broadcast
    only when its size allows)."""
    return rows.join(assigned.select("id", "cluster_id"), "id", "left")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and loan-level default rate per k-means cluster of train loans."""
    rows = labelled(spark, data_dir).filter(F.col("split") == "train")
    return _cluster_profile(rows, kmeans_segments(spark, data_dir))


def _features(rows: DataFrame, assigned: DataFrame) -> DataFrame:
    return with_clusters(FE.rolling(FE.diffs(FE.lags(FE.ratio_interactions(rows)))), assigned)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed rows with ratios, interactions, squares, lags, differences,
    rolling statistics and the loan's cluster."""
    rows = imputed_table(spark, data_dir)
    return _features(rows, segments(FE.standardize(FE.origination_features(rows))))


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling matrix with loan-level origination features attached."""
    rows = imputed_table(spark, data_dir)
    origination = write_table(FE.standardize(FE.origination_features(rows)), "origination_features")
    return _features(rows, segments(origination)).join(origination.drop("split"), "id", "left")


def validation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows without missing LTV, credit score, default flag or rate."""
    rows = labelled(spark, data_dir)
    cond = F.lit(True)
    for c in ("LTV_time", "FICO_orig_time", "default_time", "interest_rate_time"):
        cond = cond & ~is_missing(rows, c)
    return rows.filter(cond)


def complete_public_rows(panel: DataFrame) -> DataFrame:
    """Public panel rows without missing LTV, credit score, default flag or rate."""
    return panel.filter(F.col("sample") == "public").dropna(
        subset=["LTV_time", "FICO_orig_time", "default_time", "interest_rate_time"]
    )


def psi_table(spark: SparkSession, data_dir: str, variable: str = "LTV_time", expected_period: int = 25,
              actual_period: int = 26) -> DataFrame:
    """PSI of a variable between two periods of the public current panel."""
    rows = complete_public_rows(current_panel(read_loan_months(spark, data_dir))).select("time", variable)
    e = rows.filter(F.col("time") == expected_period)
    a = rows.filter(F.col("time") == actual_period)
    bins = psi_bins(e, a, [], [], variable)
    total = bins.agg(F.sum("psi_contrib")).first()[0]
    return bins.select(
        F.col("bin").cast("int"), "bin_left", "bin_right", "e_share", "a_share", "psi_contrib", F.lit(total).alias("psi")
    )
