"""Exploration jobs over the raw loan feed, as stored (repeats included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pdforge.functions.columns import nan_as_null, numeric_columns
from pdforge.operators import profile as P
from pdforge.operators.densities import density_histograms, pair_densities
from pdforge.plans.features import complete_public_rows
from pdforge.sources.panel import current_panel, read_loan_months

BOX_COLUMNS = [
    "balance_time", "LTV_orig_time", "LTV_time", "interest_rate_time", "hpi_time", "gdp_time",
    "balance_orig_time", "FICO_orig_time", "Interest_Rate_orig_time", "hpi_orig_time", "uer_time",
]


def schema_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the raw feed and the type of every column."""
    return P.schema_summary(read_loan_months(spark, data_dir))


def panel_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First n rows of the feed in (id, time, reported_at) order."""
    return P.preview(read_loan_months(spark, data_dir), ["id", "time", "reported_at"], n)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated rows and loan-period keys stored more than once."""
    return P.duplicate_rows(read_loan_months(spark, data_dir), ["id", "time"])


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column and rows with any missing value."""
    return P.null_counts(read_loan_months(spark, data_dir))


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min and max of every numeric column."""
    return P.column_stats(read_loan_months(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of every numeric column."""
    return P.describe(read_loan_months(spark, data_dir))


def exact_quantiles(spark: SparkSession, data_dir: str, shares: list[float] | None = None) -> DataFrame:
    """Exact interpolated quantiles of every numeric column (default shares 0.25, 0.5)."""
    raw = read_loan_months(spark, data_dir)
    names, shares = numeric_columns(raw), shares or [0.25, 0.5]
    found = P.quantile_table(raw, names, shares).select("column_name", "p", "value")
    # A column without values has null quantiles, not none.
    wanted = spark.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("column_name"))
    wanted = wanted.select("column_name", F.explode(F.array(*[F.lit(float(p)) for p in shares])).alias("p"))
    return wanted.join(found, ["column_name", "p"], "left")


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate deciles and quartiles of every numeric column."""
    raw = read_loan_months(spark, data_dir)
    return P.approx_quantiles(raw, numeric_columns(raw), [0.1, 0.25, 0.5, 0.75, 0.9])


def approx_loan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and approximate distinct loans (HyperLogLog++) per vintage."""
    raw = read_loan_months(spark, data_dir)
    return raw.groupBy("orig_time").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("id", 0.005).cast("bigint").alias("n_loans_approx")
    )


def fico_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average origination credit score per property-type flag."""
    g = P.group_mean(read_loan_months(spark, data_dir), "REtype_SF_orig_time", "FICO_orig_time")
    return g.select("REtype_SF_orig_time", F.col("n").cast("bigint").alias("n_fico"), F.col("mean").alias("mean_fico"))


def fico_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per credit-score class (excellent, good, poor)."""
    return P.class_counts(read_loan_months(spark, data_dir), "FICO_orig_time")


def high_fico_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose origination credit score is above 700 (missing excluded)."""
    raw = read_loan_months(spark, data_dir)
    return raw.filter(nan_as_null(F.col("FICO_orig_time")) > 700)


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no missing value in any column."""
    return P.complete_rows(read_loan_months(spark, data_dir))


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns with every missing value replaced by the column mean."""
    raw = read_loan_months(spark, data_dir)
    return P.mean_impute(raw, numeric_columns(raw))


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    raw = read_loan_months(spark, data_dir)
    return P.pearson_matrix(raw, numeric_columns(raw))


def equal_width_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin histograms of every numeric column plus a 100-bin credit-score one."""
    raw = read_loan_months(spark, data_dir)
    specs = [(c, 20) for c in numeric_columns(raw)] + [("FICO_orig_time", 100)]
    return P.equal_width_histograms(raw, specs)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics for eleven columns of the feed."""
    raw = read_loan_months(spark, data_dir)
    return P.box_stats(P.long_values(raw, BOX_COLUMNS), "column_name", P.quantile_table(raw, BOX_COLUMNS, [0.25, 0.5, 0.75]))


def box_stats_by_fico_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of origination LTV per credit-score class."""
    from pdforge.functions.columns import fico_class

    raw = read_loan_months(spark, data_dir)
    values = raw.select(
        fico_class(F.col("FICO_orig_time")).alias("fico_class"), nan_as_null(F.col("LTV_orig_time")).alias("value")
    ).filter(F.col("value").isNotNull())
    return P.box_stats(values, "fico_class")


def scatter_density_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 x 50 binned counts of house price index against GDP growth."""
    return P.scatter_density(read_loan_months(spark, data_dir), "hpi_time", "gdp_time", 50)


def pair_density_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 x 50 binned counts of every pair of numeric columns, and of each with itself."""
    raw = read_loan_months(spark, data_dir)
    return pair_densities(raw, numeric_columns(raw), bins=50)


def period_density_histograms(spark: SparkSession, data_dir: str, expected_period: int = 25, actual_period: int = 26) -> DataFrame:
    """Density of every double column in two periods, on the deciles of the first."""
    rows = complete_public_rows(current_panel(read_loan_months(spark, data_dir)))
    doubles = [c for c, t in rows.dtypes if t == "double"]
    # Spark moves no filter or choice of columns past a cache, so both come before it.
    rows = rows.where(F.col("time").isin(expected_period, actual_period)).select("time", *doubles).persist()
    expected, actual = (rows.where(F.col("time") == t) for t in (expected_period, actual_period))
    found = density_histograms(expected, actual, doubles)
    rows.unpersist()
    return found
