"""Reports that put the results of several jobs into one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pdforge.functions.columns import numeric_columns
from pdforge.operators import profile as P
from pdforge.operators.calibration import calibration_table
from pdforge.operators.discrimination import somers_d
from pdforge.plans import backtest as B
from pdforge.plans import profile as jobs
from pdforge.sources.backtest import outcome_records, read_backtest
from pdforge.sources.panel import load_current_panel, read_loan_months
from pdforge.sources.sinks import write_table


def _long(table: DataFrame, keys: dict[str, Column], measures: list[str]) -> DataFrame:
    """One row (keys, statistic, value) per row and measure of ``table``."""
    pairs = [F.struct(F.lit(m).alias("statistic"), F.col(m).cast("double").alias("value")) for m in measures]
    return table.select(*(c.cast("string").alias(k) for k, c in keys.items()), F.inline(F.array(*pairs)))


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the loan feed as stored: one row (section, variable, part, statistic, value).

    ``variable`` is the column described.  ``part`` says what of it: the other column of a
    correlation, the group of a group mean or count, or the bin of a histogram."""
    raw, none, column = read_loan_months(spark, data_dir), F.lit(None), F.col("column_name")

    def section(name: str, table: DataFrame, measures: list[str], variable: Column = column, part: Column = none) -> DataFrame:
        return _long(table, {"section": F.lit(name), "variable": variable, "part": part}, measures)

    score, box = F.lit("FICO_orig_time"), ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]
    return reduce(DataFrame.unionByName, [
        section("columns", P.schema_summary(raw), ["position"], part=F.col("data_type")),
        section("rows", jobs.duplicate_rows(spark, data_dir), ["n_rows", "n_distinct", "n_duplicates", "n_repeated_keys"], none),
        section("missing", P.null_counts(raw), ["n_missing", "share_missing"]),
        section("statistics", P.describe(raw), ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        section("correlation", P.pearson_matrix(raw, numeric_columns(raw)), ["n_pairs", "r"], F.col("x"), F.col("y")),
        section("mean by property type", jobs.fico_by_property_type(spark, data_dir), ["n_fico", "mean_fico"], score, F.col("REtype_SF_orig_time")),
        section("score class", jobs.fico_class_counts(spark, data_dir), ["n_rows"], score, F.col("fico_class")),
        section("histogram", P.equal_width_histograms(raw, [(c, 20) for c in numeric_columns(raw)]), ["bin_left", "bin_right", "n"], part=F.col("bin")),
        section("box plot", jobs.box_stats(spark, data_dir), box),
        section("box plot by score class", jobs.box_stats_by_fico_class(spark, data_dir), box, F.lit("LTV_orig_time"), F.col("fico_class")),
    ])


DRIVERS = ["LTV_time", "FICO_orig_time", "interest_rate_time"]


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of every back-tested model: one row (model_name, section, part, statistic, value).

    Sections: the benchmark measures; concordance over all records; the calibration test per
    PD bin; stability of the PD per period against the model's first; and the Pearson
    correlation of the PD with the loan-to-value, credit score and rate of its loan-month."""
    records = write_table(
        outcome_records(read_backtest(spark, data_dir)).select("obs_id", "model_name", "id", "time", "pd", "outcome"), "report_records"
    )
    none = F.lit(None)

    def section(name: str, table: DataFrame, measures: list[str], part: Column = none) -> DataFrame:
        return _long(table, {"model_name": F.col("model_name"), "section": F.lit(name), "part": part}, measures)

    panel = load_current_panel(spark, data_dir).select("id", "time", *DRIVERS)
    driven = records.join(panel, ["id", "time"]).groupBy("model_name").agg(*(F.corr("pd", c).alias(c) for c in DRIVERS))
    measures = ["gini", "gini_by_id", "pseudo_r2", "threshold", "sensitivity", "specificity", "accuracy", "precision"]
    return reduce(DataFrame.unionByName, [
        section("benchmark", B.benchmark(records), measures),
        section("concordance", somers_d(records, ["model_name"], "pd", "outcome"), ["n", "somers_d"]),
        section("calibration", calibration_table(records, ["model_name"], "pd", "outcome"), ["n", "events", "DR", "PD", "z", "p_value"], F.col("bin")),
        section("stability", B.score_stability_by_period(spark, data_dir), ["n_actual", "psi"], F.col("time")),
        section("correlation with the PD", driven, DRIVERS),
    ])
