"""Forward-looking default label of the modelling cohort.

A loan-month is labelled 1 when the loan defaults within ``horizon`` periods
(the default period itself included), 0 when the loan is observed for at least
``horizon`` more periods without defaulting, and left unlabelled otherwise
(censored).  Per-loan quantities are window aggregates over ``id``, so the
whole label is computed inside the partitioning of the current panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAIN_VINTAGE = 25
TEST_VINTAGE = 26
HORIZON = 12
DEFAULT_STATUS = 1
SAMPLE_VALUE = "public"

LABEL_COLUMNS = ["id", "time", "orig_time", "split", "final_status", "end_time", "TARGET"]


def cohort(panel: DataFrame, vintages=(TRAIN_VINTAGE, TEST_VINTAGE), sample_value: str = SAMPLE_VALUE) -> DataFrame:
    """Rows of the given vintages whose sample equals ``sample_value`` exactly."""
    return panel.filter(F.col("orig_time").isin(list(vintages)) & (F.col("sample") == F.lit(sample_value)))


def with_loan_end(rows: DataFrame) -> DataFrame:
    """Adds the loan's final status (greatest status) and end time (last period)."""
    w = Window.partitionBy("id")
    return rows.withColumn("final_status", F.max("status_time").over(w)).withColumn(
        "end_time", F.max("time").over(w)
    )


def loan_end_status(panel: DataFrame) -> DataFrame:
    """One row per loan of the public two-vintage cohort: final status, last period."""
    return (
        cohort(panel)
        .groupBy("id")
        .agg(F.max("status_time").alias("final_status"), F.max("time").alias("end_time"))
    )


def target_expr(horizon: int = HORIZON, default_status: int = DEFAULT_STATUS):
    """1 = default within the horizon, 0 = survived it, null = censored."""
    limit = F.col("time") + F.lit(horizon)
    return (
        F.when(F.col("final_status") == default_status, F.when(F.col("end_time") <= limit, 1).otherwise(0))
        .when(F.col("end_time") >= limit, 0)
        .cast("int")
    )


def with_outcome(rows: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Rows with final_status, end_time and TARGET; censored rows are dropped."""
    return with_loan_end(rows).withColumn("TARGET", target_expr(horizon)).filter(F.col("TARGET").isNotNull())


def labelled_panel(
    panel: DataFrame,
    horizon: int = HORIZON,
    train_vintage: int = TRAIN_VINTAGE,
    test_vintage: int = TEST_VINTAGE,
) -> DataFrame:
    """Panel rows of the cohort with split, final_status, end_time and TARGET.

    Censored rows are dropped.  All panel columns are kept so later steps need
    no join back to the panel.
    """
    rows = with_outcome(cohort(panel, (train_vintage, test_vintage)), horizon)
    return rows.withColumn("split", F.when(F.col("orig_time") == train_vintage, "train").otherwise("test"))


def label_12m(panel: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The label table: id, time, orig_time, split, final_status, end_time, TARGET."""
    return labelled_panel(panel, horizon).select(*LABEL_COLUMNS)


def vintage_default_rates(labels: DataFrame) -> DataFrame:
    """Per vintage: labelled rows, events, row default rate and loans."""
    return labels.groupBy("orig_time").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("TARGET").cast("bigint").alias("n_events"),
        (F.sum("TARGET") / F.count(F.lit(1))).alias("default_rate"),
        F.countDistinct("id").alias("n_loans"),
    )


def loan_default_rate(labels: DataFrame) -> DataFrame:
    """Share of training loans with at least one default-labelled row."""
    per_loan = labels.filter(F.col("split") == "train").groupBy("id").agg(F.max("TARGET").alias("y"))
    return per_loan.agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.coalesce(F.sum("y"), F.lit(0)).cast("bigint").alias("n_default_loans"),
    ).withColumn("default_rate", F.try_divide(F.col("n_default_loans").cast("double"), F.col("n_loans")))


def cohort_sample(panel: DataFrame, vintages=(TRAIN_VINTAGE, TEST_VINTAGE)) -> DataFrame:
    """The modelling cohort before any sample filter, with loan-level columns.

    Per loan over all its rows: last period and the vintage of its earliest
    row; then rows of the cohort vintages with age = time - orig_time.
    """
    w = Window.partitionBy("id")
    return (
        panel.withColumn("max_time_per_loan", F.max("time").over(w))
        .withColumn("orig_time_per_loan", F.min_by("orig_time", "time").over(w))
        .filter(F.col("orig_time").isin(list(vintages)))
        .withColumn("age", F.col("time") - F.col("orig_time"))
    )
