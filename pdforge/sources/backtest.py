"""Scored back-test files: one predicted PD per scoring record and model.

Records repeating an ``obs_id`` are copies and count once; NaN PDs are
missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pdforge.functions.columns import nan_as_null
from pdforge.sources.panel import read_table

BACKTEST_COLUMNS = ["obs_id", "model_name", "id", "time", "pd", "outcome"]


def scored_records(raw: DataFrame) -> DataFrame:
    """One row per obs_id, NaN PD as null; records without a PD are dropped."""
    return (
        raw.dropDuplicates(["obs_id"])
        .withColumn("pd", nan_as_null(F.col("pd")))
        .filter(F.col("pd").isNotNull())
    )


def outcome_records(raw: DataFrame) -> DataFrame:
    """Scored records whose outcome is known."""
    return scored_records(raw).filter(F.col("outcome").isNotNull())


def read_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pd_backtest")
