"""The loan performance feed and its current panel.

``loan_months`` is the feed as servicers deliver it: one row per loan id and
period as reported, with repeated deliveries, restatements (same id and period,
later ``reported_at``) and late rows.  The *current panel* keeps, per
(id, time), the latest report, and turns NaN into null.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pdforge.functions.columns import nans_to_nulls

# Column layout of the loan-month panel, in table order.
PANEL_COLUMNS = [
    "id", "time", "orig_time", "LTV_time", "balance_time", "interest_rate_time",
    "hpi_time", "gdp_time", "uer_time", "balance_orig_time", "FICO_orig_time",
    "LTV_orig_time", "Interest_Rate_orig_time", "hpi_orig_time",
    "REtype_SF_orig_time", "investor_orig_time", "default_time", "payoff_time",
    "status_time", "sample", "reported_at",
]
PANEL_TYPES = {
    "id": "bigint", "time": "int", "orig_time": "int", "REtype_SF_orig_time": "int",
    "investor_orig_time": "int", "default_time": "int", "payoff_time": "int",
    "status_time": "int", "sample": "string", "reported_at": "timestamp",
}
for _c in PANEL_COLUMNS:
    PANEL_TYPES.setdefault(_c, "double")

NUMERIC_PANEL_COLUMNS = [c for c in PANEL_COLUMNS if PANEL_TYPES[c] in ("bigint", "int", "double")]
# Numeric panel columns that describe a loan-month (keys excluded).
VALUE_COLUMNS = [c for c in NUMERIC_PANEL_COLUMNS if c not in ("id", "time", "orig_time")]


# Feed rows from which one task picks the latest reports of its loans.
ROWS_PER_TASK = 250_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed, as stored."""
    return read_table(spark, data_dir, "loan_months")


def current_panel(raw: DataFrame, cluster_by_id: bool = True, tasks: int | None = None) -> DataFrame:
    """One row per (id, time): the report with the greatest ``reported_at``.

    Exact repeats collapse to one row; NaN becomes null in double columns.
    Every column is picked on its own, so columns that a job doesn't use are
    neither scanned nor shuffled.  The vintage never changes within a loan and is
    a grouping column, so filters on id, time or orig_time reach the scan.
    With ``cluster_by_id`` the feed is hash-partitioned on ``id`` once, so the
    de-duplication and every later per-loan window share that single shuffle
    (a loan has at most one row per period, so no id group can grow large).
    ``tasks`` fixes the number of these partitions; otherwise Spark chooses it.
    """
    keys = [c for c in ("id", "time", "orig_time") if c in raw.columns]
    src = raw.repartition(*([tasks] if tasks else []), "id") if cluster_by_id else raw
    picked = [F.max_by(c, "reported_at").alias(c) for c in raw.columns if c not in keys]
    return nans_to_nulls(src.groupBy(*keys).agg(*picked).select(*raw.columns))


def load_current_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole current panel of the stored feed.

    The partitions grow in number with the feed and not in size, so a task needs no more
    memory for a larger one.  The files' footers tell the number of rows."""
    raw = read_loan_months(spark, data_dir)
    return current_panel(raw, tasks=max(spark.sparkContext.defaultParallelism, math.ceil(raw.count() / ROWS_PER_TASK)))
