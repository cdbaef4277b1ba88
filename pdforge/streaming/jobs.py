"""The panel jobs as streams: each call works through the files that arrived since the
last one and returns the current result.

``folder`` keeps what a stream has taken in and how far it got.  Call a job again with
the same folder, from a scheduler or after a crash, and it goes on where it stopped; by
default it starts afresh.  Reports are kept in buckets of loans, and a batch reads only
those of its own loans.  The newest report wins, hence late, restated and repeated
reports need no order, and a batch that is run again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pdforge.functions.columns import nans_to_nulls
from pdforge.operators import woe as W
from pdforge.operators.label import LABEL_COLUMNS, TEST_VINTAGE, TRAIN_VINTAGE, label_12m
from pdforge.operators.stability import psi
from pdforge.plans.features import complete_public_rows
from pdforge.session import new_table_path
from pdforge.sources import tapes as TP
from pdforge.sources.panel import current_panel, read_loan_months, read_table
from pdforge.sources.panel_store import bucket_of, merge_deliveries
from pdforge.sources.sinks import write_table

EXPECTED_PERIOD = 25
BUCKETS = 64


def arriving(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of a table as a stream."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Only a path with a pattern may name a single file as well as a folder of files.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def take_in(stream: DataFrame, folder: str, step: Callable[[DataFrame, int], None]) -> None:
    """Calls ``step(rows, batch number)`` for all that has arrived, then returns."""
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{folder}/progress")
    writer.trigger(availableNow=True).start().awaitTermination()


def _append(rows: DataFrame, path: str) -> DataFrame:
    """Stores ``rows`` in buckets of loans and returns all that is stored in these buckets."""
    placed = rows.withColumn("bucket", bucket_of(BUCKETS)).repartition(F.col("bucket"), F.pmod(F.hash("id"), F.lit(8)))
    buckets = [r.bucket for r in placed.select("bucket").distinct().collect()]
    placed.write.mode("append").partitionBy("bucket").parquet(path)
    stored = rows.sparkSession.read.schema(placed.schema).parquet(path)
    return stored.where(F.col("bucket").isin(buckets)).select(*rows.columns)


def tape_stream_ingest(spark: SparkSession, data_dir: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Delivery tapes checked as they arrive and merged into the current panel.

    A tape's lines must arrive together, since its first line names the columns.  A batch
    rewrites the part of the panel that holds its loans, and a batch that is run again
    merges no file twice.  :func:`quarantined_lines` returns the lines that failed."""
    folder, feed = folder or new_table_path(spark, "tape_stream"), read_loan_months(spark, data_dir)

    def merge(lines: DataFrame, _: int) -> None:
        checked = write_table(TP.check_lines(lines), "tape_batch")
        merge_deliveries(feed, TP.parsed_rows(checked), f"{folder}/panel")
        checked.where("reason IS NOT NULL").write.mode("append").parquet(f"{folder}/rejected")

    take_in(arriving(spark, data_dir, "tape_lines", files_per_batch), folder, merge)
    nothing = TP.parsed_rows(TP.check_lines(read_table(spark, data_dir, "tape_lines").limit(0)))
    return merge_deliveries(feed, nothing, f"{folder}/panel")


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that :func:`tape_stream_ingest` has rejected so far, each once."""
    return TP.quarantined(spark.read.parquet(f"{folder}/rejected")).dropDuplicates(["line_id"])


def stream_label_maturation(spark: SparkSession, data_dir: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """12-period default labels, renewed for every loan that a batch reports on.

    A report can change, add or remove labels anywhere in its loan, so a batch writes
    all labels of its loans anew, under its number; the highest number holds."""
    folder = folder or new_table_path(spark, "label_stream")
    needed = ["id", "time", "orig_time", "status_time", "sample", "reported_at"]

    def relabel(reports: DataFrame, batch: int) -> None:
        # A loan never changes its vintage, but a later report may change its sample.
        cohort = reports.select(*needed).where(F.col("orig_time").isin(TRAIN_VINTAGE, TEST_VINTAGE))
        loans = cohort.select("id").distinct()
        known = _append(cohort, f"{folder}/reports").join(loans, "id", "left_semi")
        # A loan without labels gets one row without a period, which ends its earlier labels.
        labels = loans.join(label_12m(current_panel(known)), "id", "left")
        labels.select(*LABEL_COLUMNS, F.lit(batch).alias("batch")).write.mode("append").parquet(f"{folder}/labels")

    take_in(arriving(spark, data_dir, "loan_months", files_per_batch), folder, relabel)
    newest = F.max("batch").over(Window.partitionBy("id"))
    labels = spark.read.parquet(f"{folder}/labels").withColumn("newest", newest)
    return labels.where("batch = newest AND time IS NOT NULL").dropDuplicates(["id", "time"]).select(*LABEL_COLUMNS)


def stream_scored_panel(
    spark: SparkSession, data_dir: str, scorecard: str = "retail_pd_v1", folder: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Scores of a deployed scorecard for every report as it arrives; the score of the
    newest report of a loan-month holds."""
    folder = folder or new_table_path(spark, "score_stream")
    card = W.load_bins(read_table(spark, data_dir, "scorecard_bins"), scorecard)
    estimates = W.load_coefs(read_table(spark, data_dir, "scorecard_coefs"), scorecard)
    reports = nans_to_nulls(arriving(spark, data_dir, "loan_months", files_per_batch))
    scores = W.apply_scorecard(reports, card, estimates, scorecard, ["id", "time", "reported_at"])
    writer = scores.writeStream.format("parquet").option("checkpointLocation", f"{folder}/progress")
    writer.trigger(availableNow=True).start(f"{folder}/scores").awaitTermination()
    held = F.max_by(F.struct("scorecard", "score", "pd"), F.struct("reported_at", "score")).alias("held")
    return spark.read.schema(scores.schema).parquet(f"{folder}/scores").groupBy("id", "time").agg(held).select("id", "time", "held.*")


def stream_psi_monitor(
    spark: SparkSession, data_dir: str, variable: str = "LTV_time", folder: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stability of a variable in every period against period 25, after all reports so far.

    Late reports may move the expected quantiles, and with them the bins of all periods,
    so the index is taken from the reports kept, of which it reads a few columns."""
    folder = folder or new_table_path(spark, "stability_stream")
    needed = {"id", "time", "orig_time", "sample", "reported_at", "LTV_time", "FICO_orig_time", "default_time", "interest_rate_time", variable}
    reports = arriving(spark, data_dir, "loan_months", files_per_batch).select(*sorted(needed))
    writer = reports.writeStream.format("parquet").option("checkpointLocation", f"{folder}/progress")
    writer.trigger(availableNow=True).start(f"{folder}/reports").awaitTermination()
    panel = current_panel(spark.read.schema(reports.schema).parquet(f"{folder}/reports"), cluster_by_id=False)
    rows = write_table(complete_public_rows(panel).select("time", variable), "stability_rows")
    expected = F.col("time") == EXPECTED_PERIOD
    return psi(rows.where(expected), rows.where(~expected), [], ["time"], variable).select("time", "n_actual", "psi")
