"""A current panel that deliveries are merged into.

The panel lies in buckets of loans.  A delivery rewrites only the buckets whose loans it
reports on, into a new folder, and a file that was merged before is skipped.  What holds
is logged last, in one small file: the buckets that were renewed and the deliveries
that were merged.  So a run that stops half-way changes nothing and can be repeated.
Earlier states of a bucket are left where they are.  One run at a time may write.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pdforge.sources import tapes as TP
from pdforge.sources.panel import PANEL_COLUMNS, PANEL_TYPES

# Rows that a bucket is made for, and the fewest buckets of a panel.
ROWS_PER_BUCKET = 10_000_000
FEWEST_BUCKETS = 16
LOG_SCHEMA = "version int, buckets int, bucket int, data string, file_name string, received_at timestamp"


def bucket_of(buckets: int, loan: str = "id") -> Column:
    return F.pmod(F.xxhash64(loan), F.lit(buckets)).cast("int")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/log")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def _stored(spark: SparkSession, places: list[str]) -> DataFrame:
    schema = ", ".join(f"{c} {PANEL_TYPES[c]}" for c in PANEL_COLUMNS) + ", _src int, _line_no int"
    return spark.read.schema(schema).parquet(*places) if places else spark.createDataFrame([], schema)


def merge_deliveries(feed: DataFrame, tape_rows: DataFrame, folder: str) -> DataFrame:
    """Merges parsed tape rows into the panel in ``folder`` and returns the panel.

    The first call builds the panel from ``feed`` and the tapes together.  Later ones read
    neither the feed nor any bucket that no new file touches, and write nothing if no
    file is new.
    """
    spark, delivery = feed.sparkSession, ["file_name", "received_at"]
    log = _log(spark, folder)
    newest = log.where("bucket IS NOT NULL").groupBy("bucket").agg(F.max_by("data", "version"), F.max("version"), F.max("buckets")).collect()
    places = {bucket: f"{data}/bucket={bucket}" for bucket, data, _, _ in newest}
    files = tape_rows.select(*delivery).distinct().join(log.select(*delivery), delivery, "left_anti").persist()
    if not places or not files.isEmpty():
        buckets = newest[0][3] if newest else max(FEWEST_BUCKETS, feed.count() // ROWS_PER_BUCKET)
        new = TP.ranked_tape_rows(tape_rows.join(files, delivery, "left_semi"))
        if places:
            touched = [r[0] for r in new.select(bucket_of(buckets)).distinct().collect()]
            old = _stored(spark, [places[b] for b in touched if b in places])
        else:
            old = TP.ranked_feed(feed)
        both = old.unionByName(new).withColumn("bucket", bucket_of(buckets)).repartition("bucket")
        data = f"{folder}/data/{uuid.uuid4().hex}"
        TP.latest_reports(both, ["bucket"]).write.partitionBy("bucket").parquet(data)
        renewed = [r[0] for r in spark.read.parquet(data).select("bucket").distinct().collect()]
        version = max((v for _, _, v, _ in newest), default=0) + 1
        entries = spark.createDataFrame([(version, buckets, b, data, None, None) for b in renewed], LOG_SCHEMA)
        merged = files.select(F.lit(version).alias("version"), F.lit(buckets).alias("buckets"), F.lit(None).cast("int").alias("bucket"), F.lit(None).cast("string").alias("data"), *delivery)
        entries.unionByName(merged).coalesce(1).write.mode("append").parquet(f"{folder}/log")
        places |= {b: f"{data}/bucket={b}" for b in renewed}
    files.unpersist()
    return _stored(spark, list(places.values())).select(*PANEL_COLUMNS)
