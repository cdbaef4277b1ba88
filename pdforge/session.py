"""Session helpers: a local session for tests and notebooks, and the shared
folder where jobs write tables and checkpoints.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``
(or set with ``SparkContext.setCheckpointDir``).  Only a local-mode session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "pdforge") -> SparkSession:
    """A local session configured the way the library expects."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def filtered_joins(spark: SparkSession, keys: int) -> Iterator[None]:
    """Shuffle joins that run inside drop most rows without a partner before the shuffle.

    Spark does this with a Bloom filter of the smaller side's ``keys``, but by itself only
    for tables over 10 GB and few keys.  The filter takes a byte for each key and 8 MB at
    most; beyond that it lets more rows pass.  The join stays exact.
    """
    bloom = "spark.sql.optimizer.runtime.bloomFilter"
    settings = {
        f"{bloom}.enabled": "true",
        f"{bloom}.applicationSideScanSizeThreshold": "0",
        f"{bloom}.creationSideThreshold": "1t",
        f"{bloom}.expectedNumItems": str(max(keys, 1000)),
        f"{bloom}.maxNumItems": str(max(keys, 1000)),
        f"{bloom}.numBits": str(8 * max(keys, 1000)),
        "spark.sql.autoBroadcastJoinThreshold": "-1",  # what Spark could broadcast gets no filter
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local-mode session gets a fresh temporary folder; any
    other master must configure the setting, since executors on other machines
    cannot see a machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return os.path.dirname(current.rstrip("/"))
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="pdforge-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never used location for a table written by one job run."""
    return f"{shared_dir(spark)}/tables/{name}/{uuid.uuid4().hex}"
