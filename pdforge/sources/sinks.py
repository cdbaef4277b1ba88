"""Table writers.

Every job run writes to a fresh folder under the session's shared folder (see
``pdforge.session``), so runs never overwrite each other and nothing has to be
deleted.  Reading the written table back also cuts the lineage of long plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pdforge.session import new_table_path


def write_table(
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    path: str | None = None,
    sort_within: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as parquet and return the written table, columns in order.

    ``path`` defaults to a new folder for ``name`` in the shared folder.
    ``sort_within`` sorts rows inside each output file (better min/max
    statistics for later filter pushdown) without a global sort.
    """
    spark = df.sparkSession
    target = path or new_table_path(spark, name)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    # The schema is known, also where no row and so no file was written.
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)
