"""Connected components of a link table, by alternating star contractions.

Each round points every node at the smallest node it can see, first for its
larger neighbours, then for its smaller ones.  Rounds grow with the logarithm of
a component's size, and each is a pre-aggregated group-by and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdforge.sources.sinks import write_table

# A node with more links than this, and than a ten-thousandth of all, is looked up apart.
CROWDED = 200


def _with_smallest(links: DataFrame, key: str, smallest: DataFrame, most: int) -> DataFrame:
    """``links`` with the ``low`` of their node ``key``.

    The few nodes with more than ``most`` links are looked up in a broadcast table, so
    their links stay where they are."""
    crowded = F.broadcast(smallest.where(F.col("n") > most).select(key, "low"))
    others = links.join(crowded.select(key), key, "left_anti").join(smallest.where(F.col("n") <= most).select(key, "low"), key)
    return others.unionByName(links.join(crowded, key))


def _large_star(links: DataFrame, most: int) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("n"))
    return _with_smallest(both.where("b > a"), "a", smallest, most).select(F.col("low").alias("a"), "b")


def _small_star(links: DataFrame, most: int) -> DataFrame:
    """``links`` has a < b throughout."""
    smallest = links.groupBy("b").agg(F.min("a").alias("low"), F.count("*").alias("n"))
    to_low = _with_smallest(links, "b", smallest, most).where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return to_low.union(smallest.select(F.col("low").alias("a"), "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b with a < b, no nulls);
    ``root`` is the smallest node of its component.

    Each round's links are written to the shared folder, which keeps the plan
    short and survives a lost executor.
    """
    seen = None
    links = write_table(links.select("a", "b"), "component_links")
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(mark) == seen or not mark[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
                links.select("a", "a").distinct()
            )
        seen = tuple(mark)
        most = max(CROWDED, 2 * mark[0] // 10_000)  # of all links, counted at both ends
        links = write_table(_small_star(_large_star(links, most), most), "component_links")
