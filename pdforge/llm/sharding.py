"""Sharding on a consistent-hash ring with bounded loads.

Shards own many points of a ring.  A key belongs to the next point clockwise; if
that point's shard is full, it moves on to the next one with room.  Only counts
per ring cell reach the driver, which deals out the cells; rows are placed by
DataFrame operations alone.
"""

from __future__ import annotations

import json

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pdforge.sources.sinks import write_table

# The ring has this many cells, whatever the number of rows.
CELL_BITS = 14
POINTS_PER_SHARD = 256
# Rows of one cell that are numbered in one task.
CELL_ROWS = 2_000_000


def ring_points(shards: int) -> tuple[np.ndarray, np.ndarray]:
    """(cell, shard) of every point, clockwise."""
    hashes = [(xxhash.xxh64_intdigest(f"{s}:{k}"), s) for s in range(shards) for k in range(POINTS_PER_SHARD)]
    order = sorted(hashes)
    return np.array([h >> (64 - CELL_BITS) for h, _ in order]), np.array([s for _, s in order])


def deal_cells(counts: dict[int, int], capacity: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Segments (cell, first, last, shard, slot): rows ``first`` to ``last`` of a cell go
    to ``shard``, in slots from ``slot`` on.  ``capacity`` must hold all rows."""
    cells, owners = ring_points(len(capacity))
    used, segments = [0] * len(capacity), []
    step = list(range(1, len(owners) + 1))  # next point that may have room, from a full one
    full = np.zeros(len(owners), bool)
    for shard, room in enumerate(capacity):
        full[owners == shard] = not room

    def with_room(point: int) -> int:
        path = []
        while point < len(owners) and full[point]:
            path.append(point)
            point = step[point]
        for p in path:
            step[p] = point
        return point if point < len(owners) else with_room(0)

    for cell in sorted(counts):
        at, left = 0, counts[cell]
        point = int(np.searchsorted(cells, cell)) % len(owners)
        while left:
            point = with_room(point)
            shard = int(owners[point])
            n = min(left, capacity[shard] - used[shard])
            segments.append((cell, at, at + n - 1, shard, used[shard]))
            used[shard], at, left = used[shard] + n, at + n, left - n
            if used[shard] == capacity[shard]:
                full[owners == shard] = True
    return segments


def _small_table(like: DataFrame, rows: list[tuple], columns: str) -> DataFrame:
    """A table of a few thousand rows from literals."""
    names = [c.split()[0] for c in columns.split(", ")]
    text = json.dumps([dict(zip(names, map(int, r))) for r in rows])
    parsed = F.from_json(F.lit(text), f"array<struct<{', '.join(c.replace(' ', ':') for c in columns.split(', '))}>>")
    return like.sparkSession.range(1).select(F.inline(parsed))


def place_on_ring(rows: DataFrame, key: str, shards: int, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    With ``slack`` 0 row counts differ by at most one between shards.  A larger
    slack lets each shard hold that share more than the mean, and fewer keys leave
    the shard that the ring gives them.  Columns of ``rows`` with these names are
    replaced.  The place of a key doesn't depend on how the table is split, unless its
    cell of the ring holds more than ``CELL_ROWS`` rows.  Rows without a key share one ring
    position, as do rows that repeat a key; they spread over shards like any other
    crowded cell.  An empty table stays empty.
    """
    # The columns of ``rows`` travel in one, so none can clash with those used here.
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    placed = write_table(
        rows.select(
            F.struct("*").alias("row"),
            F.xxhash64(key).alias("_hash"),
            F.shiftrightunsigned(F.xxhash64(key), 64 - CELL_BITS).cast("int").alias("_cell"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "ring_rows",
    )
    counts = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}
    total = sum(counts.values())
    if not total:
        return placed.select(*kept, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    even = [total // shards + (s < total % shards) for s in range(shards)]
    segments = deal_cells(counts, [int(np.ceil(n * (1 + slack))) for n in even])
    parts = _small_table(rows, [(c, -(-n // CELL_ROWS)) for c, n in counts.items()], "_cell int, parts int")
    # A crowded cell is numbered in parts, each after the rows of the parts before it.
    cut = placed.join(F.broadcast(parts), "_cell").withColumn("_part", F.pmod("_row", "parts")).drop("parts")
    by_part = Window.partitionBy("_cell").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        cut.groupBy("_cell", "_part").count()
        .select("_cell", "_part", F.coalesce(F.sum("count").over(by_part), F.lit(0)).alias("_before"))
    )
    number = F.row_number().over(Window.partitionBy("_cell", "_part").orderBy("_hash", "_row")) - 1
    numbered = cut.withColumn("_number", number).join(before, ["_cell", "_part"]).withColumn(
        "_number", F.col("_number") + F.col("_before")
    )
    dealt = _small_table(rows, segments, "cell int, first long, last long, shard int, slot long")
    inside = (F.col("_cell") == F.col("cell")) & F.col("_number").between(F.col("first"), F.col("last"))
    return numbered.join(F.broadcast(dealt), inside).select(
        *kept, "shard", (F.col("slot") + F.col("_number") - F.col("first")).alias("slot")
    )
