"""Approximate nearest neighbours by cosine, with one small-world graph per shard.

Distinct vectors are dealt to shards of bounded size.  Each shard becomes a
hierarchy of layers, every layer a random sixteenth of the one below, in which
each vector links to near but mutually diverse others; all links lie in flat
arrays.  A query descends from the top layer, explores the lowest one with a beam,
and the shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pdforge.sources.sinks import write_table

SHARD_ROWS = 8_192
# Links per vector, and near vectors considered for them.
LINKS = 24
CONSIDERED = 64
LAYER_RATIO = 16
# Vectors that the search keeps in view, and how many it follows at a time.
BEAM = 96
FOLLOWED = 8
QUERIES_AT_ONCE = 20_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    # Scaling by the largest component first keeps extreme vectors from overflowing.
    wide /= np.abs(wide).max(1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def link_layer(unit: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Links of one layer, [member, LINKS] with -1 for none.

    Of the nearest ``CONSIDERED`` members a vector links to those that are nearer to
    it than to any link it already has, then fills up with the nearest of the rest.
    """
    own, out = unit[members], np.full((len(members), LINKS), -1, np.int32)
    considered = min(CONSIDERED, len(members) - 1)
    for at in range(0, len(members) if considered > 0 else 0, 256):
        rows = np.arange(at, min(at + 256, len(members)))
        near = own[rows] @ own.T
        near[np.arange(len(rows)), rows] = -np.inf
        found = np.argpartition(-near, considered - 1, axis=1)[:, :considered]
        order = np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable")
        found = np.take_along_axis(found, order, 1)
        close = np.take_along_axis(near, found, 1)
        between = np.einsum("ncd,nkd->nck", own[found], own[found])
        kept = np.zeros(found.shape, bool)
        for k in range(considered):
            crowded = (kept & (between[:, k] > close[:, k, None])).any(1)
            kept[:, k] = ~crowded & (kept.sum(1) < LINKS)
        first = np.argsort(~kept, axis=1, kind="stable")[:, :LINKS]
        links = members[np.take_along_axis(found, first, 1)]
        out[rows, : links.shape[1]] = links
    return out


class ShardGraph:
    """A shard's layers, lowest first: ``members`` and their ``links`` per layer."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.unit = _unit(vectors)
        # The order of rows is random, so a layer is the front part of the one below.
        sizes = [len(vectors)]
        while sizes[-1] > LAYER_RATIO:
            sizes.append(-(-sizes[-1] // LAYER_RATIO))
        self.layers = layers or [self._both_ways(link_layer(self.unit, np.arange(n, dtype=np.int32))) for n in sizes]

    @staticmethod
    def _both_ways(links: np.ndarray) -> np.ndarray:
        """Links followed by as many incoming ones, so that every vector can be reached."""
        source = np.repeat(np.arange(len(links), dtype=np.int32), links.shape[1])
        target = links.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        back = np.full(links.shape, -1, np.int32)
        fits = place < links.shape[1]
        back[target[fits], place[fits]] = source[fits]
        return np.hstack([links, back])

    def search(self, query: np.ndarray) -> np.ndarray:
        """Rows near the unit vector ``query``, at most ``BEAM``, nearest first."""
        at = 0
        for links in reversed(self.layers[1:]):
            best = self.unit[at] @ query
            while True:
                near = links[at][links[at] >= 0]
                found = self.unit[near] @ query
                if not len(near) or found.max() <= best:
                    break
                at, best = int(near[found.argmax()]), found.max()
        links, seen = self.layers[0], np.zeros(len(self.unit), bool)
        rows, close, done = np.array([at]), self.unit[[at]] @ query, np.zeros(1, bool)
        seen[at] = True
        while not done.all():
            follow = np.flatnonzero(~done)[:FOLLOWED]
            done[follow] = True
            near = np.unique(links[rows[follow]])
            near = near[(near >= 0) & ~seen[near]]
            seen[near] = True
            rows, close = np.append(rows, near), np.append(close, self.unit[near] @ query)
            done = np.append(done, np.zeros(len(near), bool))
            order = np.argsort(-close, kind="stable")[:BEAM]
            rows, close, done = rows[order], close[order], done[order]
        return rows


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) without null ids and without vectors that are null, all zero or
    hold null or non-finite components."""
    good = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (
        table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
        .where(good & F.exists("vector", lambda x: x != 0))
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def build_index(vectors: DataFrame, keep: int, shard_rows: int = SHARD_ROWS) -> tuple[DataFrame, int]:
    """The written index, one row per shard with flat arrays, and the number of shards.

    ``vectors`` has id and vector.  Rows with equal vectors share one place in the
    graph, with the ``keep`` smallest ids.
    """
    number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = write_table(
        vectors.withColumn("number", number).where(F.col("number") <= keep)
        .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")),
        "distinct_vectors",
    )
    shards = max(1, -(-distinct.count() // shard_rows))

    def built(table: pa.Table) -> pa.Table:
        table = table.take(np.random.default_rng(0).permutation(len(table)))
        rows, ids = _matrix(table["vector"]), table["ids"].combine_chunks()
        graph = ShardGraph(rows)
        return pa.table({
            "shard": table["shard"][:1],
            "dimensions": pa.array([rows.shape[1]], pa.int32()),
            "vectors": [rows.astype("<f4").tobytes()],
            "id_offsets": [ids.offsets.to_numpy().astype("<i4").tobytes()],
            "ids": [ids.flatten().to_numpy().astype("<i8").tobytes()],
            "layers": [[layer.astype("<i4").tobytes() for layer in graph.layers]],
        })

    schema = "shard int, dimensions int, vectors binary, id_offsets binary, ids binary, layers array<binary>"
    # Vectors of different length can't be compared, so they never share a shard.
    shard = F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")
    keyed = distinct.withColumns({"shard": shard, "size": F.size("vector")})
    return write_table(keyed.groupBy("shard", "size").applyInArrow(built, schema), "graph_index"), shards


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, id, score): for each query its ``k`` nearest of ``vectors``.

    Both tables have id and vector, see ``usable_vectors``.  ``score`` is the cosine in
    double precision on the vectors as given; equal scores rank by id.  A row with
    the query's own id is no result.  Repeated queries count once; with fewer than
    ``k`` candidates all are returned.
    """
    index, shards = build_index(vectors, keep=k + 1, shard_rows=shard_rows)
    asked = queries.dropDuplicates(["id"]).withColumn("dimensions", F.size("vector"))
    blocks = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    asked = asked.withColumns({
        "block": F.pmod(F.xxhash64("id"), F.lit(blocks)), "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))),
    })
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    columns = {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}

    def searched(own: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(own) or not len(shard):
            return pa.table({c: pa.array([], t) for c, t in columns.items()})
        row = {c: shard[c][0].as_py() for c in shard.column_names}
        rows = np.frombuffer(row["vectors"], "<f4").reshape(-1, row["dimensions"])
        offsets, ids = np.frombuffer(row["id_offsets"], "<i4"), np.frombuffer(row["ids"], "<i8")
        layers = [np.frombuffer(layer, "<i4").reshape(-1, 2 * LINKS) for layer in row["layers"]]
        graph, out = ShardGraph(rows, layers), []
        given = _matrix(own["vector"])
        for query_id, query, unit in zip(own["id"].to_pylist(), given.astype(np.float64), _unit(given)):
            found = graph.search(unit)
            near = rows[found].astype(np.float64)
            score = near @ query / (np.linalg.norm(near, axis=1) * np.linalg.norm(query))
            each = [(-s, i) for n, s in zip(found, score.tolist()) for i in ids[offsets[n] : offsets[n + 1]].tolist()]
            out += [(query_id, i, -s) for s, i in sorted(x for x in each if x[1] != query_id)[:k]]
        return pa.table({c: pa.array([r[n] for r in out], t) for n, (c, t) in enumerate(columns.items())})

    keys = ["shard", "block", "dimensions"]
    found = asked.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInArrow(searched, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
