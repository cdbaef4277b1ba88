"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles, so texts that share most shingles differ in few bits.  Linking all
fingerprints within ``max_distance`` bits uses the generalised pigeonhole
principle: the 64 bits are cut into partitions, each with its own threshold, so
that any close pair must agree (up to that threshold) in at least one partition.
Correlated bits share a partition, and a dynamic program over estimated
candidate counts chooses the thresholds.  Candidates meet in buckets, where the
exact bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdforge.llm.components import connected_components
from pdforge.sources.sinks import write_table

BITS = 64
HASH_SEED = 42
# Shingles hashed at a time, which bounds the memory of one very long text.
SHINGLES_AT_ONCE = 1 << 16
# A bucket with more fingerprints than this is compared in pairs of blocks.
BLOCK = 16_384
# Cost of sending one row to a bucket, in fingerprint comparisons.
ROW_COST = 60.0


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit number.

    Letters A-Z are lower-cased, words are separated by ASCII white space.  A
    text with fewer words than a shingle has one shingle, the whole sequence; a
    text without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total, ones = len(words) - width + 1, np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, SHINGLES_AT_ONCE):
        part = words[at : min(at + SHINGLES_AT_ONCE, total) + width - 1]
        hashes = [digest(b" ".join(s), HASH_SEED) for s in zip(*(part[k:] for k in range(width)))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, BITS)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_key, fingerprint) per row; ``text_key`` tells apart rows that
    share an id but not a text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(2)]
            signed = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(signed)], ["doc_id", "text_key", "fingerprint"]
            )

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        F.col("text").cast("binary").alias("text"),
    )
    return rows.mapInArrow(hashed, "doc_id long, text_key long, fingerprint long")


def bit_counts(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both set."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy())
            bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            rows, both = rows + len(values), both + bits.T @ bits
        if rows:
            counts = np.append(both.ravel(), rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(counts))), pa.array(counts)], ["cell", "n"])

    cells = fingerprints.select("fingerprint").mapInArrow(summed, "cell long, n long")
    sums = {r.cell: r.n for r in cells.groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    both = np.array([sums.get(k, 0) for k in range(BITS * BITS)], float).reshape(BITS, BITS)
    return sums.get(BITS * BITS, 0), both


def group_bits(total: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """Cut the bits into ``groups`` sets of near equal size, correlated bits together."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, out = list(range(BITS)), []
    for k in range(groups):
        size = (BITS - sum(map(len, out))) // (groups - k)
        own = [left.pop(0)]
        while len(own) < size:
            best = max(left, key=lambda b: related[b, own].mean())
            left.remove(best)
            own.append(best)
        out.append(sorted(own))
    return out


def plan_partitions(total: int, both: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """Partitions of the bits with their thresholds, cheapest by estimate.

    A pair within ``max_distance`` bits lies within the threshold of at least one
    partition whenever the sum of (threshold + 1) exceeds ``max_distance``.  For
    each number of partitions a dynamic program deals those ``max_distance + 1``
    units out; a partition without units is not probed.
    """
    share = np.diag(both) / max(total, 1)
    same = share**2 + (1 - share) ** 2
    need, best = max_distance + 1, (float("inf"), [])
    for groups in range(1 if max_distance == 0 else 2, need + 1):
        parts = group_bits(total, both, groups)

        def cost(part: list[int], units: int) -> float:
            if not units:
                return 0.0
            ball = sum(comb(len(part), e) for e in range(units))
            return ROW_COST * total * ball + ball**2 * total**2 / 2 * float(np.prod(same[part]))

        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            options: dict[int, tuple[float, list[int]]] = {}
            for used, (spent, dealt) in plans.items():
                for units in range(min(need - used, 3) + 1):
                    option = (spent + cost(part, units), [*dealt, units - 1])
                    options[used + units] = min(options.get(used + units, option), option)
            plans = options
        if need in plans and plans[need][0] < best[0]:
            best = (plans[need][0], [(p, t) for p, t in zip(parts, plans[need][1]) if t >= 0])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _buckets(fingerprints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """(bucket, fingerprint): every probe of every fingerprint.  Crowded buckets are
    split into blocks, and each pair of blocks gets a bucket of its own."""
    probes = []
    for k, (bits, threshold) in enumerate(plan):
        mask = sum(1 << b for b in bits)
        for flips in (f for e in range(threshold + 1) for f in combinations(bits, e)):
            value = F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
            probes.append(F.xxhash64(F.lit(k), value.bitwiseXOR(F.lit(_signed(sum(1 << b for b in flips))))))
    probed = fingerprints.select("fingerprint", F.explode(F.array(*probes)).alias("bucket"))
    crowded = probed.groupBy("bucket").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1))
    return (
        probed.join(crowded, "bucket", "left")
        .select("bucket", "fingerprint", blocks.alias("blocks"))
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select(
            F.when(F.col("blocks") == 1, F.col("bucket"))
            .otherwise(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
            .alias("bucket"),
            "fingerprint",
        )
    )


def spanning_links(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links within ``max_distance`` bits that connect whatever such links connect,
    at most one per value: each value found is compared only with values not yet
    reached."""
    links, left = [], values
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.bitwise_count(left ^ at) <= max_distance
            if near.any():
                found = left[near]
                links += [(at, f) for f in found]
                frontier.extend(found)
                left = left[~near]
    return links


def _links_of_sorted(bucket: np.ndarray, values: np.ndarray, max_distance: int, small: int = 32) -> np.ndarray:
    """Links inside each run of equal ``bucket`` values, as rows (a, b)."""
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    sizes = np.diff(np.append(starts, len(bucket)))
    out = []
    few = np.repeat(sizes <= small, sizes)
    near_bucket, near_values = bucket[few], values[few]
    for step in range(1, min(small, int(sizes.max(initial=1)))):
        a, b = near_values[:-step], near_values[step:]
        hit = (near_bucket[:-step] == near_bucket[step:]) & (np.bitwise_count(a ^ b) <= max_distance)
        out.append(np.stack([a[hit], b[hit]], 1))
    for k in np.flatnonzero(sizes > small):
        found = spanning_links(np.unique(values[starts[k] : starts[k] + sizes[k]]), max_distance)
        out.append(np.array(found, np.uint64).reshape(-1, 2))
    return np.concatenate(out) if out else np.empty((0, 2), np.uint64)


def close_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints within ``max_distance`` bits.

    Input: one column ``fingerprint`` of distinct values.  The links connect
    exactly the values that all such pairs connect, but a crowded bucket yields
    a spanning forest and not all its pairs.
    """
    total, both = bit_counts(fingerprints)
    plan = plan_partitions(total, both, max_distance)

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(bucket: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            pairs = _links_of_sorted(bucket, values, max_distance)
            pairs = np.sort(pairs[pairs[:, 0] != pairs[:, 1]].view(np.int64), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        held_bucket, held_values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            held_bucket = np.append(held_bucket, batch.column(0).to_numpy())
            held_values = np.append(held_values, batch.column(1).to_numpy().view(np.uint64))
            if not len(held_bucket):
                continue
            whole = int(np.searchsorted(held_bucket, held_bucket[-1]))  # the last bucket may go on
            if whole:
                yield batch_of(held_bucket[:whole], held_values[:whole])
                held_bucket, held_values = held_bucket[whole:], held_values[whole:]
        if len(held_bucket):
            yield batch_of(held_bucket, held_values)

    return (
        _buckets(fingerprints, plan)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(linked, "a long, b long")
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, text_key, fingerprint, component_id) for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest doc_id reachable over such links, the
    own one included.  A null text counts as empty, and all empty texts form one
    group.  Rows without a doc_id stay, and a group of only such rows has a null
    ``component_id``.  Repeated rows stay repeated; an empty table gives an empty
    result; columns other than ``doc_id`` and ``text`` are not read.
    """
    hashed = write_table(with_fingerprints(docs, shingle_words), "simhash_fingerprints")
    distinct = write_table(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash_distinct"
    )
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return hashed.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id,
    with all columns of ``docs``.  Rows that repeat both id and text count as one
    document; rows without an id come last."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    # Groups without any id share a null component, so the fingerprint tells them apart.
    by = ["component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("alone")]
    kept = groups.groupBy(*by).agg(first).select(
        F.coalesce("first.doc_id", F.lit(0)).alias("_id"), F.col("first.text_key").alias("_text"), F.col("first.no_id").alias("_none")
    )
    keyed = docs.withColumns({
        "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        "_text": F.xxhash64("text"),
        "_none": F.col("doc_id").isNull(),
    })
    keys = ["_id", "_text", "_none"]
    return keyed.join(kept, keys, "left_semi").dropDuplicates(keys).drop(*keys)
