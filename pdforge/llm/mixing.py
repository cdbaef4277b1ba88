"""Mixing sources to target weights with hash thresholds.

Each document has a fixed hash, and a source contributes its documents below a
threshold, on top of whole repetitions.  Sums of words by source and hash bucket
locate the threshold: only the bucket in which the budget runs out is split
further, so no rows are sorted, and a larger budget always keeps what a smaller
one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pdforge.sources.sinks import write_table

# Bits of the hash that each refinement looks at.
STEP_BITS = 12


def word_count(text: str) -> F.Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_hash() -> F.Column:
    """The hash that decides about a document, from its id and text."""
    return F.xxhash64("doc_id", "text")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """(source, source_size, target): words wanted from each source.

    ``sizes`` has source and size.  Sources in code point order, null last, take
    the ``weights`` in turn and divide ``share`` times all words between them.  No
    target exceeds ``most`` times its source's words; what that cuts off goes to
    the others by weight.  Target = min(cap, level x weight), and the level follows
    from sums over the sources in the order in which they reach their caps.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row per source
    weighed = totals.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    ).withColumns({"cap": F.col("source_size") * F.lit(float(most)), "all": F.sum("source_size").over(everything) * share})
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.col("all") - full) / open_weight)
    fits = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    target = F.least("cap", F.coalesce(fits * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def mixture_plan(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> tuple[DataFrame, DataFrame]:
    """The plan (source, source_size, target, rounds, shift, cut) and the written
    table (doc_id, source, size, hash) behind it.

    A source gives each document ``rounds`` times, and once more if
    ``hash >> shift`` lies below ``cut``.  The document at the threshold is taken
    when that comes nearer to the target.
    """
    sizes = write_table(
        docs.select("doc_id", "source", word_count("text").alias("size"), document_hash().alias("hash")), "mixture_sizes"
    )
    targets = source_targets(sizes, weights, share, most)
    rounds = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = targets.withColumn("rounds", rounds.cast("long")).withColumns({
        "left": F.col("target") - F.col("rounds") * F.col("source_size"), "shift": F.lit(64), "cut": F.lit(0).cast("long"),
    })
    # ``cut`` is the bucket in which the budget runs out, of those of width 2 ** shift.
    plan, shift = write_table(plan, "mixture_plan"), 64
    while shift:
        narrow = max(0, shift - STEP_BITS)
        # A shift by 64 isn't defined; at first every row lies in the bucket.
        inside = F.lit(True) if shift == 64 else F.shiftright("hash", shift) == F.col("cut")
        known = plan.select(F.col("source").alias("_source"), "left", "cut")
        rows = sizes.join(known, F.col("source").eqNullSafe(F.col("_source")) & inside)
        buckets = rows.groupBy("source", "left", F.shiftright("hash", narrow).alias("bucket")).agg(
            F.sum("size").alias("words"), (F.min("hash") == F.max("hash")).alias("single")
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        at = (
            buckets.withColumn("upto", upto)
            .where("upto > left")
            .groupBy(F.col("source").alias("_source"))
            .agg(F.min_by(F.struct("bucket", "words", "upto", "single"), "bucket").alias("at"))
        )
        # Without such a bucket the budget covers all rows, which only rounding can bring about.
        found = plan.join(at, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target", "rounds",
            F.coalesce(F.col("left") - (F.col("at.upto") - F.col("at.words")), F.lit(0.0)).alias("left"),
            F.lit(narrow).alias("shift"), F.coalesce("at.bucket", F.lit((1 << 63) - 1)).alias("cut"),
            F.col("at.words").alias("words"), F.coalesce("at.single", F.lit(True)).alias("single"),
        )
        plan, shift = write_table(found, "mixture_plan"), narrow
        if plan.where("not single").isEmpty():
            break
    nearer = (F.col("left") * 2 > F.col("words")).cast("long")
    cut = F.when(F.col("words").isNull(), F.col("cut")).otherwise(F.col("cut") + nearer)
    # Whole rounds that meet the target leave nothing for a last one, not even texts without words.
    met = (F.col("source_size") > 0) & (F.col("target") == F.col("rounds") * F.col("source_size"))
    cut = F.when(met, F.lit(-(1 << 63))).otherwise(cut)
    return plan.select("source", "source_size", "target", "rounds", "shift", cut.alias("cut")), sizes


def with_copies(rows: DataFrame, plan: DataFrame, hashed: F.Column) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each."""
    shift = plan.select(F.max("shift")).first()[0] or 0
    known = plan.withColumnRenamed("source", "_source").drop("shift")
    below = (F.shiftright(hashed, shift) < F.col("cut")).cast("long")
    return (
        rows.join(known, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", F.col("rounds") + below)
        .drop("_source", "rounds", "cut")
    )


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as the mix takes it.

    A null text has no words; rows without a source form a source of their own.
    Rows equal in id and text are taken alike.  The same input gives the same mix.
    """
    plan, _ = mixture_plan(docs, weights, share, most)
    # The columns of ``docs`` travel in one, so none can clash with those of the plan.
    marked = docs.select(F.struct("*").alias("row"), "source", document_hash().alias("hash"))
    taken = with_copies(marked, plan, F.col("hash")).where("copies > 0")
    repeated = taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("row.*")
