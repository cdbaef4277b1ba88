"""Whether two models really differ: the difference of their Gini coefficients on the
same records, with an error that allows for the records of a loan going together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pdforge.operators.discrimination import cumulate_score_counts
from pdforge.operators.logit import Z_95
from pdforge.sources.sinks import write_table

# Records of a frequent score find their placement in so many parts of a join.
SPREAD = 16
PAIR = ["model_a", "model_b"]
# A pair of models has two sides: the scores of the first and those of the second.
SIDE = [*PAIR, "sign"]


def paired_records(records: DataFrame) -> DataFrame:
    """(model_a, model_b, id, time, outcome, pd_a, pd_b) for every pair of models that
    scored a loan-month with the same outcome.  Of a model's repeated scores the one
    with the greatest obs_id counts."""
    latest = records.groupBy("id", "time", "model_name").agg(F.max_by(F.struct("outcome", "pd"), "obs_id").alias("r"))
    scored = latest.groupBy("id", "time").agg(F.sort_array(F.collect_list(F.struct("model_name", "r.outcome", "r.pd"))).alias("a"))
    one = scored.select("id", "time", "a", F.explode("a").alias("x"))
    both = one.select("id", "time", "x", F.explode("a").alias("y")).where("x.model_name < y.model_name AND x.outcome = y.outcome")
    return both.select(
        F.col("x.model_name").alias("model_a"), F.col("y.model_name").alias("model_b"), "id", "time", "x.outcome",
        F.col("x.pd").alias("pd_a"), F.col("y.pd").alias("pd_b"),
    )


def score_placements(counts: DataFrame, frequent: Column) -> DataFrame:
    """Placement of every score among the records of its side, from the records with each
    outcome that have it (``pos`` and ``neg``).

    That is the share of the records with the other outcome that the score orders rightly
    against an event (``_event``) and against a non-event (``_other``); ties count one half.
    A ``frequent`` score has a row for each ``part`` of its records, any other a single one.
    """
    parts = F.when(frequent, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return cumulate_score_counts(counts, SIDE, "pd").select(
        *SIDE, "pd", F.try_divide(F.col("neg_before") + F.col("neg") / 2, "_N").alias("_event"),
        F.try_divide(F.col("_P") - F.col("pos_before") - F.col("pos") / 2, "_P").alias("_other"), F.explode(parts).alias("part"),
    )


def gini_differences(records: DataFrame, hot_rows: int = 10_000) -> DataFrame:
    """One row per pair of models with common records: the Gini of both, their difference
    and its confidence interval.  These are null without both outcomes or a second loan.

    Scores on more than ``hot_rows`` records, and on a thousandth of all, are spread over
    ``SPREAD`` parts of the join that looks up placements, so no task gets all their
    records.  There are fewer than a thousand of them.
    """
    pairs = write_table(paired_records(records), "paired_records")
    sides = pairs.select(*PAIR, "id", "time", "outcome", F.inline(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("pd_a").alias("pd")), F.struct(F.lit(-1).alias("sign"), F.col("pd_b").alias("pd"))
    )))
    counts = write_table(sides.groupBy(*SIDE, "pd").agg(
        F.count_if(F.col("outcome") == 1).alias("pos"), F.count_if(F.col("outcome") == 0).alias("neg")
    ), "score_counts")
    n = F.col("pos") + F.col("neg")
    frequent = n > max(hot_rows, (counts.agg(F.sum(n)).first()[0] or 0) // 1000)
    hot = counts.where(frequent).select(*SIDE, "pd", F.lit(True).alias("_hot"))
    own_part = F.when(F.col("_hot").isNotNull(), F.pmod(F.hash("id", "time"), F.lit(SPREAD))).otherwise(0)
    spread_out = sides.join(F.broadcast(hot), [*SIDE, "pd"], "left").withColumn("part", own_part)
    found = spread_out.join(score_placements(counts, frequent), [*SIDE, "pd", "part"])
    placement = F.when(F.col("outcome") == 1, F.col("_event")).otherwise(F.col("_other"))
    first, event = F.col("sign") == 1, F.col("outcome") == 1
    # Per loan: records, and placements in model a less those in model b, by outcome.
    loans = write_table(found.withColumn("_p", placement).groupBy(*PAIR, "id").agg(
        F.count_if(first & event).alias("events"), F.count_if(first & ~event).alias("others"),
        F.sum(F.when(event & first, F.col("_p")).otherwise(0.0)).alias("a"), F.sum(F.when(event & ~first, F.col("_p")).otherwise(0.0)).alias("b"),
        F.sum(F.when(~event, F.col("_p") * F.col("sign")).otherwise(0.0)).alias("rest"),
    ), "loan_placements")
    totals = loans.groupBy(*PAIR).agg(
        F.sum("events").alias("n_events"), F.sum("others").alias("n_others"), F.count(F.lit(1)).alias("n_loans"),
        F.sum("a").alias("_a"), F.sum("b").alias("_b"),
    )
    known = (F.col("n_events") > 0) & (F.col("n_others") > 0) & (F.col("n_loans") > 1)
    ginis = {f"gini_{k}": F.when(known, 2 * F.try_divide(f"_{k}", "n_events") - 1) for k in ("a", "b")}
    totals = totals.withColumns(ginis).withColumn("gini_diff", F.col("gini_a") - F.col("gini_b"))
    own = F.try_divide(2 * (F.col("a") - F.col("b")) - F.col("gini_diff") * F.col("events"), "n_events") + F.try_divide(
        2 * F.col("rest") - F.col("gini_diff") * F.col("others"), "n_others"
    )
    spread = loans.join(F.broadcast(totals), PAIR).groupBy(*PAIR).agg(F.sum(own * own).alias("_squares"))
    error = F.sqrt(F.try_divide("n_loans", F.col("n_loans") - 1) * F.col("_squares"))
    return totals.join(spread, PAIR).withColumn("std_error", F.when(known, error)).select(
        *PAIR, (F.col("n_events") + F.col("n_others")).alias("n"), "n_events", "n_loans", "gini_a", "gini_b", "gini_diff", "std_error",
        (F.col("gini_diff") - Z_95 * F.col("std_error")).alias("conf_low"), (F.col("gini_diff") + Z_95 * F.col("std_error")).alias("conf_high"),
    )
