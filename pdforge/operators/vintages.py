"""How vintages (loans of one origination period) perform: cumulative default curves
and models tested on the vintage after those they learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pdforge.operators.discrimination import auc_of_score_counts
from pdforge.operators.label import DEFAULT_STATUS
from pdforge.operators.logit import Spec, binomial_table, fit_many, has_unique_maximum, held_out_scores

WALK_FORWARD_SCHEMA = (
    "orig_time int, n_train bigint, n_test bigint, n_events bigint, default_rate double, mean_pd double, gini double"
)


def default_curves(panel: DataFrame) -> DataFrame:
    """Per vintage and loan age: loans, loans seen, new and cumulative defaults.

    A loan defaults once, at its first row with the default status.  Loans that left
    the panel still count in ``n_loans``.  The per-loan window keeps the panel's
    partitioning by id; what follows has one row per vintage and age.
    """
    loan, vintage = Window.partitionBy("id", "orig_time"), Window.partitionBy("orig_time")
    rows = panel.select("id", "orig_time", (F.col("time") - F.col("orig_time")).alias("age"), "status_time")
    marked = rows.select(
        "orig_time", "age", (F.col("age") == F.min("age").over(loan)).alias("_first"),
        F.min(F.when(F.col("status_time") == DEFAULT_STATUS, F.col("age"))).over(loan).alias("_default_age"),
    )
    ages = marked.groupBy("orig_time", "age").agg(
        F.count_if("_first").alias("_entries"), F.count("*").alias("n_observed"),
        F.count_if(F.col("age") == F.col("_default_age")).alias("n_new_defaults"),
    )
    return ages.select(
        "orig_time", "age", F.sum("_entries").over(vintage).alias("n_loans"), "n_observed", "n_new_defaults",
        F.sum("n_new_defaults").over(vintage.orderBy("age")).alias("n_defaults"),
    ).withColumn("default_rate", F.col("n_defaults") / F.col("n_loans"))


def walk_forward(rows: DataFrame, features: list[str], label: str = "TARGET") -> DataFrame:
    """Per vintage with an earlier one: an unpenalised logit of all earlier vintages,
    judged on this one.

    Features constant over the earlier vintages are left out.  ``mean_pd`` and ``gini``
    are null where the fit has no unique finite maximum.  Rows are merged per vintage
    and feature values first, and all vintages are fitted in the same passes.
    """
    spark = rows.sparkSession
    table = binomial_table(rows, features, label, ["orig_time"]).persist()
    ranges = [e for f in features for e in (F.min(f).alias(f"lo_{f}"), F.max(f).alias(f"hi_{f}"))]
    vintages = table.groupBy("orig_time").agg(F.sum("_n").alias("n"), F.sum("_y").alias("y"), *ranges).orderBy("orig_time").collect()
    specs, n_train = [], {}
    for k, v in enumerate(vintages[1:], start=1):
        earlier = vintages[:k]
        varying = [f for f in features if min(e[f"lo_{f}"] for e in earlier) < max(e[f"hi_{f}"] for e in earlier)]
        specs.append(Spec(v.orig_time, varying, holdout=v.orig_time, earlier_only=True))
        n_train[v.orig_time] = int(sum(e.n for e in earlier))
    fits = [f for f in fit_many(table, features, specs, part_col="orig_time") if has_unique_maximum(f)] if specs else []
    quality = {}
    if fits:
        scores = held_out_scores(table, features, fits, "orig_time").persist()
        gini = {r["_m"]: r.gini for r in auc_of_score_counts(scores, ["_m"], "_eta").collect()}
        p = 1 / (1 + F.exp(-F.col("_eta")))
        for r in scores.groupBy("_m").agg((F.sum((F.col("pos") + F.col("neg")) * p) / F.sum(F.col("pos") + F.col("neg"))).alias("pd")).collect():
            quality[fits[r["_m"]].spec.name] = (r.pd, gini[r["_m"]])
        scores.unpersist()
    table.unpersist()
    out = [
        (v.orig_time, n_train[v.orig_time], int(v.n), int(v.y), v.y / v.n, *quality.get(v.orig_time, (None, None)))
        for v in vintages[1:]
    ]
    return spark.createDataFrame(out, WALK_FORWARD_SCHEMA)
