"""Operators on small tables with hand-computed values and known identities."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pdforge.operators import calibration, collinearity, discrimination, folds, label, logit, order_stats, profile
from pdforge.plans.profile import exact_quantiles
from pdforge.sources.panel import PANEL_COLUMNS, PANEL_TYPES, current_panel, read_loan_months
from pdforge.sources.sinks import write_table


def panel_rows(spark, rows):
    """Loan-months from partial rows; the reporting time is given as a day of May 2020."""
    full = [tuple({"sample": "public", **r}.get(c) for c in PANEL_COLUMNS[:-1]) + (f"2020-05-{r['day']:02d}",) for r in rows]
    schema = ", ".join(f"{c} {PANEL_TYPES[c]}" for c in PANEL_COLUMNS[:-1]) + ", reported_at string"
    return spark.createDataFrame(full, schema).withColumn("reported_at", F.to_timestamp("reported_at"))


def test_current_panel_takes_the_latest_report(spark):
    rows = [
        dict(id=1, time=3, orig_time=1, LTV_time=80.0, status_time=1, day=1),
        dict(id=1, time=3, orig_time=1, LTV_time=None, status_time=0, day=2),
        dict(id=1, time=3, orig_time=1, LTV_time=None, status_time=0, day=2),
        dict(id=1, time=4, orig_time=1, LTV_time=float("nan"), status_time=0, day=1),
    ]
    got = {r.time: (r.LTV_time, r.status_time) for r in current_panel(panel_rows(spark, rows)).collect()}
    assert got == {3: (None, 0), 4: (None, 0)}


def test_vintage_is_constant_within_a_loan(spark, sf001, odd):
    """The early vintage filter of the panel rests on this."""
    for folder in (sf001, odd):
        vintages = read_loan_months(spark, folder).groupBy("id").agg(F.count_distinct("orig_time").alias("n"))
        assert vintages.where("n > 1").isEmpty()


def test_empty_partitioned_table_keeps_its_schema(spark):
    empty = spark.createDataFrame([], "a int, b string")
    assert write_table(empty, "nothing", partition_by=["b"]).columns == ["a", "b"]


def test_label_over_the_horizon(spark):
    """Default within twelve periods, later default, survival, and too short a view."""
    ends = {1: (10, 1), 2: (20, 1), 3: (20, 0), 4: (5, 0)}
    rows = [
        dict(id=i, time=t, orig_time=25, status_time=status if t == end else 0, day=1)
        for i, (end, status) in ends.items() for t in range(1, end + 1)
    ]
    got = {r.id: r.TARGET for r in label.label_12m(panel_rows(spark, rows)).where("time = 1").collect()}
    assert {i: got.get(i) for i in ends} == {1: 1, 2: 0, 3: 0, 4: None}


def test_columns_without_values(spark, tmp_path):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (4.0, None)], "x double, y double")
    r = {(a.x, a.y): (a.n_pairs, a.r) for a in profile.pearson_matrix(df, ["x", "y"]).collect()}
    assert r[("x", "x")] == (3, pytest.approx(1.0)) and r[("x", "y")] == (0, None) and r[("y", "y")] == (0, None)
    rows = [(q.column_name, q.p, q.value) for q in profile.approx_quantiles(df, ["x", "y"], [0.0, 1.0]).collect()]
    assert sorted(rows, key=repr) == [("x", 0.0, 1.0), ("x", 1.0, 4.0), ("y", 0.0, None), ("y", 1.0, None)]
    panel_rows(spark, [dict(id=1, time=1, orig_time=1, day=1)]).write.parquet(os.path.join(tmp_path, "loan_months.parquet"))
    got = {(q.column_name, q.p): q.value for q in exact_quantiles(spark, str(tmp_path)).collect()}
    assert got[("LTV_time", 0.5)] is None and got[("id", 0.5)] == 1.0


@pytest.mark.parametrize("scale", [1.0, 1e-9])
def test_approximate_auc_at_any_scale(spark, scale):
    rng = np.random.default_rng(3)
    score, event = rng.random(20_000) ** 3, rng.random(20_000)
    event = (event < score).astype(int)
    order = np.argsort(np.argsort(score)) + 1
    n1 = event.sum()
    want = (order[event == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * (len(event) - n1))
    df = spark.createDataFrame([("m", float(s * scale), int(e)) for s, e in zip(score, event)], "m string, pd double, y int")
    assert abs(discrimination.approx_auc(df, ["m"], "pd", "y").first().auc_approx - want) < 0.001


def fit_one(spark, rows):
    table = logit.binomial_table(spark.createDataFrame(rows, "x double, y int"), ["x"], "y")
    return logit.fit_many(table, ["x"], [logit.Spec("m", ["x"])])[0]


def test_logit_slope_of_a_binary_predictor(spark):
    rows = [(0.0, 1)] * 10 + [(0.0, 0)] * 30 + [(1.0, 1)] * 30 + [(1.0, 0)] * 20
    fit = fit_one(spark, rows)
    assert fit.converged
    assert fit.beta["const"] == pytest.approx(np.log(10 / 30)) and fit.beta["x"] == pytest.approx(np.log(30 / 20) - np.log(10 / 30))


@pytest.mark.parametrize("zeros", [(0, 40), (10, 30)])
def test_separated_data_have_no_fit(spark, zeros):
    events, others = zeros
    assert not fit_one(spark, [(0.0, 1)] * events + [(0.0, 0)] * others + [(1.0, 1)] * 25).converged


def test_vif_against_least_squares(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3))
    x[:, 2] += x[:, 0]
    df = spark.createDataFrame(x.tolist(), ["a", "b", "c"])
    got = collinearity.vif_from_gram(collinearity.gram(df, ["a", "b", "c"]))
    for k in range(3):
        others = np.delete(x, k, 1)
        rest = x[:, k] - others @ np.linalg.lstsq(others, x[:, k], rcond=None)[0]
        assert got[k] == pytest.approx((x[:, k] ** 2).sum() / (rest**2).sum())


def test_group_folds_follow_the_greedy_rule(spark):
    sizes = np.random.default_rng(2).integers(1, 12, 60).tolist()
    rows = [(g,) for g, n in enumerate(sizes) for _ in range(n)]
    loads, want = [0] * 4, {}
    for g in sorted(range(60), key=lambda g: (-sizes[g], g)):
        fold = loads.index(min(loads))
        want[g], loads[fold] = fold, loads[fold] + sizes[g]
    got = folds.group_kfold(spark.createDataFrame(rows, "id long"), "id", 4).collect()
    assert {r.id: r.fold for r in got} == want


def test_calibration_counts_every_row(spark):
    df = spark.createDataFrame([("m", k / 20, int(k % 4 == 0)) for k in range(20)], "m string, pd double, y int")
    bins = calibration.calibration_table(df, ["m"], "pd", "y").collect()
    assert len(bins) == 10 and all(b.n == 2 for b in bins) and sum(b.events for b in bins) == 5


def test_large_groups_are_split_without_changing_sums_or_tops(spark):
    """Limits of a few rows send the groups through every splitting step."""
    values = {"a": list(range(0, 300, 3)), "b": [5, 1], "c": list(range(40))}
    df = spark.createDataFrame([(g, v, v % 7) for g, vs in values.items() for v in vs], "g string, v int, w int")
    for descending in (False, True):
        for r in order_stats.prefix_sums(df, ["g"], "v", ["w"], descending, bucket_rows=9).collect():
            assert r.w_before == sum(v % 7 for v in values[r.g] if (v > r.v if descending else v < r.v))
    got = {(r.g, r["rank"]): r.v for r in order_stats.top_k(df, ["g"], [F.col("v").desc()], 3, group_rows=2).collect()}
    assert got == {(g, k + 1): v for g, vs in values.items() for k, v in enumerate(sorted(vs, reverse=True)[:3])}
