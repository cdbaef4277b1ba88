"""Histograms of pairs and periods against plain loops over made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from pdforge.operators.densities import density_histograms, pair_densities
from pdforge.plans import profile
from pdforge.sources.panel import PANEL_COLUMNS, PANEL_TYPES

COLUMNS = {"whole": "int", "skewed": "double", "equal": "double", "none": "double"}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    odd = [None, float("nan"), float("inf"), -float("inf")]
    return [
        (rng.choice([None, 1, 2, 7]), rng.choice([*odd, rng.random() ** 4, 0.5, 0.5]), rng.choice([None, 3.25, 3.25]), None) for _ in range(700)
    ]


def finite(v):
    return v is not None and math.isfinite(v)


def test_every_pair_of_columns(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in COLUMNS.items())).repartition(5)
    got = {tuple(r)[:4]: (r.x_left, r.y_left, r.n) for r in pair_densities(df, list(COLUMNS), bins=8).collect()}
    want = {}
    for i, x in enumerate(COLUMNS):
        for j, y in list(enumerate(COLUMNS))[i:]:
            kept = [(float(r[i]), float(r[j])) for r in rows if finite(r[i]) and finite(r[j])]
            starts = []
            for values in zip(*kept):
                a, b = min(values), max(values)
                a, b = (a - 0.5, b + 0.5) if a == b else (a, b)
                starts.append([a + k * ((b - a) / 8) for k in range(8)])
            cells = Counter(tuple(sum(s <= v for s in own) for own, v in zip(starts, pair)) for pair in kept)
            want |= {(x, y, *cell): (starts[0][cell[0] - 1], starts[1][cell[1] - 1], n) for cell, n in cells.items()}
    assert got == want


def test_two_samples_on_shared_edges(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in COLUMNS.items()))
    expected, actual = df.where("whole = 1"), df.where("whole = 2")
    got = density_histograms(expected, actual, ["skewed", "equal", "none"], bins=5).toPandas()
    assert set(got.column_name) == {"skewed"}
    e, a = (np.array([r[1] for r in rows if r[0] == k and finite(r[1])]) for k in (1, 2))
    edges = np.unique(np.quantile(e, [0, 0.2, 0.4, 0.6, 0.8, 1]))
    np.testing.assert_allclose([*got.bin_left, got.bin_right.iloc[-1]], edges)
    for sample, column, density in ((e, "n_expected", "e_density"), (a, "n_actual", "a_density")):
        assert got[column].tolist() == np.histogram(sample, edges)[0].tolist()
        np.testing.assert_allclose(got[density], np.histogram(sample, edges, density=True)[0])
    assert got.bin_label[0] == f"{edges[0]:.1f}–{edges[1]:.1f}"
    assert density_histograms(expected, actual.limit(0), ["skewed"]).where("a_density IS NOT NULL").count() == 0
    assert density_histograms(expected.limit(0), actual, ["skewed"]).count() == 0


def test_matrix_holds_the_single_pair(spark, sf001):
    matrix = profile.pair_density_matrix(spark, sf001)
    single = profile.scatter_density_2d(spark, sf001).select("x_bin", "y_bin", "n")
    pair = matrix.where("x = 'hpi_time' AND y = 'gdp_time'").select("x_bin", "y_bin", "n")
    assert pair.exceptAll(single).count() == single.exceptAll(pair).count() == 0 < pair.count()
    totals = {(r.x, r.y): r.n for r in matrix.groupBy("x", "y").sum("n").withColumnRenamed("sum(n)", "n").collect()}
    pairs = {(r.x, r.y): r.n_pairs for r in profile.pearson_matrix(spark, sf001).collect()}
    assert len(totals) == 190 and all(pairs[key] == n for key, n in totals.items())


def test_density_of_a_period_adds_up_to_one(spark, sf01):
    found = profile.period_density_histograms(spark, sf01).toPandas()
    assert found.column_name.nunique() > 5
    for _, own in found.groupby("column_name"):
        width = own.bin_right - own.bin_left
        assert (own.e_density * width).sum() == pytest.approx(1) and (own.a_density * width).sum() == pytest.approx(1)


def test_periods_are_picked_before_the_panel_is_kept(spark, tmp_path, monkeypatch):
    """Restated, repeated and incomplete loan-months, and those of other periods."""
    usual = dict(orig_time=20, sample="public", FICO_orig_time=700.0, default_time=0, interest_rate_time=5.0, reported_at="2020-05-01")
    rows = [dict(usual, id=k, time=t, LTV_time=50.0 + k * (t - 24)) for t in (24, 25, 26, 27) for k in range(20)]
    rows += [dict(rows[25], LTV_time=69.0, reported_at="2020-05-02")] * 2  # loan 5 in period 25
    rows += [dict(usual, id=k, time=25, LTV_time=v) for k, v in ((90, None), (91, math.nan))]
    rows += [dict(usual, id=92, time=25, LTV_time=60.0, sample="private"), dict(usual, id=93, time=25, LTV_time=60.0, default_time=None)]
    schema = ", ".join(f"{c} {'string' if c == 'reported_at' else PANEL_TYPES[c]}" for c in PANEL_COLUMNS)
    df = spark.createDataFrame([tuple(r.get(c) for c in PANEL_COLUMNS) for r in rows], schema)
    df.withColumn("reported_at", df.reported_at.cast("timestamp")).write.parquet(str(tmp_path / "loan_months.parquet"))

    plans = []

    def compared(expected, actual, columns):
        plans.append(expected._jdf.queryExecution().executedPlan().toString())
        return density_histograms(expected, actual, columns)

    monkeypatch.setattr(profile, "density_histograms", compared)
    found = profile.period_density_histograms(spark, str(tmp_path)).toPandas()
    assert set(found.column_name) == {"LTV_time"}
    e = np.array([69.0 if k == 5 else 50.0 + k for k in range(20)])
    edges = np.unique(np.quantile(e, np.arange(11) / 10))
    np.testing.assert_allclose([*found.bin_left, found.bin_right.iloc[-1]], edges)
    assert found.n_expected.tolist() == np.histogram(e, edges)[0].tolist()
    assert found.n_actual.tolist() == np.histogram(50.0 + 2 * np.arange(20), edges)[0].tolist()
    scan = next(line for line in plans[0].splitlines() if "FileScan" in line)
    assert "In(time, [25,26])" in scan.split("PushedFilters")[1] and "balance_orig_time" in scan and "payoff_time" not in scan
