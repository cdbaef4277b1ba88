"""Default curves, scorecard back-tests and walk-forward fits."""

import numpy as np
import pytest
from pdforge.operators.vintages import walk_forward


def newton(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x.T * (p * (1 - p))) @ x, x.T @ (y - p))
    return beta


def test_walk_forward_learns_from_earlier_vintages_only(spark):
    rng = np.random.default_rng(5)
    vintage, a = np.repeat([3, 4, 7, 9], 150), rng.integers(0, 4, 600) / 2
    b = np.where(vintage == 3, 1.0, rng.integers(0, 3, 600))  # constant in the first vintage
    y = (rng.random(600) < 1 / (1 + np.exp(2 - a - 0.5 * b))).astype(int)
    rows = list(zip(vintage.tolist(), a.tolist(), b.tolist(), y.tolist()))
    got = {r.orig_time: r for r in walk_forward(spark.createDataFrame(rows, "orig_time int, a double, b double, TARGET int"), ["a", "b"]).collect()}
    assert set(got) == {4, 7, 9}
    for v, r in got.items():
        old, new = vintage < v, vintage == v
        x = np.column_stack([np.ones(600), a] + ([b] if v > 4 else []))
        p = 1 / (1 + np.exp(-x @ newton(x[old], y[old])))
        diff = np.sign(np.round(p[new & (y == 1)][:, None] - p[new & (y == 0)][None, :], 9))
        assert (r.n_train, r.n_test, r.n_events) == (old.sum(), 150, y[new].sum())
        assert r.mean_pd == pytest.approx(p[new].mean(), abs=1e-8) and r.gini == pytest.approx(diff.mean(), abs=1e-8)


def test_walk_forward_without_a_fit(spark):
    """No events so far, then two features that say the same."""
    rows = [(1, float(k % 2), 0) for k in range(20)] + [(2, float(k % 2), int(k % 3 == 0)) for k in range(30)] + [(3, 1.0, 1)]
    df = spark.createDataFrame(rows, "orig_time int, a double, TARGET int").selectExpr("*", "1 - a AS b")
    assert [(r.orig_time, r.n_train, r.mean_pd, r.gini) for r in walk_forward(df, ["a", "b"]).collect()] == [(2, 20, None, None), (3, 50, None, None)]
    assert walk_forward(df.where("orig_time = 1"), ["a"]).isEmpty()
