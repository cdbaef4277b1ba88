"""Penalised logistic fits: optimality of single steps and of whole fits, and the choice
of the penalty, against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from pdforge.operators.logit import CONST, Fit, Spec, fit_many, held_out_aucs, in_blocks, newton_steps

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def data():
    """600 rows in five folds; ``d`` repeats ``a``, so only a penalty makes the fit unique."""
    rng = np.random.default_rng(3)
    x = rng.integers(-2, 3, (600, 4)) / 2.0
    x[:, 3] = x[:, 0]
    y = rng.random(600) < 1 / (1 + np.exp(1.5 - 1.2 * x[:, 0] + 0.4 * x[:, 1]))
    return x, y.astype(float), rng.integers(0, 5, 600)


@pytest.fixture(scope="module")
def table(spark, data):
    x, y, fold = data
    rows = [(int(f), 1.0, float(e), *map(float, r)) for r, e, f in zip(x, y, fold)]
    return spark.createDataFrame(rows, "fold int, _n double, _y double, " + ", ".join(f"{f} double" for f in FEATURES)).persist()


def excess_slope(x: np.ndarray, y: np.ndarray, beta: dict[str, float], l1: float, l2: float) -> float:
    """How far the coefficients are from the conditions that hold at the optimum alone."""
    b = np.array([beta[CONST], *(beta[f] for f in FEATURES)])
    wide = np.column_stack([np.ones(len(x)), x])
    penalised = np.arange(len(b)) > 0
    slope = wide.T @ (1 / (1 + np.exp(-wide @ b)) - y) + l2 * b * penalised
    at_zero = np.maximum(np.abs(slope) - l1, 0)
    return float(np.where(penalised & (b == 0), at_zero, np.abs(slope + l1 * np.sign(b) * penalised)).max())


def test_steps_reach_the_optimum_of_every_model():
    rng = np.random.default_rng(0)
    models, k = 120, 9
    x = rng.standard_normal((models, 30, k))
    x[::5, :, 4] = x[::5, :, 3]
    h = np.einsum("mni,mnj->mij", x, x)
    g = np.einsum("mij,mj->mi", h, rng.standard_normal((models, k)))
    b = rng.standard_normal((models, k)) * (rng.random((models, k)) < 0.5)
    used = np.ones((models, k), bool)
    used[::7, 5] = False
    b[~used] = 0
    l1, l2 = rng.choice([0.1, 10, 300], models), rng.choice([0, 1.0, 50], models)
    l1[1::4], l2[1::4] = 0, 1
    new = b + newton_steps(g, h, b, used, l1, l2)
    penalised = np.arange(k) > 0
    slope = g + np.einsum("mij,mj->mi", h, new - b) + l2[:, None] * new * penalised
    limit = l1[:, None] * penalised
    excess = np.where(new == 0, np.maximum(np.abs(slope) - limit, 0), np.abs(slope + limit * np.sign(new)))
    assert excess[used].max() < 1e-6 and not new[~used].any()


@pytest.mark.parametrize("l1, l2", [(3.0, 0.0), (40.0, 0.0), (0.0, 5.0), (2.0, 6.0), (1e6, 0.0)])
def test_fits_are_optimal(data, table, l1, l2):
    x, y, fold = data
    specs = [Spec("all", FEATURES, l1, l2), Spec("fold", FEATURES, l1, l2, holdout=2), Spec("after", FEATURES, l1 / 3, l2, follows="all")]
    for fit, rows in zip(fit_many(table, FEATURES, specs, part_col="fold"), (fold >= 0, fold != 2, fold >= 0)):
        assert fit.converged
        assert excess_slope(x[rows], y[rows], fit.beta, fit.spec.l1, l2) < 1e-5


def area_under_curve(score: np.ndarray, y: np.ndarray) -> float:
    differences = score[y == 1][:, None] - score[y == 0]
    return float((differences > 0).mean() + (differences == 0).mean() / 2)


@pytest.mark.parametrize("scores_per_task", [7, 1000])
def test_held_out_areas_are_exact_however_the_scores_are_cut(data, table, scores_per_task):
    """``a`` alone has a coefficient in the first models, so most of their scores are tied."""
    x, y, fold = data
    slopes = [(1.0, 0.0), (-1.0, 0.0), (0.3, 0.7)]
    fits = [Fit(Spec((i, f), FEATURES, holdout=f), {CONST: -1.0, "a": a, "b": b, "c": 0.0, "d": 0.0}, np.eye(5), 0.0, 0.0, True, 1)
            for i, (a, b) in enumerate(slopes) for f in range(5)]
    got = held_out_aucs(in_blocks(table, FEATURES, "fold"), fits, scores_per_task)
    want = [area_under_curve((-1 + a * x[fold == f, 0] + b * x[fold == f, 1]).round(12), y[fold == f]) for a, b in slopes for f in range(5)]
    np.testing.assert_allclose(got, want, rtol=1e-12)
