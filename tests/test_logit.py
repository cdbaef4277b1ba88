"""Fits and their loan-clustered errors against plain NumPy."""

import numpy as np
import pytest

from pdforge.operators import logit


def test_fits_and_clustered_errors(spark):
    rng = np.random.default_rng(11)
    loans, x = np.sort(rng.integers(0, 90, 1500)) + 5 * 10**15, rng.integers(0, 4, (1500, 2)) / 2
    y = (rng.random(1500) < 1 / (1 + np.exp(1 - x[:, 0] + 0.5 * x[:, 1]))).astype(int)
    df = spark.createDataFrame([(int(g), *map(float, v), int(t)) for g, v, t in zip(loans, x, y)], "id long, a double, b double, y int")
    table = logit.binomial_table(df, ["a", "b"], "y", ["id"])
    specs = [logit.Spec("both", ["a", "b"]), logit.Spec("b", ["b"])]
    fits = logit.fit_many(table, ["a", "b"], specs)
    meats, clusters = logit.cluster_meat(table, ["a", "b"], fits)
    assert clusters == len(set(loans))
    for fit, meat, columns in zip(fits, meats, ([0, 1], [1])):
        design, beta = np.column_stack([np.ones(1500), x[:, columns]]), np.zeros(len(columns) + 1)
        for _ in range(30):
            p = 1 / (1 + np.exp(-design @ beta))
            bread = np.linalg.inv((design.T * (p * (1 - p))) @ design)
            beta += bread @ design.T @ (y - p)
        scores = np.array([(design * (y - p)[:, None])[loans == g].sum(0) for g in set(loans)])
        want = bread @ scores.T @ scores @ bread * clusters / (clusters - 1) * 1499 / (1500 - len(beta))
        assert fit.converged and [fit.beta[t] for t in fit.terms] == pytest.approx(beta.tolist(), abs=1e-8)
        assert logit.cluster_robust_covariance(fit, meat, clusters) == pytest.approx(want, rel=1e-6)
