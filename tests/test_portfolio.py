"""Model differences and the monthly run against plain loops."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pdforge.operators.model_differences import SPREAD, gini_differences, score_placements


def test_gini_differences(spark):
    rng = random.Random(2)
    rows, number = [], 0
    for loan in range(70):
        for time in range(rng.randrange(1, 5)):
            outcome = int(rng.random() < 0.3)
            for model in "abc":
                for _ in range(rng.choice([0, 1, 1, 1, 2])):
                    number += 1
                    seen = outcome if model != "c" or rng.random() < 0.95 else 1 - outcome
                    rows.append((number, model, loan, time, round(rng.random() * 0.2 + outcome * 0.1 * (model == "a"), 2), seen))
    rows += [(number + 1, "d", 1, 0, 0.5, 1), (number + 2, "e", 1, 0, 0.4, 1)]  # one common record: nothing to compare
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "obs_id long, model_name string, id long, time int, pd double, outcome int")
    got = {(r.model_a, r.model_b): r for r in gini_differences(df).collect()}
    latest = {(m, i, t): (y, p) for _, m, i, t, p, y in sorted(rows)}
    for a, b in combinations("abcde", 2):
        kept = [(i, y, p, latest[b, i, t][1]) for (m, i, t), (y, p) in latest.items() if m == a and latest.get((b, i, t), (None,))[0] == y]
        if not kept:
            assert (a, b) not in got
            continue
        loan, y = np.array([k[0] for k in kept]), np.array([k[1] for k in kept])
        r = got[a, b]
        assert (r.n, r.n_events, r.n_loans) == (len(kept), y.sum(), len(set(loan)))
        if len(set(y)) < 2:
            assert r.gini_a is r.std_error is r.conf_low is None
            continue
        placed = []
        for pd in (np.array([k[2] for k in kept]), np.array([k[3] for k in kept])):
            placed.append(np.array([(np.sign((p - pd[y != own]) * (1 if own else -1)) + 1).mean() / 2 for p, own in zip(pd, y)]))
        ginis = [2 * p[y == 1].mean() - 1 for p in placed]
        diff = ginis[0] - ginis[1]
        u = (2 * (placed[0] - placed[1]) - diff) / np.where(y == 1, y.sum(), len(y) - y.sum())
        sums = np.array([u[loan == g].sum() for g in set(loan)])
        error = math.sqrt(len(sums) / (len(sums) - 1) * (sums**2).sum())
        want = [*ginis, diff, error, diff - 1.959964 * error, diff + 1.959964 * error]
        assert [r.gini_a, r.gini_b, r.gini_diff, r.std_error, r.conf_low, r.conf_high] == pytest.approx(want, abs=1e-12)


def test_only_frequent_scores_are_spread(spark):
    """A score has one placement, a frequent one a copy for each part of its records."""
    rows = [("a", "b", 1, 0.1, 0, 6), ("a", "b", 1, 0.2, 1, 1), ("a", "b", 1, 0.3, 1, 0)]
    counts = spark.createDataFrame(rows, "model_a string, model_b string, sign int, pd double, pos long, neg long")
    got = {(r.pd, r.part): (r._event, r._other) for r in score_placements(counts, F.col("pos") + F.col("neg") > 5).collect()}
    assert got == {(0.1, k): (3 / 7, 1.0) for k in range(SPREAD)} | {(0.2, 0): (6.5 / 7, 0.75), (0.3, 0): (1.0, 0.25)}


def test_frequent_scores_and_odd_records(spark):
    """Spreading changes no result; a missing loan number is a loan, a missing score has no
    placement, and no records give no rows."""
    rng = random.Random(5)
    rows = [(k, "ab"[k % 2], k // 8, k // 2 % 4, rng.choice([0.1, 0.1, 0.1, 0.2, rng.random()]), int(k // 2 % 7 == 0)) for k in range(800)]
    schema = "obs_id long, model_name string, id long, time int, pd double, outcome int"

    def found(rows, **options):
        return [tuple(r)[2:] for r in gini_differences(spark.createDataFrame(rows, schema), **options).collect()]

    odd = [(k, m, None if i == 3 else i, t, None if k == 50 else p, y) for k, m, i, t, p, y in rows]
    known = [(k, m, 999 if i is None else i, t, p, y) for k, m, i, t, p, y in odd]
    (usual,) = found(odd)
    assert usual[0] == 399  # all but the record without a score
    for other in (found(known), found(odd, hot_rows=20)):
        assert other == [pytest.approx(usual, abs=1e-12)]
    assert found([]) == []
