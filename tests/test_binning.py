import math

import numpy as np
import pandas as pd
from pdforge.operators.woe import binned_long
from pdforge.plans.models import predictor_set_models, supervised_logit_fit


def _rows(spark):
    # made-up rows: x raises the event rate, z is noise with missing values,
    # c is constant, plus a NaN and repeated rows
    rows = []
    for i in range(400):
        x = float(i % 97)
        y = 1 if (i * 7919) % 100 < (5 + x / 3) else 0
        z = None if i % 9 == 0 else float((i * 31) % 13)
        rows.append((i, x, z, 1.0, y))
    rows.append((400, float("nan"), 2.0, 1.0, 1))
    rows += [rows[3], rows[3]]
    return spark.createDataFrame(rows, "id long, x double, z double, c double, TARGET int")


def _brute_iv(pdf, n_total, e_total):
    ne_total = n_total - e_total
    iv = 0.0
    for r in pdf.itertuples():
        e = (r.n_events if r.n_events > 0 else 0.5) / e_total
        n = ((r.n_rows - r.n_events) if r.n_rows - r.n_events > 0 else 0.5) / ne_total
        assert math.isclose(r.woe, math.log(n / e), rel_tol=1e-9, abs_tol=1e-12)
        iv += (n - e) * math.log(n / e)
    return iv


def test_scorecard_on_own_bins_satisfies_the_score_equations(spark, sf01):
    card = supervised_logit_fit(spark, sf01, ["LTV_time", "FICO_orig_time", "uer_time"]).toPandas()
    const = card[card.term == "const"].iloc[0]
    assert math.isclose(const.n_events, const.expected_events, rel_tol=1e-6)
    assert card.term.nunique() > 1
    for _, term in card.groupby("term"):
        assert term.n_rows.sum() == const.n_rows and term.estimate.nunique() == 1
        assert abs((term.woe * (term.n_events - term.expected_events)).sum()) < 1e-4 * const.n_rows


def test_predictor_sets_are_benchmarked_side_by_side(spark, sf01):
    got = {r.model_name: r for r in predictor_set_models(spark, sf01).collect()}
    assert set(got) == {"origination", "dynamic", "cluster"}
    assert got["cluster"].n_terms <= 1
    assert all(r.gini is None or -1 <= r.gini <= 1 for r in got.values())
