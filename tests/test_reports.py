"""The reports hold what the single jobs return, and the parts that only they compute."""

import numpy as np
import pytest

from conftest import duck
from pdforge.plans import backtest, profile, reports


def test_panel_profile(spark, sf001):
    got = {(r.section, r.variable, r.part, r.statistic): r.value for r in reports.panel_profile(spark, sf001).collect()}
    for r in profile.describe_numeric(spark, sf001).collect():
        assert got["statistics", r.column_name, None, "q75"] == r.q75
    n, missing = duck(sf001).execute("SELECT count(*), count(*) FILTER (FICO_orig_time IS NULL OR isnan(FICO_orig_time)) FROM loan_months").fetchone()
    assert got["rows", None, None, "n_rows"] == n and got["missing", "FICO_orig_time", None, "n_missing"] == missing
    assert sum(v for k, v in got.items() if k[0] == "histogram" and k[1] == "id" and k[3] == "n") == n
    assert got["correlation", "hpi_time", "uer_time", "r"] == pytest.approx(got["correlation", "uer_time", "hpi_time", "r"])


def test_validation_report(spark, sf001):
    got = {(r.model_name, r.section, r.part, r.statistic): r.value for r in reports.validation_report(spark, sf001).collect()}
    for r in backtest.auc_gini(spark, sf001).collect():
        assert got[r.model_name, "benchmark", None, "gini"] == pytest.approx(r.gini)
        assert sum(v for k, v in got.items() if k[:2] == (r.model_name, "calibration") and k[3] == "n") == r.n
    pairs = duck(sf001).execute("""
        WITH panel AS (SELECT id, time, arg_max_null(FICO_orig_time, reported_at) AS fico FROM loan_months GROUP BY ALL)
        SELECT pd, fico FROM (SELECT DISTINCT * FROM pd_backtest) JOIN panel USING (id, time)
        WHERE model_name = 'logit_full' AND outcome IS NOT NULL AND NOT isnan(pd) AND fico IS NOT NULL""").fetchall()
    want = np.corrcoef(np.array(pairs).T)[0, 1]
    assert got["logit_full", "correlation with the PD", None, "FICO_orig_time"] == pytest.approx(want)
