"""Exact quantiles against NumPy, on columns with ties, gaps and infinite values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pdforge.operators import order_stats

SHARES = [0.0, 0.001, 0.25, 0.5, 0.9, 0.9999, 1.0]


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(6)
    n = 9_000
    mostly_one = np.where(rng.random(n) < 0.9, 4.5, rng.random(n) * 9)
    gaps = np.where(rng.random(n) < 0.4, np.nan, rng.standard_normal(n) ** 3)
    ends = np.concatenate([[np.inf, -np.inf, -np.inf], rng.random(n - 3)])
    return {"distinct": rng.random(n), "mostly one": mostly_one, "whole": rng.integers(-3, 4, n).astype(float), "gaps": gaps, "ends": ends, "none": np.full(n, np.nan)}


@pytest.mark.parametrize("accuracy", [50, 10_000])  # 50: brackets hold a small part of the values
def test_column_quantiles(spark, columns, accuracy):
    rows = [tuple(map(float, r)) for r in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` double" for c in columns)).repartition(7)
    got = order_stats.column_quantiles(df, {c: F.col(f"`{c}`") for c in columns}, SHARES, accuracy).collect()
    found = {(r.column_name, r.p): (r.n, r.value) for r in got}
    for name, values in columns.items():
        present = np.sort(values[~np.isnan(values)])
        for p in SHARES:
            if not len(present):
                assert (name, p) not in found
                continue
            at = (len(present) - 1) * p
            low, high = present[int(at)], present[min(int(at) + 1, len(present) - 1)]
            want = low if at == int(at) else low + (at - int(at)) * (high - low)
            assert found[name, p] == (len(present), pytest.approx(want, rel=1e-12)), (name, p)


@pytest.mark.parametrize("groups", [3, 40])
def test_quantiles_per_group(spark, groups):
    rng = np.random.default_rng(groups)
    keys, values = rng.integers(0, groups, 5000), rng.integers(0, 900, 5000) / 7
    rows = [(None if k == 0 else int(k), float(v)) for k, v in zip(keys, values)] + [(1, None), (groups + 1, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {(r.g, r.p): (r.n, r.value) for r in order_stats.exact_quantiles(df.where("g is not null"), ["g"], "v", SHARES).collect()}
    assert len(got) == (groups - 1) * len(SHARES)
    for (g, p), (n, value) in got.items():
        own = values[keys == g]
        assert n == len(own) and value == pytest.approx(np.quantile(own, p), rel=1e-12)
    assert order_stats.exact_quantiles(df, [], "v", [0.5]).first().value == pytest.approx(np.median(values))


def test_average_ranks_of_a_frequent_value(spark):
    """One value on nine rows of ten: its rows get their rank in many tasks."""
    rng = np.random.default_rng(8)
    values = np.where(rng.random(4000) < 0.9, 5.0, rng.integers(0, 12, 4000))
    rows = [(k, None if k % 50 == 0 else float(v), float(-v)) for k, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "32"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ranked = order_stats.with_average_ranks(df, ["a", "b"], hot_rows=500)
        got = ranked.withColumn("task", F.spark_partition_id()).toPandas().set_index("id").sort_index()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    frame = df.toPandas()
    for c in ("a", "b"):
        np.testing.assert_array_equal(got[c], frame[c].rank())
    assert got.task.value_counts().max() < 1000
