"""Shared fixtures: a local Spark session, the test-data folder and a DuckDB
comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from pdforge.session import local_session

TABLES = ["loan_months", "tape_lines", "pd_backtest", "scorecard_bins", "scorecard_coefs"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="4", shuffle_partitions=8, app="pdforge-tests")
    if not s.sparkContext.getCheckpointDir() and not s.sparkContext.getConf().get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pdforge-tests-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return round(v, digits) + 0.0
    return v


def rows_of(records, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def assert_same_rows(spark_df, sql: str, data_dir: str, digits: int = 6):
    """The Spark result and the DuckDB result hold the same multiset of rows."""
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    con = duck(data_dir)
    want = rows_of(con.execute(sql).fetchall(), digits)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
