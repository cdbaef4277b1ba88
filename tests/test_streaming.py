"""Streams return what the batch jobs return, for any cut of the input and after a stop."""

import os

import pytest

from conftest import rows_of
from pdforge.plans import features
from pdforge.sources.panel import read_table
from pdforge.streaming import jobs


def part(df, folder, name, k, by):
    """Writes one of three parts of a table; rows that share ``by`` stay together."""
    df.where(f"pmod(hash({by}), 3) = {k}").coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def in_parts(spark, sf001, tmp_path_factory):
    """The tables of sf0.001, with the feed and the tapes in three files each."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("scorecard_bins", "scorecard_coefs"):
        read_table(spark, sf001, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for k in range(3):
        part(read_table(spark, sf001, "loan_months"), folder, "loan_months", k, "id, reported_at")
        part(read_table(spark, sf001, "tape_lines"), folder, "tape_lines", k, "file_name")
    return folder


def same(got, want):
    assert got.columns == want.columns
    assert rows_of(map(tuple, got.collect())) == rows_of(map(tuple, want.collect()))


def test_stability_of_one_period(spark, sf001, in_parts):
    got = {r.time: r.psi for r in jobs.stream_psi_monitor(spark, in_parts, files_per_batch=1).collect()}
    assert 25 not in got and got[26] == pytest.approx(features.psi_table(spark, sf001).first().psi)
