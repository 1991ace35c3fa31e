"""Per-branch jobs against their reference SQL, and the refresh's laws."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tillcast.plans import branches
from tillcast.sources.tables import load


@pytest.mark.parametrize("name", sorted(branches.REFERENCE_SQL))
def test_branch_job_matches_reference(spark, sf001, name):
    df = getattr(branches, name)(spark, sf001)
    assert_same(df, duck(sf001), branches.REFERENCE_SQL[name])


@pytest.mark.parametrize("name", sorted(branches.REFERENCE_SQL))
def test_branch_job_on_odd_rows(spark, odd_dir, name):
    df = getattr(branches, name)(spark, odd_dir)
    assert_same(df, duck(odd_dir), branches.REFERENCE_SQL[name])


def test_keyed_run_equals_separate_runs(spark, sf001):
    from tillcast.operators import baseline as bl, evaluate, rollups, series as sr
    from tillcast.plans.sales import clean_lines
    lines = clean_lines(spark, sf001)
    keys = ("company", "branch")

    def scores(df, k):
        split = sr.holdout_split(sr.prepare_series(rollups.monthly_sales(df, k), k))
        return evaluate.model_comparison(bl.seasonal_naive_backtest(bl.seasonal_naive_frame(split, k), k), k)

    together = {(r.company, r.branch): (r.mae, r.rmse, r.mape) for r in scores(lines, keys).collect()}
    for (company, branch) in together:
        alone = scores(lines.filter((F.col("company") == company) & (F.col("branch") == branch)), keys).first()
        assert together[(company, branch)] == pytest.approx((alone.mae, alone.rmse, alone.mape))
