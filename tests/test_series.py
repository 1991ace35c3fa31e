"""Monthly-series jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tillcast.plans import series


@pytest.mark.parametrize("name", sorted(series.REFERENCE_SQL))
def test_series_job_matches_reference(spark, sf001, name):
    df = getattr(series, name)(spark, sf001)
    columns = [c for c in df.columns if c != "message"]
    assert_same(df, duck(sf001), series.REFERENCE_SQL[name], columns)


@pytest.mark.parametrize("name", ["prepare_series", "history_gate", "model_comparison",
                                  "baseline_forecast_run", "holiday_features", "next_month"])
def test_series_job_on_odd_rows(spark, odd_dir, name):
    df = getattr(series, name)(spark, odd_dir)
    columns = [c for c in df.columns if c != "message"]
    assert_same(df, duck(odd_dir), series.REFERENCE_SQL[name], columns)
