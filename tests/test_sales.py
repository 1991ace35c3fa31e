"""Sales-line jobs against their reference SQL, on the generated tables and
on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tillcast.plans import sales

MESSAGE_FREE = {"concentration_rule", "low_rotation_rule", "staffing_rule"}


@pytest.mark.parametrize("name", sorted(sales.REFERENCE_SQL))
def test_sales_job_matches_reference(spark, sf001, name):
    df = getattr(sales, name)(spark, sf001)
    columns = [c for c in df.columns if c != "message"]
    assert_same(df, duck(sf001), sales.REFERENCE_SQL[name], columns)


@pytest.mark.parametrize("name", ["monthly_sales", "daily_sales", "rejection_breakdown",
                                  "pareto_summary", "low_rotation", "top_products", "peak_hours"])
def test_sales_job_on_odd_rows(spark, odd_dir, name):
    df = getattr(sales, name)(spark, odd_dir)
    assert_same(df, duck(odd_dir), sales.REFERENCE_SQL[name])
