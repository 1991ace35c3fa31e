"""Physical-plan checks: relational jobs run no Python worker, never gather
rows into one partition, and read only the columns they use."""

from __future__ import annotations

import pytest

from tillcast.plans import branches, sales, series

PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")

JOBS = [(m, n) for m in (sales, series, branches) for n in sorted(m.REFERENCE_SQL)
        if n not in ("monthly_refresh", "monthly_update_forecast", "baseline_forecast_run")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_relational_job_plan(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan
    assert "SinglePartition" not in plan, plan


def test_sales_scan_reads_only_used_columns(spark, sf0001):
    plan = _plan(sales.hourly_sales(spark, sf0001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("doc_num", "cl_num", "doc_motivo", "d_codigo", "d_item", "d_family"):
        assert unused not in schema, schema


def test_top_k_limits_rows_before_the_shuffle(spark, sf0001):
    plan = _plan(sales.top_products_by_branch(spark, sf0001))
    exchange = plan.index("Exchange hashpartitioning(company")
    assert "WindowGroupLimit" in plan[exchange:], plan
