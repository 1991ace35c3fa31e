"""Item and branch planning jobs against reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tillcast.operators.spread import join_key_values
from tillcast.plans import assortment, branches

JOBS = {
    assortment.family_top_items_monthly: assortment.FAMILY_TOP_ITEMS_MONTHLY_SQL,
    assortment.items_bought_together: assortment.ITEMS_BOUGHT_TOGETHER_SQL,
    assortment.key_item_supply_plan: assortment.KEY_ITEM_SUPPLY_PLAN_SQL,
    branches.branch_sales_gaps: branches.BRANCH_SALES_GAPS_SQL,
    branches.forecast_replay: branches.FORECAST_REPLAY_SQL,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sf001, job):
    result = job(spark, sf001)
    assert_same(result, duck(sf001), JOBS[job])
    assert result.count() > 0


def test_key_values_reach_every_row_of_a_key(spark):
    rows = spark.range(200).selectExpr("'a' AS company", "concat('item ', id) AS item")
    values = spark.createDataFrame([("a", 7)], "company string, limit int")
    assert join_key_values(rows, values, ["company"], "item").where("limit = 7").count() == 200
