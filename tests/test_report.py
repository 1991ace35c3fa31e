"""What the report jobs write equals reference SQL."""

from __future__ import annotations

from tests.compare import assert_same, duck
from tillcast.plans import report, sales

TABLES = {
    "hourly_sales": sales.HOURLY_SALES_SQL,
    "weekday_pattern": sales.WEEKDAY_PATTERN_SQL,
    "month_seasonality": sales.MONTH_SEASONALITY_SQL,
    "year_over_year": sales.YEAR_OVER_YEAR_WIDE_SQL,
    "top_products": sales.TOP_PRODUCTS_SQL,
    "top_families": sales.TOP_FAMILIES_SQL,
    "pareto_summary": sales.PARETO_SUMMARY_SQL,
    "low_rotation": sales.LOW_ROTATION_SQL,
}


def test_descriptive_tables_hold_the_right_values(spark, sf0001):
    written = {r.table: r for r in report.descriptive_analysis_run(spark, sf0001).collect()}
    connection = duck(sf0001)
    for name, sql in TABLES.items():
        table = spark.read.parquet(written[name].path)
        assert table.count() == written[name].rows > 0
        assert_same(table, connection, sql)
