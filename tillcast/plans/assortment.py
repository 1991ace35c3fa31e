"""Jobs for buyers: what leads each family, what sells together, what to stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import baskets, clean, rankings
from tillcast.plans.sales import CLEAN_LINES_SQL, TOP_N, clean_lines, raw_lines


def family_top_items_monthly(spark: SparkSession, data_dir: str, top_n: int = TOP_N) -> DataFrame:
    """The ``top_n`` best-selling items of each family and month."""
    keys = ("company", "family", "ds")
    lines = clean_lines(spark, data_dir).withColumnRenamed("period", "ds").dropna(subset=["family", "item"])
    totals = lines.groupBy(*keys, "item").agg(F.sum("amount").cast("decimal(38,4)").alias("sales"))
    return rankings.top_k(totals, top_n, keys).select(*keys, "rank", "item", "sales")


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of item codes on the same invoice and their lift, for combos and promotions."""
    typed = clean.typed_lines(raw_lines(spark, data_dir), F.col("d_codigo").alias("item_code"))
    return baskets.bought_together(typed.filter(F.col("reason") == "kept"))


def key_item_supply_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's expected quantity of each key item in every branch."""
    return baskets.supply_plan(clean_lines(spark, data_dir))


# Reference SQL (DuckDB) ---------------------------------------------------

FAMILY_TOP_ITEMS_MONTHLY_SQL = "WITH " + CLEAN_LINES_SQL + """
, totals AS (SELECT company, family, period AS ds, item, SUM(amount) AS sales FROM clean
             WHERE family IS NOT NULL AND item IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY company, family, ds ORDER BY sales DESC, item) AS rank
FROM totals QUALIFY rank <= 10
"""

ITEMS_BOUGHT_TOGETHER_SQL = "WITH " + CLEAN_LINES_SQL.replace("d_item AS item", "d_item AS item, d_codigo AS code") + """
, held AS (SELECT DISTINCT company, doc_id, code FROM clean WHERE doc_id IS NOT NULL AND code IS NOT NULL),
n AS (SELECT company, COUNT(DISTINCT doc_id) AS n FROM held GROUP BY company),
items AS (SELECT company, code, COUNT(*) AS n FROM held GROUP BY company, code),
pairs AS (SELECT a.company, a.code AS item_a, b.code AS item_b, COUNT(*) AS invoices
          FROM held a JOIN held b ON a.company = b.company AND a.doc_id = b.doc_id AND a.code < b.code
          GROUP BY ALL)
SELECT p.*, p.invoices * CAST(n.n AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN n USING (company) JOIN items a ON a.company = p.company AND a.code = p.item_a
JOIN items b ON b.company = p.company AND b.code = p.item_b
"""

KEY_ITEM_SUPPLY_PLAN_SQL = "WITH " + CLEAN_LINES_SQL + """
, totals AS (SELECT company, item, SUM(amount) AS sales FROM clean WHERE item IS NOT NULL GROUP BY company, item),
ranked AS (SELECT company, item, SUM(sales) OVER (PARTITION BY company ORDER BY sales DESC, item
                                                  ROWS UNBOUNDED PRECEDING) AS running,
                  SUM(sales) OVER (PARTITION BY company) AS total FROM totals),
months AS (SELECT *, row_number() OVER (PARTITION BY company, branch ORDER BY period) - 1 AS t,
                  COUNT(*) OVER (PARTITION BY company, branch) AS n,
                  MAX(period) OVER (PARTITION BY company, branch) AS latest
           FROM (SELECT DISTINCT company, branch, period FROM clean)),
plan AS (SELECT company, branch, period AS alike, CAST(latest + INTERVAL 1 MONTH AS DATE) AS ds
         FROM months WHERE n >= 6 AND t = n - least(12, n))
SELECT c.company, c.branch, c.item, p.ds,
       COALESCE(SUM(c.quantity) FILTER (WHERE c.period = p.alike), 0) AS quantity
FROM clean c JOIN plan p USING (company, branch)
JOIN ranked r ON r.company = c.company AND r.item = c.item AND r.running * 100 <= r.total * 80
GROUP BY c.company, c.branch, c.item, p.ds
"""
