"""Descriptive jobs over clean sales lines, per company (and branch).

Every job reads ``invoice_lines`` once; the cleaning is a fused projection
and filter, and each job's aggregation is partial before its one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import clean, rankings, rollups
from tillcast.operators.insights import concentration_rule as _concentration_rule
from tillcast.operators.insights import low_rotation_rule as _low_rotation_rule
from tillcast.operators.insights import staffing_rule as _staffing_rule
from tillcast.sources.tables import load

COMPANY = ("company",)
#: Default length of the top-products list (the report allows 5 to 20).
TOP_N = 10


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "invoice_lines")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clean sales lines of the stored export lines."""
    return clean.clean_lines(raw_lines(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales per company and month: the series every forecast starts from."""
    return rollups.monthly_sales(clean_lines(spark, data_dir), COMPANY)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales and distinct invoices per company and business day."""
    return rollups.daily_sales(clean_lines(spark, data_dir), COMPANY)


def approx_daily_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct invoices per company and business day."""
    return rollups.approx_daily_invoices(clean_lines(spark, data_dir), COMPANY)


def product_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales and quantity per company, item and month."""
    return rollups.product_monthly(clean_lines(spark, data_dir), COMPANY)


def family_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales and quantity per company, family and month."""
    return rollups.family_monthly(clean_lines(spark, data_dir), COMPANY)


def month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clean line amount per company and month of the year."""
    return rollups.month_seasonality(clean_lines(spark, data_dir), COMPANY)


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clean line amount per company and weekday."""
    return rollups.weekday_pattern(clean_lines(spark, data_dir), COMPANY)


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales per company and hour of the invoice timestamp."""
    return rollups.hourly_sales(clean_lines(spark, data_dir), COMPANY)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales per company, year and month."""
    return rollups.year_over_year(clean_lines(spark, data_dir), COMPANY)


def year_over_year_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company and year with twelve monthly sales columns."""
    return rollups.year_over_year_wide(clean_lines(spark, data_dir), COMPANY)


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales per company and item over the whole history."""
    return rollups.product_totals(clean_lines(spark, data_dir), COMPANY)


def historical_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly clean sales per company over months with sales."""
    return rollups.historical_average(monthly_sales(spark, data_dir), COMPANY)


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month trailing mean of each company's monthly sales."""
    return rollups.moving_average(monthly_sales(spark, data_dir), COMPANY)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last business date, clean lines and months per company."""
    return rollups.dataset_summary(clean_lines(spark, data_dir), COMPANY)


def drop_partial_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per company without an incomplete last month."""
    return rollups.drop_partial_month(clean_lines(spark, data_dir), COMPANY)


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each cleaning rule removes, and lines kept, per company."""
    return clean.rejection_breakdown(raw_lines(spark, data_dir), COMPANY)


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items ranked by clean sales with their cumulative share, per company."""
    totals = product_totals(spark, data_dir)
    return rankings.pareto_curve(totals, COMPANY).select("company", "item", "sales", "rank", "cum_pct")


def pareto_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items making up 80% of sales, their share of the catalogue and the top
    five names, per company."""
    curve = rankings.pareto_curve(product_totals(spark, data_dir), COMPANY)
    return rankings.pareto_summary(curve, COMPANY)


def low_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """10th percentile of item totals and the items at or below it, per company."""
    return rankings.low_rotation(product_totals(spark, data_dir), COMPANY)


def approx_low_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th percentile of item totals, exact count at or below it."""
    return rankings.approx_low_rotation(product_totals(spark, data_dir), COMPANY)


def top_products(spark: SparkSession, data_dir: str, top_n: int = TOP_N) -> DataFrame:
    """The ``top_n`` (5 to 20) best-selling items of each company."""
    if not 5 <= top_n <= 20:
        raise ValueError("top_n must be between 5 and 20")
    top = rankings.top_k(product_totals(spark, data_dir), top_n, COMPANY)
    return top.select("company", "rank", "item", "sales")


def top_products_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling items of every branch."""
    keys = ("company", "branch")
    totals = rollups.totals_by(clean_lines(spark, data_dir), "item", keys)
    return rankings.top_k(totals, 10, keys).select("company", "branch", "rank", "item", "sales")


def top_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's ten best-selling families and their share of those ten."""
    totals = rollups.totals_by(clean_lines(spark, data_dir), "family", COMPANY)
    return rankings.top_with_share(totals, 10, COMPANY, "family").select(
        "company", "rank", "family", "sales", "share_pct")


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's five busiest hours, their share, and the hours as text."""
    return rankings.peak_hours(hourly_sales(spark, data_dir), COMPANY).select(
        "company", "share_pct", "hours_text")


def concentration_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation 3: sales concentration in few items, per company."""
    return _concentration_rule(pareto_summary(spark, data_dir)).select(
        "company", "rule_no", "kind", "n_80", "n_items", "pct_items", "top5", "message")


def low_rotation_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation 4: items at or below the 10th percentile, per company."""
    return _low_rotation_rule(low_rotation(spark, data_dir)).select(
        "company", "rule_no", "kind", "threshold", "n_low", "message")


def staffing_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation 5: peak sales hours and their share, per company."""
    peaks = rankings.peak_hours(hourly_sales(spark, data_dir), COMPANY)
    return _staffing_rule(peaks).select(
        "company", "rule_no", "kind", "share_pct", "hours_text", "message")


# Reference SQL (DuckDB) ---------------------------------------------------

CLEAN_LINES_SQL = r"""
typed AS (
  SELECT doc_ruc_compania AS company, doc_serie_sucursal AS branch, export_id, line_no, doc_id,
         COALESCE(try_strptime(doc_fecha, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(doc_fecha, '%Y-%m-%dT%H:%M:%S')) AS doc_ts,
         CASE WHEN regexp_full_match(fecha_negocio, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
              THEN TRY_CAST(substr(fecha_negocio, 1, 10) AS DATE) END AS business_date,
         TRY_CAST(doc_anulada AS DOUBLE) AS flag,
         d_item AS item, d_family AS family,
         TRY_CAST(d_major AS DOUBLE) AS major,
         COALESCE(CASE WHEN regexp_full_match(trim(d_cantidad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       THEN TRY_CAST(trim(d_cantidad) AS DECIMAL(18,4)) END, 0) AS quantity,
         COALESCE(CASE WHEN regexp_full_match(trim(d_valor), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       THEN TRY_CAST(trim(d_valor) AS DECIMAL(18,4)) END, 0) AS amount
  FROM invoice_lines),
classified AS (
  SELECT *, CASE WHEN business_date IS NULL THEN 'undated'
                 WHEN NOT (flag IS NULL OR isnan(flag) OR trunc(flag) = 0) THEN 'voided'
                 WHEN COALESCE(major = 6, false) THEN 'non_commercial'
                 WHEN amount <= 0 THEN 'non_positive'
                 ELSE 'kept' END AS reason
  FROM typed),
clean AS (
  SELECT *, year(business_date) AS year, month(business_date) AS month,
         day(business_date) AS day, isodow(business_date) - 1 AS weekday,
         CAST(date_trunc('month', business_date) AS DATE) AS period,
         COALESCE(hour(doc_ts), 0) AS hour
  FROM classified WHERE reason = 'kept')
"""


def _with_clean(body: str) -> str:
    return "WITH " + CLEAN_LINES_SQL + body


MONTHLY_SALES_SQL = _with_clean("""
SELECT company, period AS ds, SUM(amount) AS y FROM clean GROUP BY company, period
""")

MONTHLY_SALES_AND_LINES_SQL = _with_clean("""
SELECT company, period AS ds, SUM(amount) AS y, COUNT(*) AS lines FROM clean GROUP BY company, period
""")

DAILY_SALES_SQL = _with_clean("""
SELECT company, business_date, SUM(amount) AS sales, COUNT(DISTINCT doc_id) AS transactions
FROM clean GROUP BY company, business_date
""")

PRODUCT_MONTHLY_SQL = _with_clean("""
SELECT company, item, period AS ds, SUM(amount) AS sales, SUM(quantity) AS quantity
FROM clean WHERE item IS NOT NULL GROUP BY company, item, period
""")

FAMILY_MONTHLY_SQL = _with_clean("""
SELECT company, family, period AS ds, SUM(amount) AS sales, SUM(quantity) AS quantity
FROM clean WHERE family IS NOT NULL GROUP BY company, family, period
""")

MONTH_SEASONALITY_SQL = _with_clean("""
SELECT company, month,
       ['Ene','Feb','Mar','Abr','May','Jun','Jul','Ago','Sep','Oct','Nov','Dic'][month] AS label,
       CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS avg_line_amount
FROM clean GROUP BY company, month
""")

WEEKDAY_PATTERN_SQL = _with_clean("""
SELECT company, weekday,
       ['Lunes','Martes','Miercoles','Jueves','Viernes','Sabado','Domingo'][weekday + 1] AS label,
       CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS avg_line_amount
FROM clean GROUP BY company, weekday
""")

HOURLY_SALES_SQL = _with_clean("""
SELECT company, hour, SUM(amount) AS sales FROM clean GROUP BY company, hour
""")

YEAR_OVER_YEAR_SQL = _with_clean("""
SELECT company, year, month, SUM(amount) AS sales FROM clean GROUP BY company, year, month
""")

YEAR_OVER_YEAR_WIDE_SQL = _with_clean("""
SELECT company, year,
""" + ",\n".join(
    f"       SUM(amount) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13)
) + """
FROM clean GROUP BY company, year
""")

PRODUCT_TOTALS_SQL = _with_clean("""
SELECT company, item, SUM(amount) AS sales FROM clean WHERE item IS NOT NULL GROUP BY company, item
""")

HISTORICAL_AVERAGE_SQL = _with_clean("""
, monthly AS (SELECT company, period, SUM(amount) AS y FROM clean GROUP BY company, period)
SELECT company, AVG(CAST(y AS DOUBLE)) AS avg_monthly, CAST(COUNT(*) AS INTEGER) AS months
FROM monthly GROUP BY company
""")

MOVING_AVERAGE_SQL = _with_clean("""
, monthly AS (SELECT company, period AS ds, SUM(amount) AS y FROM clean GROUP BY company, period)
SELECT company, ds, y,
       AVG(CAST(y AS DOUBLE)) OVER (PARTITION BY company ORDER BY ds
                                    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3
FROM monthly
""")

DATASET_SUMMARY_SQL = _with_clean("""
SELECT company, MIN(business_date) AS first_date, MAX(business_date) AS last_date,
       COUNT(*) AS clean_lines, CAST(COUNT(DISTINCT period) AS INTEGER) AS months
FROM clean GROUP BY company
""")

DROP_PARTIAL_MONTH_SQL = _with_clean("""
, last AS (SELECT company, MAX(business_date) AS latest FROM clean GROUP BY company)
SELECT c.company, c.period AS ds, SUM(c.amount) AS y
FROM clean c JOIN last l USING (company)
WHERE NOT (c.period = CAST(date_trunc('month', l.latest) AS DATE) AND l.latest <> last_day(l.latest))
GROUP BY c.company, c.period
""")

REJECTION_BREAKDOWN_SQL = _with_clean("""
SELECT company, reason, COUNT(*) AS lines FROM classified GROUP BY company, reason
""")

_RANKED_ITEMS = """
, totals AS (SELECT company, item, SUM(amount) AS sales FROM clean WHERE item IS NOT NULL
             GROUP BY company, item),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY company ORDER BY sales DESC, item) AS INTEGER) AS rank,
         SUM(sales) OVER (PARTITION BY company ORDER BY sales DESC, item
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         SUM(sales) OVER (PARTITION BY company) AS total
  FROM totals)
"""

PARETO_CURVE_SQL = _with_clean(_RANKED_ITEMS + """
SELECT company, item, sales, rank, CAST(cum AS DOUBLE) * 100 / CAST(total AS DOUBLE) AS cum_pct FROM ranked
""")

PARETO_SUMMARY_SQL = _with_clean(_RANKED_ITEMS + """
SELECT company,
       CAST(COUNT(*) FILTER (WHERE cum * 100 <= total * 80) AS INTEGER) AS n_80,
       CAST(COUNT(*) AS INTEGER) AS n_items,
       COUNT(*) FILTER (WHERE cum * 100 <= total * 80) * 100.0 / COUNT(*) AS pct_items,
       string_agg(item, ', ' ORDER BY rank) FILTER (WHERE rank <= 5) AS top5
FROM ranked GROUP BY company
""")

CONCENTRATION_RULE_SQL = _with_clean(_RANKED_ITEMS + """
SELECT company, 3 AS rule_no, 'strategic' AS kind,
       CAST(COUNT(*) FILTER (WHERE cum * 100 <= total * 80) AS INTEGER) AS n_80,
       CAST(COUNT(*) AS INTEGER) AS n_items,
       COUNT(*) FILTER (WHERE cum * 100 <= total * 80) * 100.0 / COUNT(*) AS pct_items,
       string_agg(item, ', ' ORDER BY rank) FILTER (WHERE rank <= 5) AS top5
FROM ranked GROUP BY company
""")

_LOW_ROTATION = """
, totals AS (SELECT company, item, CAST(SUM(amount) AS DOUBLE) AS sales FROM clean
             WHERE item IS NOT NULL GROUP BY company, item),
thr AS (SELECT company, quantile_cont(sales, 0.1) AS threshold, CAST(COUNT(*) AS INTEGER) AS n_items
        FROM totals GROUP BY company)
"""

LOW_ROTATION_SQL = _with_clean(_LOW_ROTATION + """
SELECT t.company, t.threshold, CAST(COUNT(*) FILTER (WHERE s.sales <= t.threshold) AS INTEGER) AS n_low,
       t.n_items
FROM thr t JOIN totals s USING (company) GROUP BY t.company, t.threshold, t.n_items
""")

LOW_ROTATION_RULE_SQL = _with_clean(_LOW_ROTATION + """
SELECT t.company, 4 AS rule_no, 'operational' AS kind, t.threshold,
       CAST(COUNT(*) FILTER (WHERE s.sales <= t.threshold) AS INTEGER) AS n_low
FROM thr t JOIN totals s USING (company) GROUP BY t.company, t.threshold
""")

TOP_PRODUCTS_SQL = _with_clean(_RANKED_ITEMS + """
SELECT company, rank, item, sales FROM ranked WHERE rank <= 10
""")

TOP_PRODUCTS_BY_BRANCH_SQL = _with_clean("""
, totals AS (SELECT company, branch, item, SUM(amount) AS sales FROM clean WHERE item IS NOT NULL
             GROUP BY company, branch, item),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY company, branch
                                             ORDER BY sales DESC, item) AS INTEGER) AS rank FROM totals)
SELECT company, branch, rank, item, sales FROM ranked WHERE rank <= 10
""")

TOP_FAMILIES_SQL = _with_clean("""
, totals AS (SELECT company, family, SUM(amount) AS sales FROM clean WHERE family IS NOT NULL
             GROUP BY company, family),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY company ORDER BY sales DESC, family) AS INTEGER)
                     AS rank FROM totals),
top AS (SELECT * FROM ranked WHERE rank <= 10)
SELECT company, rank, family, sales,
       CAST(sales AS DOUBLE) * 100 / CAST(SUM(sales) OVER (PARTITION BY company) AS DOUBLE) AS share_pct
FROM top
""")

_PEAKS = """
, hourly AS (SELECT company, hour, SUM(amount) AS sales FROM clean GROUP BY company, hour),
ranked AS (SELECT *, row_number() OVER (PARTITION BY company ORDER BY sales DESC, hour) AS r FROM hourly)
"""

PEAK_HOURS_SQL = _with_clean(_PEAKS + """
SELECT company,
       CAST(SUM(sales) FILTER (WHERE r <= 5) AS DOUBLE) * 100 / CAST(SUM(sales) AS DOUBLE) AS share_pct,
       string_agg(CAST(hour AS VARCHAR) || ':00', ', ' ORDER BY hour) FILTER (WHERE r <= 5) AS hours_text
FROM ranked GROUP BY company
""")

STAFFING_RULE_SQL = _with_clean(_PEAKS + """
SELECT company, 5 AS rule_no, 'operational' AS kind,
       CAST(SUM(sales) FILTER (WHERE r <= 5) AS DOUBLE) * 100 / CAST(SUM(sales) AS DOUBLE) AS share_pct,
       string_agg(CAST(hour AS VARCHAR) || ':00', ', ' ORDER BY hour) FILTER (WHERE r <= 5) AS hours_text
FROM ranked GROUP BY company
""")

#: Reference SQL per job name.
REFERENCE_SQL = {
    "monthly_sales": MONTHLY_SALES_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "product_monthly": PRODUCT_MONTHLY_SQL,
    "family_monthly": FAMILY_MONTHLY_SQL,
    "month_seasonality": MONTH_SEASONALITY_SQL,
    "weekday_pattern": WEEKDAY_PATTERN_SQL,
    "hourly_sales": HOURLY_SALES_SQL,
    "year_over_year": YEAR_OVER_YEAR_SQL,
    "year_over_year_wide": YEAR_OVER_YEAR_WIDE_SQL,
    "product_totals": PRODUCT_TOTALS_SQL,
    "historical_average": HISTORICAL_AVERAGE_SQL,
    "moving_average": MOVING_AVERAGE_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "drop_partial_month": DROP_PARTIAL_MONTH_SQL,
    "rejection_breakdown": REJECTION_BREAKDOWN_SQL,
    "pareto_curve": PARETO_CURVE_SQL,
    "pareto_summary": PARETO_SUMMARY_SQL,
    "concentration_rule": CONCENTRATION_RULE_SQL,
    "low_rotation": LOW_ROTATION_SQL,
    "low_rotation_rule": LOW_ROTATION_RULE_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "top_products_by_branch": TOP_PRODUCTS_BY_BRANCH_SQL,
    "top_families": TOP_FAMILIES_SQL,
    "peak_hours": PEAK_HOURS_SQL,
    "staffing_rule": STAFFING_RULE_SQL,
}
