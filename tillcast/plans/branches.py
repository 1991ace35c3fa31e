"""Per-branch jobs: targets, attainment, forecast accuracy by family, and
the monthly refresh of branch sales from newer exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import baseline, evaluate, forecasting, refresh, rollups, series, targets
from tillcast.operators.models import boosted
from tillcast.operators.insights import attainment
from tillcast.plans.sales import CLEAN_LINES_SQL, clean_lines, raw_lines
from tillcast.session import scratch_path
from tillcast.sources.tables import load

BRANCH = ("company", "branch")


def _series(monthly: DataFrame, keys, value: str) -> DataFrame:
    """Monthly totals as prepared series (``y`` keeps its decimal type)."""
    return series.prepare_series(monthly.withColumnRenamed(value, "y"), keys)


def branch_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales per company, branch and month."""
    return rollups.monthly_sales(clean_lines(spark, data_dir), BRANCH)


def branch_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales per company, branch and month: the series branch forecasts
    and target comparisons start from."""
    return branch_monthly(spark, data_dir).select("company", "branch", "ds", "y")


def branch_forecast_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: next month's seasonal-naive forecast from clean monthly
    sales, the sales target in force for that month, and attainment."""
    prepared = _series(branch_monthly(spark, data_dir), BRANCH, "y").filter(F.col("n") >= series.MIN_MONTHS)
    nxt = baseline.next_value(prepared, BRANCH)
    goals = targets.latest_targets(load(spark, data_dir, "sales_targets"))
    return (
        nxt.join(goals, [*BRANCH, "ds"], "left")
        .select(*BRANCH, "ds", F.col("forecast").cast("decimal(38,4)").alias("forecast"), "target",
                attainment(F.col("forecast"), F.col("target")).alias("attainment"))
    )


def target_attainment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every branch's actual monthly clean sales against that month's target."""
    actual = branch_monthly(spark, data_dir).withColumnRenamed("y", "actual")
    goals = targets.latest_targets(load(spark, data_dir, "sales_targets"))
    return targets.attainment_history(actual, goals, BRANCH)


def family_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive holdout accuracy of every branch-family monthly series."""
    keys = ("company", "branch", "family")
    monthly = rollups.family_monthly(clean_lines(spark, data_dir), BRANCH)
    split = series.holdout_split(_series(monthly.drop("quantity"), keys, "sales"))
    frame = baseline.seasonal_naive_frame(split, keys)
    bt = baseline.seasonal_naive_backtest(frame, [*keys, "n"])
    return evaluate.model_comparison(bt, [*keys, "n"]).select(*keys, "n", "mae", "rmse", "mape")


def monthly_refresh(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Bring the stored branch monthly sales up to date with the landed
    exports: months in a newer export replace stored ones. The store lives at
    ``store_path`` (a new folder under the checkpoint root by default)."""
    path = store_path or scratch_path(spark, "branch-monthly")
    return refresh.refresh_store(spark, path, raw_lines(spark, data_dir), load(spark, data_dir, "landed_files"))


def branch_forecast_run_all_models(spark: SparkSession, data_dir: str, horizon: int = 12,
                                   trees: int = boosted.TREES) -> DataFrame:
    """Backtest the five model families on every branch's monthly clean
    sales with at least six months, select by parsimony and forecast
    ``horizon`` months with the winner's residual band."""
    split = series.holdout_split(_series(branch_monthly(spark, data_dir), BRANCH, "y"))
    split = split.withColumn("y", F.col("y").cast("double"))
    return forecasting.forecast_run(split, BRANCH, load(spark, data_dir, "holiday_calendar"), horizon=horizon, trees=trees)[-1]


def branch_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days on which a branch has no sales: closures, or exports
    that never arrived."""
    return rollups.sales_gaps(clean_lines(spark, data_dir))


def forecast_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch's next-month forecast as it stood after every landed
    export, against the sales known today."""
    landed = load(spark, data_dir, "landed_files")
    versions = refresh.export_versions(raw_lines(spark, data_dir), landed)
    known = versions.join(landed.select(F.col("file_id").alias("export_id")), "export_id", "left_semi")
    return refresh.replay_forecasts(known)


def export_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch-months that a later export restated: the export in force, the
    one it replaced, and both versions' clean sales and lines."""
    versions = refresh.export_versions(raw_lines(spark, data_dir), load(spark, data_dir, "landed_files"))
    return refresh.restatements(versions)


def monthly_update_forecast(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """After a monthly update, each branch's seasonal-naive forecast for the
    month after its last one, from the refreshed monthly sales."""
    monthly = monthly_refresh(spark, data_dir, store_path)
    prepared = _series(monthly.drop("lines"), BRANCH, "sales").filter(F.col("n") >= series.MIN_MONTHS)
    return baseline.next_value(prepared, BRANCH).select(
        *BRANCH, "ds", F.col("forecast").cast("decimal(38,4)").alias("forecast"))


# Reference SQL (DuckDB) ---------------------------------------------------

BRANCH_SALES_GAPS_SQL = "WITH " + CLEAN_LINES_SQL + """
, spans AS (SELECT company, branch, MIN(business_date) AS first_date,
                   MAX(MAX(business_date)) OVER (PARTITION BY company) AS latest
            FROM clean GROUP BY company, branch),
silent AS (SELECT company, branch, CAST(d AS DATE) AS d
           FROM (SELECT *, unnest(generate_series(first_date, latest, INTERVAL 1 DAY)) AS d FROM spans)
           WHERE (company, branch, CAST(d AS DATE)) NOT IN (SELECT (company, branch, business_date) FROM clean)),
runs AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY company, branch ORDER BY d) AS INTEGER) AS run FROM silent)
SELECT company, branch, MIN(d) AS first_day, MAX(d) AS last_day, COUNT(*) AS days
FROM runs GROUP BY company, branch, run
"""

FORECAST_REPLAY_SQL = "WITH " + CLEAN_LINES_SQL + """
, versions AS (SELECT company, branch, CAST(date_trunc('month', business_date) AS DATE) AS month, export_id,
                      SUM(amount) FILTER (WHERE reason = 'kept') AS sales
               FROM classified WHERE business_date IS NOT NULL GROUP BY ALL),
placed AS (SELECT v.*, f.place FROM versions v JOIN
           (SELECT file_id, row_number() OVER (ORDER BY modification_time, file_id) AS place FROM landed_files) f
           ON f.file_id = v.export_id),
known AS (SELECT e.company, e.branch, e.export_id, e.place, v.month, arg_max(struct_pack(s := v.sales), v.place).s AS sales
          FROM (SELECT DISTINCT company, branch, export_id, place FROM placed) e
          JOIN placed v ON v.company = e.company AND v.branch = e.branch AND v.place <= e.place GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (w ORDER BY month) - 1 AS t, COUNT(*) OVER w AS n, MAX(month) OVER w AS latest
             FROM known WHERE sales IS NOT NULL WINDOW w AS (PARTITION BY company, branch, export_id)),
today AS (SELECT company, branch, month, arg_max(struct_pack(s := sales), place).s AS actual FROM placed GROUP BY ALL)
SELECT k.company, k.branch, k.export_id, CAST(k.latest + INTERVAL 1 MONTH AS DATE) AS ds, k.sales AS forecast, a.actual,
       100 * CAST(abs(k.sales - a.actual) AS DOUBLE) / CAST(a.actual AS DOUBLE) AS error_pct
FROM numbered k LEFT JOIN today a ON a.company = k.company AND a.branch = k.branch
     AND a.month = CAST(k.latest + INTERVAL 1 MONTH AS DATE)
WHERE k.n >= 6 AND k.t = k.n - least(12, k.n)
"""

_BRANCH_SQL = "WITH " + CLEAN_LINES_SQL + """
, bm AS (SELECT company, branch, period AS ds, SUM(amount) AS y FROM clean GROUP BY company, branch, period),
goals AS (
  SELECT company, branch, ds, target FROM (
    SELECT doc_ruc_compania AS company, doc_serie_sucursal AS branch,
           CAST(date_trunc('month', ds) AS DATE) AS ds, target,
           row_number() OVER (PARTITION BY doc_ruc_compania, doc_serie_sucursal, date_trunc('month', ds)
                              ORDER BY set_at DESC, target_id DESC) AS r
    FROM sales_targets) WHERE r = 1)
"""

BRANCH_FORECAST_VS_TARGET_SQL = _BRANCH_SQL + """
, p AS (SELECT *, row_number() OVER (PARTITION BY company, branch ORDER BY ds, y) - 1 AS t,
               COUNT(*) OVER (PARTITION BY company, branch) AS n FROM bm),
nxt AS (SELECT l.company, l.branch, CAST(l.ds + to_months(1) AS DATE) AS ds, b.y AS forecast
        FROM p l JOIN p b ON b.company = l.company AND b.branch = l.branch AND b.t = l.n - least(12, l.n)
        WHERE l.t = l.n - 1 AND l.n >= 6)
SELECT n.company, n.branch, n.ds, n.forecast, g.target,
       CAST(n.forecast AS DOUBLE) * 100 / CAST(g.target AS DOUBLE) AS attainment
FROM nxt n LEFT JOIN goals g USING (company, branch, ds)
"""

TARGET_ATTAINMENT_HISTORY_SQL = _BRANCH_SQL + """
SELECT company, branch, ds, y AS actual, target,
       CAST(y AS DOUBLE) * 100 / CAST(target AS DOUBLE) AS attainment
FROM bm FULL OUTER JOIN goals USING (company, branch, ds)
"""

FAMILY_FORECAST_ACCURACY_SQL = "WITH " + CLEAN_LINES_SQL + """
, fm AS (SELECT company, branch, family, period AS ds, SUM(amount) AS y FROM clean
         WHERE family IS NOT NULL GROUP BY company, branch, family, period),
p AS (SELECT *, row_number() OVER (PARTITION BY company, branch, family ORDER BY ds, y) - 1 AS t,
             COUNT(*) OVER (PARTITION BY company, branch, family) AS n FROM fm),
s AS (SELECT *, n - CASE WHEN n >= 24 THEN 12 WHEN n >= 12 THEN greatest(3, n // 4)
                         ELSE greatest(2, n // 3) END AS n_train FROM p WHERE n >= 6),
bt AS (SELECT a.company, a.branch, a.family, a.n, CAST(a.y AS DOUBLE) AS y, CAST(b.y AS DOUBLE) AS yhat
       FROM s a JOIN s b ON a.company = b.company AND a.branch = b.branch AND a.family = b.family
        AND b.t = a.n_train - least(12, a.n_train) + ((a.t - a.n_train) % least(12, a.n_train))
       WHERE a.t >= a.n_train)
SELECT company, branch, family, CAST(n AS INTEGER) AS n, AVG(abs(y - yhat)) AS mae,
       sqrt(AVG((y - yhat) * (y - yhat))) AS rmse,
       COALESCE(100 * AVG(abs(y - yhat) / abs(y)) FILTER (WHERE y <> 0), 0) AS mape
FROM bt GROUP BY company, branch, family, n
"""

_REFRESH_SQL = "WITH " + CLEAN_LINES_SQL + """
, ver AS (
  SELECT company, branch, CAST(date_trunc('month', business_date) AS DATE) AS ds, export_id,
         COALESCE(SUM(amount) FILTER (WHERE reason = 'kept'), 0) AS sales,
         COUNT(*) FILTER (WHERE reason = 'kept') AS lines
  FROM classified WHERE business_date IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT v.*, row_number() OVER (PARTITION BY company, branch, ds
                                 ORDER BY f.modification_time DESC NULLS LAST, v.export_id DESC) AS r
  FROM ver v LEFT JOIN landed_files f ON f.file_id = v.export_id),
refreshed AS (SELECT company, branch, ds, sales, lines FROM ranked WHERE r = 1 AND lines > 0)
"""

MONTHLY_REFRESH_SQL = _REFRESH_SQL + "SELECT * FROM refreshed"

EXPORT_RESTATEMENTS_SQL = _REFRESH_SQL + """
, counted AS (SELECT *, COUNT(*) OVER (PARTITION BY company, branch, ds) AS exports FROM ranked)
SELECT a.company, a.branch, a.ds, CAST(a.exports AS INTEGER) AS exports, a.export_id,
       b.export_id AS replaced_export_id, a.sales, b.sales AS replaced_sales, a.lines, b.lines AS replaced_lines
FROM counted a JOIN counted b ON a.company = b.company AND a.branch = b.branch AND a.ds = b.ds
WHERE a.r = 1 AND b.r = 2
"""

MONTHLY_UPDATE_FORECAST_SQL = _REFRESH_SQL + """
, p AS (SELECT *, row_number() OVER (PARTITION BY company, branch ORDER BY ds, sales) - 1 AS t,
               COUNT(*) OVER (PARTITION BY company, branch) AS n FROM refreshed)
SELECT l.company, l.branch, CAST(l.ds + to_months(1) AS DATE) AS ds, b.sales AS forecast
FROM p l JOIN p b ON b.company = l.company AND b.branch = l.branch AND b.t = l.n - least(12, l.n)
WHERE l.t = l.n - 1 AND l.n >= 6
"""

BRANCH_MONTHLY_SALES_SQL = "WITH " + CLEAN_LINES_SQL + """
SELECT company, branch, period AS ds, SUM(amount) AS y FROM clean GROUP BY company, branch, period
"""

#: Reference SQL per job name.
REFERENCE_SQL = {
    "branch_monthly_sales": BRANCH_MONTHLY_SALES_SQL,
    "branch_forecast_vs_target": BRANCH_FORECAST_VS_TARGET_SQL,
    "target_attainment_history": TARGET_ATTAINMENT_HISTORY_SQL,
    "family_forecast_accuracy": FAMILY_FORECAST_ACCURACY_SQL,
    "monthly_refresh": MONTHLY_REFRESH_SQL,
    "export_restatements": EXPORT_RESTATEMENTS_SQL,
    "monthly_update_forecast": MONTHLY_UPDATE_FORECAST_SQL,
}
