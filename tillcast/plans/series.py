"""Jobs over stored monthly series (``monthly_history``).

Preparation, features, the seasonal-naive backtest and forecast, scoring,
KPIs and rules, each for every stored series at once. The series are
shuffled once by ``series_id``; later windows and aggregates run on that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import baseline, evaluate, features, insights, series
from tillcast.session import scratch_path
from tillcast.sources.sinks import read_table, write_tables
from tillcast.sources.tables import load

KEYS = ("series_id",)
LAGS = [f"lag_{k}" for k in range(1, features.MAX_LAGS + 1)]


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "monthly_history")


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.prepare_series(history(spark, data_dir), KEYS)


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.holdout_split(prepared(spark, data_dir))


def prepare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows of every stored series, numbered by ``(ds, y)``."""
    return prepared(spark, data_dir).select("series_id", "ds", "y", "t", "n")


def history_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored series have at least six usable months."""
    return series.history_gate(history(spark, data_dir), KEYS)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout months of every eligible series, sized by its length."""
    return split(spark, data_dir).select("series_id", "ds", "y", "t", "n", "n_test", "is_test")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to twelve lags of every eligible series."""
    return features.lag_features(split(spark, data_dir), KEYS).select("series_id", "ds", "t", *LAGS)


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of the previous 3, 6 and 12 values of every series."""
    return features.rolling_means(prepared(spark, data_dir), KEYS).select(
        "series_id", "ds", "t", "rm3", "rm6", "rm12")


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of the previous three values of every series."""
    return features.rolling_std(prepared(spark, data_dir), KEYS).select("series_id", "ds", "t", "rstd3")


def cycle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend and twelve-step cycle terms of every series, by position."""
    return features.cycle_features(prepared(spark, data_dir)).select(
        "series_id", "ds", "t", "trend", "month", "month_sin", "month_cos")


def first_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change from the previous row of every series."""
    return features.first_difference(prepared(spark, data_dir), KEYS).select("series_id", "ds", "t", "diff_1")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete feature rows of every eligible series for the boosted model."""
    return features.feature_matrix(split(spark, data_dir), KEYS).select(
        "series_id", "ds", "t", F.col("y").cast("double").alias("y"), *LAGS, "rm3", "rm6", "rm12", "rstd3",
        "month", "month_sin", "month_cos", "trend", "diff_prev", "is_test")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible series scaled by its training range."""
    return features.minmax_scale(split(spark, data_dir), KEYS).select(
        "series_id", "ds", "t", "y", "lo", "hi", "scaled")


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled input windows and labels of every eligible series."""
    return features.sliding_sequences(split(spark, data_dir), KEYS).select(
        "series_id", "ds", "t", "inputs", "label", "is_test")


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holidays of the calendar month of every series month."""
    calendar = load(spark, data_dir, "holiday_calendar")
    return features.holiday_features(prepared(spark, data_dir), calendar, KEYS)


def fill_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series with its missing inner months added as zero sales."""
    return series.fill_month_gaps(prepared(spark, data_dir), KEYS)


def future_months(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """The forecast months after every eligible series' last month."""
    return series.future_months(split(spark, data_dir), KEYS, horizon)


def naive_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.seasonal_naive_frame(split(spark, data_dir), KEYS)


def seasonal_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive holdout predictions of every eligible series."""
    return baseline.seasonal_naive_backtest(naive_frame(spark, data_dir), KEYS).select(
        "series_id", "model", "ds", "y", "yhat")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive holdout MAE, RMSE and MAPE of every eligible series."""
    bt = baseline.seasonal_naive_backtest(naive_frame(spark, data_dir), KEYS)
    return evaluate.model_comparison(bt, KEYS)


def baseline_forecast_run(spark: SparkSession, data_dir: str, horizon: int = 12,
                          out_dir: str | None = None) -> DataFrame:
    """The forecasting run with the seasonal-naive model as the only model:
    backtest, comparison and forecast tables are written to ``out_dir`` (a new
    folder under the checkpoint root by default) and the forecast is returned
    from the written table. Series under six months are left out."""
    frame = naive_frame(spark, data_dir)
    bt = baseline.seasonal_naive_backtest(frame, KEYS)
    tables = {
        "backtest": bt,
        "comparison": evaluate.model_comparison(bt, KEYS),
        "forecast": baseline.seasonal_naive_forecast(frame, KEYS, horizon).select(
            "series_id", "model", "ds", "yhat", "yhat_lower", "yhat_upper"),
    }
    paths = write_tables(tables, out_dir or scratch_path(spark, "baseline-run"))
    return read_table(spark, paths["forecast"])


def _comparison_with_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_comparison(spark, data_dir).withColumn("grade", evaluate.accuracy_grade(F.col("mape")))


def accuracy_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade of every eligible series' seasonal-naive holdout MAPE."""
    return _comparison_with_grade(spark, data_dir).select("series_id", "mape", "grade")


def accuracy_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation 6: the chosen model's holdout MAPE and grade per series.
    With the seasonal-naive model as the only model run, it is the one chosen."""
    rule = insights.accuracy_rule(model_comparison(spark, data_dir))
    return rule.select("series_id", "rule_no", "kind", "model", "mape", "grade", "message")


def _next(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.next_value(split(spark, data_dir), KEYS)


def _kpi_facts(spark: SparkSession, data_dir: str, target: float) -> DataFrame:
    if target < 1000:
        raise ValueError("the monthly target must be at least 1000")
    nxt = _next(spark, data_dir)
    return nxt.withColumns({
        "forecast": F.col("forecast").cast("double"),
        "target": F.lit(float(target)),
    }).withColumn("attainment", insights.attainment(F.col("forecast"), F.col("target")))


def attainment_alert(spark: SparkSession, data_dir: str, target: float = insights.DEFAULT_TARGET,
                     alert_pct: float = insights.DEFAULT_ALERT_PCT) -> DataFrame:
    """Series whose next-month forecast is short of the alert line or over target."""
    facts = _kpi_facts(spark, data_dir, target)
    alert, surplus = insights.attainment_alert(F.col("attainment"), alert_pct)
    return facts.select("series_id", "attainment", alert.alias("alert"), surplus.alias("surplus_pct"))


def attainment_band(spark: SparkSession, data_dir: str, target: float = insights.DEFAULT_TARGET) -> DataFrame:
    """Band of every series' projected target attainment."""
    facts = _kpi_facts(spark, data_dir, target)
    return facts.select("series_id", "attainment", insights.attainment_band(F.col("attainment")).alias("band"))


def kpi_summary(spark: SparkSession, data_dir: str, target: float = insights.DEFAULT_TARGET) -> DataFrame:
    """Next-month forecast, target, attainment, historical mean and model."""
    facts = _kpi_facts(spark, data_dir, target)
    hist = split(spark, data_dir).groupBy(*KEYS).agg(F.avg("y").alias("hist_avg"))
    return facts.join(hist, list(KEYS)).select(
        "series_id", "ds", "forecast", "target", "attainment", "hist_avg",
        F.lit(baseline.BASELINE).alias("model"))


def target_rule(spark: SparkSession, data_dir: str, target: float = insights.DEFAULT_TARGET,
                alert_pct: float = insights.DEFAULT_ALERT_PCT) -> DataFrame:
    """Recommendation 1 per series: next-month forecast against the target."""
    rule = insights.target_rule(_kpi_facts(spark, data_dir, target), alert_pct)
    return rule.select("series_id", "rule_no", "kind", "forecast", "attainment", "message")


def trend_rule(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Recommendation 2 per series: mean forecast against the historical mean."""
    frame = naive_frame(spark, data_dir)
    fc = baseline.seasonal_naive_forecast(frame, KEYS, horizon)
    facts = (
        fc.groupBy(*KEYS).agg(F.avg("yhat").alias("forecast_avg"))
        .join(frame.groupBy(*KEYS).agg(F.avg("y").alias("hist_avg")), list(KEYS))
    )
    return insights.trend_rule(facts).select("series_id", "rule_no", "kind", "forecast_avg", "hist_avg", "message")


def next_month(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Next-month forecast and band, and the forecast's first and last months."""
    fc = baseline.seasonal_naive_forecast(naive_frame(spark, data_dir), KEYS, horizon)
    first = F.min_by(F.struct("ds", "yhat", "yhat_lower", "yhat_upper"), F.col("ds"))
    return fc.groupBy(*KEYS).agg(
        first.alias("_first"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")
    ).select("series_id", "_first.*", "first_ds", "last_ds")


def history_with_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Each series' actual months followed by its forecast and band."""
    frame = naive_frame(spark, data_dir)
    null = F.lit(None).cast("double")
    actual = frame.select("series_id", F.lit("actual").alias("kind"), "ds", F.col("y").cast("double").alias("y"),
                          null.alias("yhat"), null.alias("yhat_lower"), null.alias("yhat_upper"))
    fc = baseline.seasonal_naive_forecast(frame, KEYS, horizon).select(
        "series_id", F.lit("forecast").alias("kind"), "ds", null.alias("y"),
        F.col("yhat").cast("double").alias("yhat"), "yhat_lower", "yhat_upper")
    return actual.unionByName(fc)


# Reference SQL (DuckDB) ---------------------------------------------------

SERIES_SQL = """
usable AS (
  SELECT series_id, ds, CASE WHEN isinf(y) THEN 0.0 ELSE y END AS y FROM monthly_history
  WHERE ds IS NOT NULL AND y IS NOT NULL AND NOT isnan(y)),
prepared AS (
  SELECT series_id, ds, y,
         CAST(row_number() OVER (PARTITION BY series_id ORDER BY ds, y) - 1 AS INTEGER) AS t,
         CAST(COUNT(*) OVER (PARTITION BY series_id) AS INTEGER) AS n
  FROM usable),
split AS (
  SELECT *, n - n_test AS n_train FROM (
    SELECT *, CAST(CASE WHEN n >= 24 THEN 12 WHEN n >= 12 THEN greatest(3, n // 4)
                        ELSE greatest(2, n // 3) END AS INTEGER) AS n_test
    FROM prepared WHERE n >= 6)),
bt AS (
  SELECT a.series_id, a.ds, a.y, a.t, b.y AS yhat
  FROM split a JOIN split b ON a.series_id = b.series_id
   AND b.t = a.n_train - least(12, a.n_train) + ((a.t - a.n_train) % least(12, a.n_train))
  WHERE a.t >= a.n_train),
metrics AS (
  SELECT series_id, AVG(abs(y - yhat)) AS mae, sqrt(AVG((y - yhat) * (y - yhat))) AS rmse,
         COALESCE(100 * AVG(abs(y - yhat) / abs(y)) FILTER (WHERE y <> 0), 0) AS mape
  FROM bt GROUP BY series_id),
fc AS (
  SELECT l.series_id, r.h, CAST(l.ds + to_months(CAST(r.h + 1 AS INTEGER)) AS DATE) AS ds, b.y AS yhat
  FROM split l CROSS JOIN range(12) AS r(h)
  JOIN split b ON b.series_id = l.series_id AND b.t = l.n - least(12, l.n) + (r.h % least(12, l.n))
  WHERE l.t = l.n - 1),
band AS (
  SELECT f.series_id, f.h, f.ds, f.yhat, greatest(0, f.yhat - 1.96 * m.rmse) AS yhat_lower,
         f.yhat + 1.96 * m.rmse AS yhat_upper
  FROM fc f JOIN metrics m USING (series_id)),
nxt AS (
  SELECT l.series_id, CAST(l.ds + to_months(1) AS DATE) AS ds, b.y AS forecast
  FROM split l JOIN split b ON b.series_id = l.series_id AND b.t = l.n - least(12, l.n)
  WHERE l.t = l.n - 1)
"""


def _with_series(body: str) -> str:
    return "WITH " + SERIES_SQL + body


PREPARE_SERIES_SQL = _with_series("SELECT series_id, ds, y, t, n FROM prepared")

HISTORY_GATE_SQL = """
SELECT series_id,
       CAST(COUNT(*) FILTER (WHERE ds IS NOT NULL AND y IS NOT NULL AND NOT isnan(y)) AS INTEGER) AS months,
       COUNT(*) FILTER (WHERE ds IS NOT NULL AND y IS NOT NULL AND NOT isnan(y)) >= 6 AS eligible
FROM monthly_history GROUP BY series_id
"""

HOLDOUT_SPLIT_SQL = _with_series("SELECT series_id, ds, y, t, n, n_test, t >= n - n_test AS is_test FROM split")

LAG_FEATURES_SQL = _with_series("SELECT series_id, ds, t, " + ", ".join(
    f"CASE WHEN {k} <= least(12, n_train - 1) THEN lag(y, {k}) OVER (PARTITION BY series_id ORDER BY t) END"
    f" AS lag_{k}" for k in range(1, 13)) + " FROM split")

ROLLING_MEANS_SQL = _with_series("SELECT series_id, ds, t, " + ", ".join(
    f"CASE WHEN n >= {k} THEN AVG(y) OVER (PARTITION BY series_id ORDER BY t ROWS BETWEEN {k} PRECEDING"
    f" AND 1 PRECEDING) END AS rm{k}" for k in (3, 6, 12)) + " FROM prepared")

ROLLING_STD_SQL = _with_series("""
SELECT series_id, ds, t,
       CASE WHEN n >= 3 THEN COALESCE(stddev_samp(y) OVER (PARTITION BY series_id ORDER BY t
                                      ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) END AS rstd3
FROM prepared
""")

CYCLE_FEATURES_SQL = _with_series("""
SELECT series_id, ds, t, t AS trend, CAST(t % 12 + 1 AS INTEGER) AS month,
       sin(2 * pi() * (t % 12 + 1) / 12) AS month_sin, cos(2 * pi() * (t % 12 + 1) / 12) AS month_cos
FROM prepared
""")

FIRST_DIFFERENCE_SQL = _with_series("""
SELECT series_id, ds, t, y - lag(y) OVER (PARTITION BY series_id ORDER BY t) AS diff_1 FROM prepared
""")

MINMAX_SCALE_SQL = _with_series("""
, r AS (SELECT *, MIN(y) FILTER (WHERE t < n_train) OVER (PARTITION BY series_id) AS lo,
                  MAX(y) FILTER (WHERE t < n_train) OVER (PARTITION BY series_id) AS hi FROM split)
SELECT series_id, ds, t, y, lo, hi, CASE WHEN hi = lo THEN 0 ELSE (y - lo) / (hi - lo) END AS scaled FROM r
""")

HOLIDAY_FEATURES_SQL = _with_series("""
, hol AS (SELECT CAST(date_trunc('month', ds) AS DATE) AS m, list_sort(list(DISTINCT lower(trim(holiday)))) AS hs
          FROM holiday_calendar GROUP BY 1),
months AS (SELECT DISTINCT series_id, ds FROM prepared)
SELECT p.series_id, p.ds, COALESCE(h.hs, []) AS holidays
FROM months p LEFT JOIN hol h ON CAST(date_trunc('month', p.ds) AS DATE) = h.m
""")

FUTURE_MONTHS_SQL = _with_series("""
, last AS (SELECT series_id, MAX(ds) AS ds FROM split GROUP BY series_id)
SELECT series_id, CAST(r.h AS INTEGER) AS h, CAST(date_trunc('month', ds + to_months(CAST(r.h AS INTEGER))) AS DATE) AS ds
FROM last CROSS JOIN range(1, 13) AS r(h)
""")

SEASONAL_NAIVE_BACKTEST_SQL = _with_series("SELECT series_id, 'Baseline' AS model, ds, y, yhat FROM bt")

MODEL_COMPARISON_SQL = _with_series("""
SELECT series_id, 'Baseline' AS model, 'Referencia' AS kind, mae, rmse, mape FROM metrics
""")

BASELINE_FORECAST_RUN_SQL = _with_series("""
SELECT series_id, 'Baseline' AS model, ds, yhat, yhat_lower, yhat_upper FROM band
""")

ACCURACY_GRADE_SQL = _with_series("""
SELECT series_id, mape, CASE WHEN mape <= 10 THEN 'excellent' WHEN mape <= 20 THEN 'good'
                            WHEN mape <= 30 THEN 'moderate' ELSE 'low' END AS grade FROM metrics
""")

ACCURACY_RULE_SQL = _with_series("""
SELECT series_id, 6 AS rule_no, 'strategic' AS kind, 'Baseline' AS model, mape,
       CASE WHEN mape <= 10 THEN 'excellent' WHEN mape <= 20 THEN 'good'
            WHEN mape <= 30 THEN 'moderate' ELSE 'low' END AS grade FROM metrics
""")

ATTAINMENT_ALERT_SQL = _with_series("""
, a AS (SELECT series_id, 100 * forecast / 500000.0 AS attainment FROM nxt)
SELECT series_id, attainment,
       CASE WHEN attainment < 90 THEN 'warning' WHEN attainment >= 100 THEN 'success' ELSE 'none' END AS alert,
       CASE WHEN attainment >= 90 AND attainment >= 100 THEN attainment - 100 END AS surplus_pct
FROM a
""")

ATTAINMENT_BAND_SQL = _with_series("""
, a AS (SELECT series_id, 100 * forecast / 500000.0 AS attainment FROM nxt)
SELECT series_id, attainment,
       CASE WHEN attainment < 70 THEN 'well_below' WHEN attainment < 90 THEN 'slightly_below'
            WHEN attainment <= 110 THEN 'on_target' ELSE 'above' END AS band
FROM a
""")

KPI_SUMMARY_SQL = _with_series("""
, h AS (SELECT series_id, AVG(y) AS hist_avg FROM split GROUP BY series_id)
SELECT series_id, ds, forecast, 500000.0 AS target, 100 * forecast / 500000.0 AS attainment, hist_avg,
       'Baseline' AS model
FROM nxt JOIN h USING (series_id)
""")

TARGET_RULE_SQL = _with_series("""
SELECT series_id, 1 AS rule_no, CASE WHEN 100 * forecast / 500000.0 < 90 THEN 'alert' ELSE 'positive' END AS kind,
       forecast, 100 * forecast / 500000.0 AS attainment
FROM nxt
""")

TREND_RULE_SQL = _with_series("""
, f AS (SELECT series_id, AVG(yhat) AS forecast_avg FROM fc GROUP BY series_id),
h AS (SELECT series_id, AVG(y) AS hist_avg FROM split GROUP BY series_id)
SELECT series_id, 2 AS rule_no, CASE WHEN forecast_avg < 0.95 * hist_avg THEN 'alert' ELSE 'positive' END AS kind,
       forecast_avg, hist_avg
FROM f JOIN h USING (series_id)
""")

NEXT_MONTH_SQL = _with_series("""
SELECT series_id, MIN(ds) AS ds, arg_min(yhat, ds) AS yhat, arg_min(yhat_lower, ds) AS yhat_lower,
       arg_min(yhat_upper, ds) AS yhat_upper, MIN(ds) AS first_ds, MAX(ds) AS last_ds
FROM band GROUP BY series_id
""")

HISTORY_WITH_FORECAST_SQL = _with_series("""
SELECT series_id, 'actual' AS kind, ds, y, NULL::DOUBLE AS yhat, NULL::DOUBLE AS yhat_lower,
       NULL::DOUBLE AS yhat_upper FROM split
UNION ALL
SELECT series_id, 'forecast', ds, NULL, yhat, yhat_lower, yhat_upper FROM band
""")

FEATURE_MATRIX_SQL = _with_series("""
, f AS (
  SELECT series_id, ds, t, y, n, n_test, least(12, n_train - 1) AS L,
""" + "".join(
    f"         lag(y, {k}) OVER (PARTITION BY series_id ORDER BY t) AS p{k},\n" for k in range(1, 13)) + """
""" + "".join(
    f"         CASE WHEN n >= {k} THEN AVG(y) OVER (PARTITION BY series_id ORDER BY t ROWS BETWEEN {k} PRECEDING"
    f" AND 1 PRECEDING) END AS rm{k},\n" for k in (3, 6, 12)) + """
         CASE WHEN n >= 3 THEN COALESCE(stddev_samp(y) OVER (PARTITION BY series_id ORDER BY t
                                        ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) END AS rstd3
  FROM split)
SELECT series_id, ds, t, y,
""" + "".join(f"       CASE WHEN {k} <= L THEN p{k} END AS lag_{k},\n" for k in range(1, 13)) + """
       rm3, rm6, rm12, rstd3, CAST(t % 12 + 1 AS INTEGER) AS month,
       sin(2 * pi() * (t % 12 + 1) / 12) AS month_sin, cos(2 * pi() * (t % 12 + 1) / 12) AS month_cos,
       t AS trend, p1 - p2 AS diff_prev, t >= n - least(n_test, (n - L) // 2) AS is_test
FROM f WHERE t >= L
""")

SLIDING_SEQUENCES_SQL = _with_series("""
, r AS (SELECT *, MIN(y) FILTER (WHERE t < n_train) OVER (PARTITION BY series_id) AS lo,
                  MAX(y) FILTER (WHERE t < n_train) OVER (PARTITION BY series_id) AS hi,
               least(6, n_train // 2) AS k FROM split),
sc AS (SELECT *, CASE WHEN hi = lo THEN 0 ELSE (y - lo) / (hi - lo) END AS s FROM r),
l AS (SELECT *, [""" + ", ".join(
    f"lag(s, {k}) OVER (PARTITION BY series_id ORDER BY t)" for k in range(6, 0, -1)) + """] AS lags FROM sc)
SELECT series_id, ds, t, list_slice(lags, 7 - k, 6) AS inputs, s AS label, t >= n - n_test AS is_test
FROM l WHERE t >= k
""")

FILL_MONTH_GAPS_SQL = _with_series("""
, bounds AS (SELECT series_id, MIN(ds) AS lo, MAX(ds) AS hi FROM prepared GROUP BY series_id),
months AS (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS ds FROM bounds)
SELECT series_id, ds, y, false AS filled FROM prepared
UNION ALL
SELECT m.series_id, m.ds, 0.0, true FROM months m
WHERE NOT EXISTS (SELECT 1 FROM prepared p WHERE p.series_id = m.series_id AND p.ds = m.ds)
""")

#: Reference SQL per job name.
REFERENCE_SQL = {
    "feature_matrix": FEATURE_MATRIX_SQL,
    "sliding_sequences": SLIDING_SEQUENCES_SQL,
    "fill_month_gaps": FILL_MONTH_GAPS_SQL,
    "prepare_series": PREPARE_SERIES_SQL,
    "history_gate": HISTORY_GATE_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "rolling_means": ROLLING_MEANS_SQL,
    "rolling_std": ROLLING_STD_SQL,
    "cycle_features": CYCLE_FEATURES_SQL,
    "first_difference": FIRST_DIFFERENCE_SQL,
    "minmax_scale": MINMAX_SCALE_SQL,
    "holiday_features": HOLIDAY_FEATURES_SQL,
    "future_months": FUTURE_MONTHS_SQL,
    "seasonal_naive_backtest": SEASONAL_NAIVE_BACKTEST_SQL,
    "model_comparison": MODEL_COMPARISON_SQL,
    "baseline_forecast_run": BASELINE_FORECAST_RUN_SQL,
    "accuracy_grade": ACCURACY_GRADE_SQL,
    "accuracy_rule": ACCURACY_RULE_SQL,
    "attainment_alert": ATTAINMENT_ALERT_SQL,
    "attainment_band": ATTAINMENT_BAND_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "target_rule": TARGET_RULE_SQL,
    "trend_rule": TREND_RULE_SQL,
    "next_month": NEXT_MONTH_SQL,
    "history_with_forecast": HISTORY_WITH_FORECAST_SQL,
}
