"""End-to-end jobs: every descriptive analysis at once, the recommendation
table, the executive report's tables, and the full first-load run from the
landing folder to report tables.

Clean lines are materialised once as a table partitioned by month (a write
to shared storage, which also cuts the lineage); every analysis then reads
only the columns it needs from that table instead of re-cleaning raw lines.
Each job writes its tables with ``sources.sinks.write_tables`` and returns a
catalog: one row per table with its row count and path.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.operators import baseline, evaluate, forecasting, insights, rankings, rollups, series, targets
from tillcast.operators.insights import as_recommendations
from tillcast.operators.models import boosted
from tillcast.plans import ingest as ingest_jobs
from tillcast.plans import series as series_jobs
from tillcast.session import scratch_path
from tillcast.sources.sinks import write_tables
from tillcast.sources.tables import load

COMPANY = ("company",)
BRANCH = ("company", "branch")

CATALOG_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("path", T.StringType()),
])


def catalog(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """One row per written table: its name, row count and path."""
    rows = [(name, spark.read.parquet(path).count(), path) for name, path in paths.items()]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def materialise_clean_lines(spark: SparkSession, raw: DataFrame, path: str | None = None) -> DataFrame:
    """Clean ``raw`` lines once into a month-partitioned table and read it back."""
    path = path or scratch_path(spark, "clean-lines")
    ingest_jobs.write_clean_lines(raw, path)
    return ingest_jobs.read_published_lines(spark, path)


def descriptive_tables(lines: DataFrame, keys: Sequence[str] = COMPANY, top_n: int = 10) -> dict[str, DataFrame]:
    """Every descriptive analysis of clean lines per ``keys``."""
    keys = list(keys)
    monthly = rollups.monthly_sales(lines, keys)
    totals = rollups.product_totals(lines, keys)
    curve = rankings.pareto_curve(totals, keys)
    family_totals = rollups.totals_by(lines, "family", keys)
    return {
        "monthly_trend": rollups.moving_average(monthly, keys),
        "month_seasonality": rollups.month_seasonality(lines, keys),
        "hourly_sales": rollups.hourly_sales(lines, keys),
        "weekday_pattern": rollups.weekday_pattern(lines, keys),
        "top_products": rankings.top_k(totals, top_n, keys).select(*keys, "rank", "item", "sales"),
        "pareto_curve": curve.select(*keys, "item", "sales", "rank", "cum_pct"),
        "pareto_summary": rankings.pareto_summary(curve, keys),
        "year_over_year": rollups.year_over_year_wide(lines, keys),
        "top_families": rankings.top_with_share(family_totals, 10, keys, "family").select(
            *keys, "rank", "family", "sales", "share_pct"),
        "low_rotation": rankings.low_rotation(totals, keys),
        "peak_hours": rankings.peak_hours(rollups.hourly_sales(lines, keys), keys).select(
            *keys, "share_pct", "hours_text"),
    }


def company_rules(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rules 3, 4 and 5 per company, in the recommendations schema."""
    subject = F.col("company")
    return (
        as_recommendations(insights.concentration_rule(tables["pareto_summary"]), "company", subject)
        .unionByName(as_recommendations(insights.low_rotation_rule(tables["low_rotation"]), "company", subject))
        .unionByName(as_recommendations(insights.staffing_rule(tables["peak_hours"]), "company", subject))
    )


def descriptive_analysis_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All descriptive analyses of the clean lines per company, written as
    tables; returns the catalog."""
    out_dir = out_dir or scratch_path(spark, "descriptive")
    lines = materialise_clean_lines(spark, load(spark, data_dir, "invoice_lines"), os.path.join(out_dir, "clean_lines"))
    paths = write_tables(descriptive_tables(lines), out_dir)
    return catalog(spark, paths)


def _series_rules(split: DataFrame, keys: Sequence[str], forecast: DataFrame, metrics: DataFrame,
                  target: float | DataFrame, alert_pct: float) -> DataFrame:
    """Rules 1, 2 and 6 per series from its forecast and chosen model's
    metrics; without a target there is no rule 1."""
    keys = list(keys)
    nxt = forecast.groupBy(*keys).agg(F.min_by("yhat", "ds").alias("forecast"), F.min("ds").alias("ds"),
                                      F.avg("yhat").alias("forecast_avg"))
    hist = split.groupBy(*keys).agg(F.avg(F.col("y").cast("double")).alias("hist_avg"))
    facts = nxt.join(hist, keys)
    if isinstance(target, DataFrame):
        facts = facts.join(target, [*keys, "ds"], "left").withColumn(
            "target", F.col("target").cast("double"))
    else:
        facts = facts.withColumn("target", F.lit(float(target)))
    facts = facts.withColumn("attainment", insights.attainment(F.col("forecast"), F.col("target")))
    subject = F.concat_ws("-", *[F.col(k) for k in keys])
    return (
        as_recommendations(insights.target_rule(facts.where("target IS NOT NULL"), alert_pct), "series", subject)
        .unionByName(as_recommendations(insights.trend_rule(facts), "series", subject))
        .unionByName(as_recommendations(insights.accuracy_rule(metrics), "series", subject))
    )


def _in_rule_order(df: DataFrame) -> DataFrame:
    return df.orderBy("rule_no", "subject_type", "subject")


def recommendations(spark: SparkSession, data_dir: str, target: float = insights.DEFAULT_TARGET,
                    alert_pct: float = insights.DEFAULT_ALERT_PCT) -> DataFrame:
    """The six recommendation rules: 1, 2 and 6 for every stored series (with
    the seasonal-naive model), 3, 4 and 5 for every company's clean lines."""
    split = series_jobs.split(spark, data_dir)
    frame = baseline.seasonal_naive_frame(split, series_jobs.KEYS)
    fc = baseline.seasonal_naive_forecast(frame, series_jobs.KEYS)
    metrics = evaluate.model_comparison(baseline.seasonal_naive_backtest(frame, series_jobs.KEYS), series_jobs.KEYS)
    per_series = _series_rules(split, series_jobs.KEYS, fc, metrics, target, alert_pct)
    lines = ingest_jobs.clean.clean_lines(load(spark, data_dir, "invoice_lines"))
    per_company = company_rules(descriptive_tables(lines))
    return _in_rule_order(per_series.unionByName(per_company))


def _branch_kpis(final: DataFrame, split: DataFrame, selection: DataFrame, goals: DataFrame,
                 alert_pct: float) -> DataFrame:
    nxt = final.groupBy(*BRANCH).agg(F.min_by(F.struct("ds", "yhat", "yhat_lower", "yhat_upper"), "ds").alias("n"))
    hist = split.groupBy(*BRANCH).agg(F.avg(F.col("y").cast("double")).alias("hist_avg"))
    kpis = (nxt.select(*BRANCH, "n.*").withColumnRenamed("yhat", "forecast")
            .join(goals, [*BRANCH, "ds"], "left")
            .join(hist, list(BRANCH))
            .join(selection.select(*BRANCH, F.col("winner").alias("model")), list(BRANCH))
            .withColumn("attainment", insights.attainment(F.col("forecast"), F.col("target"))))
    alert, surplus = insights.attainment_alert(F.col("attainment"), alert_pct)
    return kpis.withColumns({"alert": alert, "surplus_pct": surplus,
                             "band": insights.attainment_band(F.col("attainment"))})


def executive_report_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            alert_pct: float = insights.DEFAULT_ALERT_PCT) -> DataFrame:
    """The report's contents as tables: branch KPIs against targets, model
    comparison and forecast of the stored series, top products, hourly
    pattern, year over year and recommendations. Returns the catalog."""
    out_dir = out_dir or scratch_path(spark, "report")
    lines = materialise_clean_lines(spark, load(spark, data_dir, "invoice_lines"), os.path.join(out_dir, "clean_lines"))
    goals = targets.latest_targets(load(spark, data_dir, "sales_targets"))
    branch_split = series.holdout_split(series.prepare_series(rollups.monthly_sales(lines, BRANCH), BRANCH))
    b_rows = forecasting.baseline_rows(branch_split, BRANCH)
    _, b_sel, b_final = forecasting.select_and_forecast(b_rows, branch_split, BRANCH)
    split = series_jobs.split(spark, data_dir)
    frame = baseline.seasonal_naive_frame(split, series_jobs.KEYS)
    comparison = evaluate.model_comparison(baseline.seasonal_naive_backtest(frame, series_jobs.KEYS), series_jobs.KEYS)
    forecast = baseline.seasonal_naive_forecast(frame, series_jobs.KEYS).select(
        "series_id", "model", "ds", "yhat", "yhat_lower", "yhat_upper")
    desc = descriptive_tables(lines)
    recs = _in_rule_order(_series_rules(split, series_jobs.KEYS, forecast, comparison, insights.DEFAULT_TARGET,
                                        alert_pct).unionByName(company_rules(desc)))
    tables = {
        "kpis": _branch_kpis(b_final, branch_split, b_sel, goals, alert_pct),
        "model_comparison": comparison.withColumn("grade", evaluate.accuracy_grade(F.col("mape"))),
        "forecast": forecast,
        "top_products": desc["top_products"],
        "hourly_pattern": desc["hourly_sales"],
        "year_over_year": desc["year_over_year"],
        "recommendations": recs,
    }
    return catalog(spark, write_tables(tables, out_dir))


def first_load_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      models: Sequence[str] = forecasting.ALL_MODELS, trees: int = boosted.TREES,
                      alert_pct: float = insights.DEFAULT_ALERT_PCT) -> DataFrame:
    """The full first load: ingest the landing folder (audit plus clean lines
    by month and file), describe the clean lines per company, backtest the
    five model families on every branch's monthly series with enough
    history, select by parsimony, forecast with bands, compare next month
    with the branch's sales target, and write KPIs, recommendations and the
    report's tables. Returns the catalog of written tables."""
    out_dir = out_dir or scratch_path(spark, "first-load")
    store = os.path.join(out_dir, "landing")
    audit = ingest_jobs.ingest(spark, load(spark, data_dir, "landed_files"),
                               load(spark, data_dir, "invoice_lines"), store)
    lines = ingest_jobs.read_clean_lines(spark, store)
    desc = descriptive_tables(lines)
    monthly = rollups.monthly_sales(lines, BRANCH)
    gate = series.history_gate(monthly, BRANCH)
    split = series.holdout_split(series.prepare_series(monthly, BRANCH)).checkpoint(eager=True)
    rows, comparison, selection, final = forecasting.forecast_run(
        split, BRANCH, load(spark, data_dir, "holiday_calendar"), models, trees=trees)
    goals = targets.latest_targets(load(spark, data_dir, "sales_targets"))
    metrics = evaluate.selected_model_metrics(comparison, selection, BRANCH)
    goals_for_rules = goals.select(*BRANCH, "ds", "target")
    recs = _in_rule_order(_series_rules(split, BRANCH, final, metrics, goals_for_rules, alert_pct)
                          .unionByName(company_rules(desc)))
    tables = {
        "ingest_audit": audit,
        **desc,
        "history_gate": gate,
        "backtest": rows.filter(F.col("kind").isin("backtest", "error")),
        "model_comparison": comparison.withColumn("grade", evaluate.accuracy_grade(F.col("mape"))),
        "model_selection": evaluate.parsimony_gap(selection),
        "forecast": final,
        "kpis": _branch_kpis(final, split, selection, goals, alert_pct),
        "recommendations": recs,
    }
    return catalog(spark, write_tables(tables, os.path.join(out_dir, "report")))
