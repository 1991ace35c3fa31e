"""Hand-worked cases for each cleaning rule and each threshold boundary.

All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.operators import baseline, clean, evaluate, insights, rankings, rollups, series
from tillcast.sources.erp import ERP_COLUMNS

# doc_id, doc_fecha, fecha_negocio, doc_anulada, d_item, d_family, d_major, d_cantidad, d_valor
DIRTY = [
    ("1", "2024-01-01 08:15:00", "2024-01-01", "0", "coffee", "drinks", "1", "2", "6.00"),
    ("1", "2024-01-01 08:15:00", "2024-01-01", "0", "bagel", "food", "2", "1", "4.00"),
    ("2", "2024-02-01 00:30:00", "2024-01-31", "0", "coffee", "drinks", "1", "1", "3.00"),
    ("3", "bad", "2024-02-05", "x", "tea", "drinks", None, "x", "5.00"),
    ("4", "2024-02-05 17:00:00", "2024-02-05", "0.9", None, None, "1", "1", "2.00"),
    (None, "2024-02-05 17:30:00", "2024-02-05", None, "bagel", "food", "2", "1", "4.00"),
    ("5", "2024-02-06 09:00:00", "bad", "0", "coffee", "drinks", "1", "1", "3.00"),
    ("6", "2024-02-06 09:00:00", "2024-02-06", "1.0", "coffee", "drinks", "1", "1", "3.00"),
    ("7", "2024-02-06 09:00:00", "2024-02-06", "0", "bag", "other", "6.0", "1", "1.00"),
    ("8", "2024-02-06 09:00:00", "2024-02-06", "0", "coffee", "drinks", "1", "-1", "-3.00"),
    ("9", "2024-02-06 09:00:00", "2024-02-06", "0", "coffee", "drinks", "1", "1", "0"),
    ("10", "2024-02-06 09:00:00", "2024-02-06", "0", "coffee", "drinks", "1", "1", "3,50"),
    ("11", "2024-02-06 09:00:00", "2024-02-06", "0", "coffee", "drinks", "1", "1", "NaN"),
]
FIELDS = ("doc_id", "doc_fecha", "fecha_negocio", "doc_anulada", "d_item", "d_family", "d_major",
          "d_cantidad", "d_valor")


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for i, r in enumerate(DIRTY):
        values = dict(zip(FIELDS, r))
        full = [values.get(c) for c in ERP_COLUMNS]
        full[ERP_COLUMNS.index("doc_ruc_compania")] = "C1"
        full[ERP_COLUMNS.index("doc_serie_sucursal")] = "001"
        rows.append((*full, 1, i + 1))
    schema = ", ".join(f"{c} string" for c in ERP_COLUMNS) + ", export_id long, line_no long"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def lines(raw):
    return clean.clean_lines(raw).persist()


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_cleaning_keeps_six_of_thirteen(raw, lines):
    audit = clean.ingest_audit(raw).first()
    assert (audit.rows_read, audit.rows_valid) == (13, 6)
    reasons = as_map(clean.rejection_breakdown(raw), "reason", "lines")
    assert reasons == {"kept": 6, "undated": 1, "voided": 1, "non_commercial": 1, "non_positive": 4}


def test_rollups_of_the_clean_lines(lines):
    monthly = as_map(rollups.monthly_sales(lines), "ds", "y")
    assert {k.month: float(v) for k, v in monthly.items()} == {1: 13.0, 2: 11.0}
    daily = {r.business_date.isoformat(): (float(r.sales), r.transactions)
             for r in rollups.daily_sales(lines).collect()}
    assert daily == {"2024-01-01": (10.0, 1), "2024-01-31": (3.0, 1), "2024-02-05": (11.0, 2)}
    month_mean = as_map(rollups.month_seasonality(lines), "month", "avg_line_amount")
    assert month_mean[1] == pytest.approx(13 / 3) and month_mean[2] == pytest.approx(11 / 3)
    hourly = {k: float(v) for k, v in as_map(rollups.hourly_sales(lines), "hour", "sales").items()}
    assert hourly == {0: 8.0, 8: 10.0, 17: 6.0}
    weekday = as_map(rollups.weekday_pattern(lines), "weekday", "avg_line_amount")
    assert weekday == {0: pytest.approx(4.2), 2: pytest.approx(3.0)}
    ma = [float(r.ma3) for r in rollups.moving_average(rollups.monthly_sales(lines)).orderBy("ds").collect()]
    assert ma == [13.0, 12.0]


def test_item_rankings(lines):
    totals = rollups.product_totals(lines)
    assert {k: float(v) for k, v in as_map(totals, "item", "sales").items()} == {"coffee": 9, "bagel": 8, "tea": 5}
    curve = rankings.pareto_curve(totals)
    assert [round(r.cum_pct, 2) for r in curve.orderBy("rank").collect()] == [40.91, 77.27, 100.0]
    assert rankings.pareto_summary(curve).first().n_80 == 2
    low = rankings.low_rotation(totals).first()
    assert (low.threshold, low.n_low) == (pytest.approx(5.6), 1)


def test_history_gate_needs_six_months(lines):
    monthly = rollups.monthly_sales(lines)
    gate = series.history_gate(monthly, ("company",)).first()
    assert (gate.months, gate.eligible) == (2, False)


def _totals(spark, values):
    return spark.createDataFrame([("C1", f"i{i}", float(v)) for i, v in enumerate(values)],
                                 "company string, item string, sales double")


def test_pareto_boundaries(spark):
    def n80(values):
        return rankings.pareto_summary(rankings.pareto_curve(_totals(spark, values))).first().n_80
    assert n80([50, 30, 20]) == 2
    assert n80([90, 10]) == 0
    low = rankings.low_rotation(_totals(spark, [10, 20, 30, 100])).first()
    assert (low.threshold, low.n_low) == (pytest.approx(13.0), 1)


@pytest.mark.parametrize("values", [[7] * 3000, [i * i % 97 for i in range(3000)], [5], [3, 3], [1] * 2990 + [9] * 10])
def test_rankings_match_a_plain_sort(spark, values):
    totals = _totals(spark, values)
    order = sorted((-v, f"i{i}") for i, v in enumerate(values))
    ranked = {r.item: (r.rank, r.cum_sales) for r in rankings.ranked_with_offsets(totals).collect()}
    sums = np.cumsum([-v for v, _ in order])
    assert ranked == {item: (i + 1, sums[i]) for i, (_, item) in enumerate(order)}
    for q in (0.0, 0.1, 0.5, 0.999, 1.0):
        low = rankings.low_rotation(totals, q=q).first()
        threshold = np.quantile(values, q)
        assert low.threshold == pytest.approx(threshold)
        assert (low.n_low, low.n_items) == (sum(v <= low.threshold for v in values), len(values))


def test_equal_totals_are_ranked_in_many_parts(spark):
    """A window over the parts must never see more than a small share of the rows."""
    totals, seen = _totals(spark, [7] * 5000), []
    plain = rankings.join_key_values
    try:
        rankings.join_key_values = lambda rows, cuts, *rest: seen.append(cuts) or plain(rows, cuts, *rest)
        rankings.ranked_with_offsets(totals)
    finally:
        rankings.join_key_values = plain
    names = sorted(f"i{i}" for i in range(5000))
    cuts = [names.index(cut.name) for cut in seen[0].first()._cuts]
    assert len(cuts) > 60 and np.diff([0, *cuts, 5000]).max() < 500


def _series(spark, values, sid="s"):
    start = dt.date(2020, 1, 1)
    rows = [(sid, dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1), float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, ds date, y double")


def _naive(spark, values, horizon=12):
    split = series.holdout_split(series.prepare_series(_series(spark, values)))
    frame = baseline.seasonal_naive_frame(split)
    bt = baseline.seasonal_naive_backtest(frame)
    return bt, evaluate.model_comparison(bt).first(), baseline.seasonal_naive_forecast(frame, horizon=horizon)


def test_seasonal_naive_six_months(spark):
    bt, metrics, fc = _naive(spark, [10, 20, 30, 40, 50, 60], horizon=3)
    assert [r.yhat for r in bt.orderBy("t").collect()] == [10, 20]
    assert (metrics.mae, metrics.rmse, round(metrics.mape, 2)) == (40, 40, 73.33)
    rows = fc.orderBy("h").collect()
    assert [r.yhat for r in rows] == [10, 20, 30]
    assert [r.yhat_lower for r in rows] == [0, 0, 0]
    assert [round(r.yhat_upper, 1) for r in rows] == [88.4, 98.4, 108.4]


def test_seasonal_naive_trend(spark):
    _, metrics, fc = _naive(spark, [100 + t for t in range(24)], horizon=13)
    assert (metrics.mae, metrics.rmse) == (12, 12)
    rows = fc.orderBy("h").collect()
    assert rows[0].yhat == 112 and rows[12].yhat == rows[0].yhat
    assert (round(rows[0].yhat_lower, 2), round(rows[0].yhat_upper, 2)) == (88.48, 135.52)


def test_seasonal_naive_perfect_season(spark):
    _, metrics, fc = _naive(spark, list(range(12)) * 3)
    assert metrics.mae == 0
    assert fc.filter(F.col("yhat_upper") != F.col("yhat")).count() == 0


def test_holdout_never_feeds_predictions(spark):
    values = [float(v) for v in range(30)]
    changed = values[:-1] + [999.0]
    a, _, _ = _naive(spark, values)
    b, _, _ = _naive(spark, changed)
    assert [r.yhat for r in a.orderBy("t").collect()] == [r.yhat for r in b.orderBy("t").collect()]


def _comparison(spark, maes):
    rows = [("s", m, 0.0 + v, 0.0, 0.0) for m, v in maes.items()]
    return spark.createDataFrame(rows, "series_id string, model string, mae double, rmse double, mape double")


def test_parsimony_selection(spark):
    sel = evaluate.parsimony_gap(evaluate.select_model(_comparison(spark, {"Baseline": 105, "XGBoost": 100}))).first()
    assert (sel.winner, sel.lowest, sel.gap_pct) == ("Baseline", "XGBoost", pytest.approx(5.0))
    sel = evaluate.select_model(_comparison(spark, {"Baseline": 106, "SARIMA": 104, "Prophet": 100})).first()
    assert sel.winner == "SARIMA"


def test_error_metrics(spark):
    bt = spark.createDataFrame([("s", "m", 0.0, 10.0), ("s", "m", 100.0, 90.0),
                                ("z", "m", 0.0, 1.0), ("n", "m", 1.0, float("nan"))],
                               "series_id string, model string, y double, yhat double")
    got = {r.series_id: r for r in evaluate.model_comparison(bt).collect()}
    assert (got["s"].mae, got["s"].mape) == (10, 10)
    assert got["z"].mape == 0
    assert "n" not in got


def test_grades_and_bands(spark):
    df = spark.createDataFrame([(v,) for v in (10.0, 20.0, 30.0, 30.01)], "mape double")
    assert [r.g for r in df.select(evaluate.accuracy_grade(F.col("mape")).alias("g")).collect()] == \
        ["excellent", "good", "moderate", "low"]
    att = spark.createDataFrame([(v,) for v in (89.9, 90.0, 100.0)], "a double")
    alert, _ = insights.attainment_alert(F.col("a"))
    assert [r.x for r in att.select(alert.alias("x")).collect()] == ["warning", "none", "success"]
    att = spark.createDataFrame([(v,) for v in (69.9, 70.0, 90.0, 110.0, 110.1)], "a double")
    assert [r.x for r in att.select(insights.attainment_band(F.col("a")).alias("x")).collect()] == \
        ["well_below", "slightly_below", "on_target", "on_target", "above"]
    facts = spark.createDataFrame([(94.9, 100.0), (95.0, 100.0)], "forecast_avg double, hist_avg double")
    assert [r.kind for r in insights.trend_rule(facts).collect()] == ["alert", "positive"]


def test_sums_do_not_depend_on_partitioning(lines):
    a = rollups.monthly_sales(lines.repartition(1)).collect()
    b = rollups.monthly_sales(lines.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    assert not any(math.isnan(float(r.y)) for r in a)
