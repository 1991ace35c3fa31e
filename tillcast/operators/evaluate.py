"""Scoring backtests, choosing a model per series, and bands.

The backtest of any model is a long table ``(keys..., model, ds, y, yhat)``.
Scoring groups it by series and model; selection is a window over each
series' few comparison rows; routing a series to its winner is a semi-join.
Winners stay in DataFrames and are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.baseline import Z95, floor_zero

Keys = Sequence[str]

#: Model names, in the order the models are run.
RUN_ORDER = ("Baseline", "Prophet", "SARIMA", "XGBoost", "LSTM")
#: Preference among near-equal models, simplest first.
PARSIMONY_ORDER = ("Baseline", "SARIMA", "Prophet", "XGBoost", "LSTM")
#: Model family of each model, as shown in the comparison table.
MODEL_KINDS = {
    "Baseline": "Referencia",
    "SARIMA": "Estadístico",
    "Prophet": "Estadístico",
    "XGBoost": "Machine Learning",
    "LSTM": "Deep Learning",
}
#: A model within this fraction of the best MAE counts as equally good.
TOLERANCE = 0.05
#: MAPE thresholds of the accuracy grades, in percent.
GRADES = ((10.0, "excellent"), (20.0, "good"), (30.0, "moderate"))


def _position(model: Column, order: Sequence[str]) -> Column:
    expr = F.lit(len(order))
    for i, name in reversed(list(enumerate(order))):
        expr = F.when(model == name, F.lit(i)).otherwise(expr)
    return expr


def model_kind(model: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, kind in MODEL_KINDS.items():
        expr = F.when(model == name, F.lit(kind)).otherwise(expr)
    return expr


def _finite(c: Column) -> Column:
    c = c.cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def backtest_vs_actual(predictions: DataFrame, actuals: DataFrame, keys: Keys = ("series_id",)) -> DataFrame:
    """Pair every model's holdout predictions with the actual values by series
    and month (and the row number ``t``, which only tells repeated rows of one
    month apart), never by array position."""
    return predictions.join(actuals.select(*keys, "ds", "t", "y"), [*keys, "ds", "t"])


def model_comparison(backtest: DataFrame, keys: Keys = ("series_id",)) -> DataFrame:
    """MAE, RMSE and MAPE per series and model over holdout pairs where both
    values are finite; a model with no such pair is left out. MAPE is in
    percent, skips zero actuals, and is 0 when every actual is 0."""
    y, yhat = F.col("y").cast("double"), F.col("yhat").cast("double")
    e = y - yhat
    return (
        backtest.filter(_finite(F.col("y")) & _finite(F.col("yhat")))
        .groupBy(*keys, "model")
        .agg(
            F.avg(F.abs(e)).alias("mae"),
            F.sqrt(F.avg(e * e)).alias("rmse"),
            F.coalesce(F.avg(F.when(y != 0, F.abs(e) / F.abs(y))) * 100.0, F.lit(0.0)).alias("mape"),
        )
        .withColumn("kind", model_kind(F.col("model")))
        .select(*keys, "model", "kind", "mae", "rmse", "mape")
    )


def select_model(comparison: DataFrame, keys: Keys = ("series_id",), tolerance: float = TOLERANCE,
                 order: Sequence[str] = PARSIMONY_ORDER, run_order: Sequence[str] = RUN_ORDER) -> DataFrame:
    """Per series: the winner, the first model in ``order`` whose MAE is within
    ``tolerance`` of the best; the lowest-MAE model (ties to the earlier in
    ``run_order``); and both MAEs."""
    best = F.min("mae").over(Window.partitionBy(*keys))
    ok = F.col("mae") <= F.col("_best") * (1 + tolerance)
    pref = F.struct(F.when(ok, F.lit(0)).otherwise(F.lit(1)), _position(F.col("model"), order), F.col("mae"))
    low = F.struct(F.col("mae"), _position(F.col("model"), run_order))
    return (
        comparison.withColumn("_best", best)
        .groupBy(*keys)
        .agg(
            F.min_by(F.struct("model", "mae"), pref).alias("_w"),
            F.min_by("model", low).alias("lowest"),
            F.min("mae").alias("best_mae"),
        )
        .select(*keys, F.col("_w.model").alias("winner"), F.col("_w.mae").alias("winner_mae"),
                "lowest", "best_mae")
    )


def parsimony_gap(selection: DataFrame) -> DataFrame:
    """How much worse the winner's MAE is than the lowest, in percent; null
    when the winner is the lowest-MAE model or the lowest MAE is 0."""
    gap = F.when(
        (F.col("winner") != F.col("lowest")) & (F.col("best_mae") != 0),
        (F.col("winner_mae") - F.col("best_mae")) * 100.0 / F.col("best_mae"),
    )
    return selection.withColumn("gap_pct", gap)


def selected_model_metrics(comparison: DataFrame, selection: DataFrame, keys: Keys = ("series_id",)) -> DataFrame:
    """The comparison row of each series' chosen model."""
    chosen = selection.select(*keys, F.col("winner").alias("model"))
    return comparison.join(chosen, [*keys, "model"], "left_semi")


def accuracy_grade(mape: Column) -> Column:
    """excellent up to 10%, good up to 20%, moderate up to 30%, else low."""
    expr = F.lit("low")
    for limit, name in reversed(GRADES):
        expr = F.when(mape <= limit, F.lit(name)).otherwise(expr)
    return F.when(mape.isNotNull(), expr)


def residual_intervals(forecast: DataFrame, comparison: DataFrame, keys: Keys = ("series_id",),
                       z: float = Z95) -> DataFrame:
    """Band ``yhat -/+ z * holdout RMSE`` of the forecast's model; the lower
    bound is floored at 0, and the margin does not grow with the horizon.
    Rows that bring both bounds keep them (the lower one floored at 0);
    ``band`` says which it is, ``own`` or ``residual``."""
    bounds = {"yhat_lower", "yhat_upper"} <= set(forecast.columns)
    own = _finite(F.col("yhat_lower")) & _finite(F.col("yhat_upper")) if bounds else F.lit(False)
    margin = F.lit(z) * F.col("rmse")

    def bound(name: str, residual: Column) -> Column:
        return F.when(own, F.col(name)).otherwise(residual) if bounds else residual

    rm = comparison.select(*keys, "model", "rmse")
    return forecast.join(rm, [*keys, "model"], "left").withColumns({
        "band": F.when(own, "own").otherwise("residual"),
        "yhat_lower": floor_zero(bound("yhat_lower", F.col("yhat") - margin)),
        "yhat_upper": bound("yhat_upper", F.col("yhat") + margin),
    })


def final_forecast(forecasts: DataFrame, selection: DataFrame, comparison: DataFrame,
                   series_mean: DataFrame, keys: Keys = ("series_id",), z: float = Z95) -> DataFrame:
    """Each series' forecast by its winner: a semi-join routes the series to
    that model's rows; a missing ``yhat`` becomes the series mean. The band is
    the winner's own where its rows bring one, else its residual band. Missing
    bounds stay missing."""
    chosen = selection.select(*keys, F.col("winner").alias("model"))
    routed = forecasts.join(chosen, [*keys, "model"], "left_semi")
    filled = (
        routed.join(series_mean, list(keys), "left")
        .withColumn("yhat", F.coalesce(F.nanvl(F.col("yhat").cast("double"), F.lit(None).cast("double")),
                                       F.col("mean_y")))
        .drop("mean_y", "rmse")
    )
    return residual_intervals(filled, comparison, keys, z)
