"""The seasonal-naive model over many series at once.

For a series with ``n_train`` training rows and season ``s = min(12,
n_train)``, holdout step ``i`` (from 0) predicts the training value at
position ``n_train - s + (i mod s)``: the same step of the last training
season, wrapping round. The forecast repeats the last ``min(12, n)`` values
of the whole series the same way.

Implementation: the last season of the training rows and of the whole series
are gathered per series as small sorted arrays (at most 12 elements) by a
window aggregate over the series partitioning, and each holdout or forecast
step indexes into them. The backtest, its RMSE, and the forecast with its
band therefore come out of one shuffle, with no self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Keys = Sequence[str]

BASELINE = "Baseline"
#: Longest season of the seasonal-naive model (monthly data).
SEASON = 12
#: Normal quantile of a two-sided 95% band.
Z95 = 1.96


def _tail(cond, keys: Keys):
    part = Window.partitionBy(*keys)
    return F.array_sort(F.collect_list(F.when(cond, F.struct("t", "y"))).over(part))


def floor_zero(c):
    """``max(0, c)`` that keeps null as null."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def seasonal_naive_frame(split: DataFrame, keys: Keys = ("series_id",), season: int = SEASON) -> DataFrame:
    """Every row of ``split`` with the seasonal-naive holdout prediction
    ``yhat`` (null on training rows), the series' holdout ``rmse`` and the
    arrays ``_train_tail`` and ``_tail`` used for forecasting."""
    t, n, n_train = F.col("t"), F.col("n"), F.col("n_train")
    s_train = F.least(F.lit(season), n_train)
    s_all = F.least(F.lit(season), n)
    part = Window.partitionBy(*keys)
    framed = (
        split.withColumn("_s_train", s_train)
        .withColumn("_s_all", s_all)
        .withColumn("_train_tail", _tail((t >= n_train - s_train) & (t < n_train), keys))
        .withColumn("_tail", _tail(t >= n - s_all, keys))
    )
    step = t - n_train
    pick = F.element_at("_train_tail", (F.pmod(step, F.col("_s_train")) + 1).cast("int"))["y"]
    framed = framed.withColumn("yhat", F.when(F.col("is_test"), pick))
    err2 = F.when(F.col("is_test"), F.pow(F.col("y").cast("double") - F.col("yhat").cast("double"), 2))
    return framed.withColumn("rmse", F.sqrt(F.avg(err2).over(part)))


def seasonal_naive_backtest(frame: DataFrame, keys: Keys = ("series_id",)) -> DataFrame:
    """Holdout rows with their actual ``y`` and prediction ``yhat``."""
    return frame.filter(F.col("is_test")).select(
        *keys, F.lit(BASELINE).alias("model"), "ds", "t", "y", "yhat"
    )


def seasonal_naive_forecast(frame: DataFrame, keys: Keys = ("series_id",), horizon: int = 12,
                            z: float = Z95) -> DataFrame:
    """``horizon`` monthly steps after each series' last row, with a residual
    band ``yhat -/+ z * rmse`` (lower bound floored at 0). The margin does not
    grow with the horizon."""
    last = frame.filter(F.col("t") == F.col("n") - 1)
    steps = last.select(
        *keys, "ds", "rmse", "_tail", "_s_all",
        F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("h"),
    )
    yhat = F.element_at("_tail", (F.pmod(F.col("h"), F.col("_s_all")) + 1).cast("int"))["y"]
    return steps.select(
        *keys,
        F.lit(BASELINE).alias("model"),
        F.col("h").cast("int").alias("h"),
        F.add_months("ds", F.col("h") + 1).alias("ds"),
        yhat.alias("yhat"),
        "rmse",
    ).withColumns({
        "yhat_lower": floor_zero(F.col("yhat").cast("double") - F.lit(z) * F.col("rmse")),
        "yhat_upper": F.col("yhat").cast("double") + F.lit(z) * F.col("rmse"),
    })


def next_value(prepared: DataFrame, keys: Keys = ("series_id",), season: int = SEASON) -> DataFrame:
    """Seasonal-naive value for the month after each series' last row: the
    value at position ``n - min(season, n)``, with that month as ``ds``."""
    pick = F.col("t") == F.col("n") - F.least(F.lit(season), F.col("n"))
    part = Window.partitionBy(*keys)
    return (
        prepared.withColumn("_next", F.max(F.when(pick, F.col("y"))).over(part))
        .filter(F.col("t") == F.col("n") - 1)
        .select(*keys, F.add_months("ds", 1).alias("ds"), F.col("_next").alias("forecast"), "n")
    )
