"""Model features of prepared series, all by row position ``t``.

Lags, rolling statistics, cycle terms, differences, min-max scaling and
sliding input windows are window expressions over the series partitioning;
widths that depend on a series' length are columns, so each series gets its
own sizes in one pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.series import series_window

Keys = Sequence[str]

#: Most lags, rolling widths, and the cycle length of the features.
MAX_LAGS = 12
ROLLING_WIDTHS = (3, 6, 12)
CYCLE = 12
#: Longest input window of the sequence model.
MAX_SEQUENCE = 6


def n_lags_of(n_train: Column) -> Column:
    """Lags a series can use: ``min(12, n_train - 1)``."""
    return F.least(F.lit(MAX_LAGS), n_train - 1)


def lag_features(split: DataFrame, keys: Keys = ("series_id",)) -> DataFrame:
    """``lag_1``..``lag_12``: the value ``k`` rows back, only for ``k`` up to the
    series' lag count ``L``; null beyond it or before the series start."""
    w = series_window(keys)
    L = n_lags_of(F.col("n_train"))
    return split.withColumns({
        f"lag_{k}": F.when(F.lit(k) <= L, F.lag("y", k).over(w)).cast("double")
        for k in range(1, MAX_LAGS + 1)
    })


def rolling_means(prepared: DataFrame, keys: Keys = ("series_id",)) -> DataFrame:
    """``rm3``, ``rm6``, ``rm12``: mean of up to the previous 3, 6, 12 values,
    excluding the current one (null at ``t = 0``); a whole column is null for a
    series shorter than its width."""
    w = series_window(keys)
    return prepared.withColumns({
        f"rm{k}": F.when(F.col("n") >= k, F.avg(F.col("y").cast("double")).over(w.rowsBetween(-k, -1)))
        for k in ROLLING_WIDTHS
    })


def rolling_std(prepared: DataFrame, keys: Keys = ("series_id",)) -> DataFrame:
    """``rstd3``: sample standard deviation of up to the previous three values;
    0 with fewer than two; null for a series shorter than three."""
    w = series_window(keys)
    sd = F.stddev_samp(F.col("y").cast("double")).over(w.rowsBetween(-3, -1))
    return prepared.withColumn("rstd3", F.when(F.col("n") >= 3, F.coalesce(sd, F.lit(0.0))))


def cycle_features(prepared: DataFrame) -> DataFrame:
    """``trend = t``; ``month = t mod 12 + 1``, a position in a twelve-step cycle
    (not the calendar month); its sine and cosine."""
    month = (F.pmod(F.col("t"), F.lit(CYCLE)) + 1).cast("int")
    angle = F.lit(2 * math.pi) * month / F.lit(CYCLE)
    return prepared.withColumns({
        "trend": F.col("t").cast("int"),
        "month": month,
        "month_sin": F.sin(angle),
        "month_cos": F.cos(angle),
    })


def first_difference(prepared: DataFrame, keys: Keys = ("series_id",)) -> DataFrame:
    """``diff_1 = y[t] - y[t-1]``; null at ``t = 0``. Gaps are not filled."""
    w = series_window(keys)
    return prepared.withColumn("diff_1", (F.col("y") - F.lag("y", 1).over(w)).cast("double"))


def feature_matrix(split: DataFrame, keys: Keys = ("series_id",)) -> DataFrame:
    """Complete feature rows for the boosted model: lags, rolling means and
    deviation, cycle terms, trend and the previous change
    ``diff_prev = y[t-1] - y[t-2]`` (the change *into* the current month would
    reveal the target). Rows start at ``t = L``; the last
    ``min(n_test, (n - L) // 2)`` rows are the model's test rows."""
    w = series_window(keys)
    L = n_lags_of(F.col("n_train"))
    feats = cycle_features(rolling_std(rolling_means(lag_features(split, keys), keys), keys))
    feats = feats.withColumn(
        "diff_prev", (F.lag("y", 1).over(w) - F.lag("y", 2).over(w)).cast("double")
    )
    n_feat_test = F.least(F.col("n_test"), F.floor((F.col("n") - L) / 2).cast("int"))
    return (
        feats.filter(F.col("t") >= L)
        .withColumn("is_test", F.col("t") >= F.col("n") - n_feat_test)
    )


def minmax_scale(split: DataFrame, keys: Keys = ("series_id",)) -> DataFrame:
    """Scale each series by the min ``lo`` and max ``hi`` of its training rows
    (the holdout is not seen): ``scaled = (y - lo) / (hi - lo)``, 0 when
    ``hi = lo``. Holdout values may leave [0, 1]; ``unscale`` inverts it."""
    part = Window.partitionBy(*keys)
    train_y = F.when(F.col("t") < F.col("n_train"), F.col("y").cast("double"))
    scaled = (
        split.withColumn("lo", F.min(train_y).over(part))
        .withColumn("hi", F.max(train_y).over(part))
    )
    return scaled.withColumn(
        "scaled",
        F.when(F.col("hi") == F.col("lo"), F.lit(0.0))
        .otherwise((F.col("y") - F.col("lo")) / (F.col("hi") - F.col("lo"))),
    )


def unscale(scaled: Column, lo: Column, hi: Column) -> Column:
    """Inverse of ``minmax_scale``: ``lo + scaled * (hi - lo)``."""
    return lo + scaled * (hi - lo)


def sequence_length_of(n_train: Column) -> Column:
    """Input window of the sequence model: ``min(6, n_train // 2)``."""
    return F.least(F.lit(MAX_SEQUENCE), F.floor(n_train / 2).cast("int"))


def sliding_sequences(split: DataFrame, keys: Keys = ("series_id",)) -> DataFrame:
    """Scaled input windows (the previous ``k`` scaled values, oldest first)
    and the current scaled value as label, for rows with ``t >= k``."""
    scaled = minmax_scale(split, keys)
    w = series_window(keys)
    k = sequence_length_of(F.col("n_train"))
    lags = F.array(*[F.lag("scaled", j).over(w) for j in range(MAX_SEQUENCE, 0, -1)])
    return (
        scaled.withColumn("_lags", lags)
        .withColumn("k", k)
        .filter(F.col("t") >= F.col("k"))
        .withColumn("inputs", F.slice("_lags", F.lit(MAX_SEQUENCE + 1) - F.col("k"), F.col("k")))
        .withColumn("label", F.col("scaled"))
        .drop("_lags")
    )


def holiday_months(calendar: DataFrame) -> DataFrame:
    """Holiday names per calendar month, trimmed, lower-cased, distinct and
    sorted. One row per month, so joining it never multiplies rows."""
    return (
        calendar.filter(F.col("ds").isNotNull() & F.col("holiday").isNotNull())
        .groupBy(F.trunc("ds", "month").alias("_month"))
        .agg(F.array_sort(F.collect_set(F.lower(F.trim("holiday")))).alias("holidays"))
    )


def holiday_features(prepared: DataFrame, calendar: DataFrame, keys: Keys = ("series_id",)) -> DataFrame:
    """Attach to each distinct series month the holidays of that calendar month
    (an empty array when none). The calendar side has at most one row per
    month; the planner broadcasts it when its size allows."""
    months = prepared.select(*keys, "ds").distinct()
    hol = holiday_months(calendar)
    return (
        months.join(hol, F.trunc(months["ds"], "month") == hol["_month"], "left")
        .select(*keys, "ds", F.coalesce("holidays", F.array().cast("array<string>")).alias("holidays"))
    )
