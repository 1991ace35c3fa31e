"""Monthly series: preparation, history gate, holdout split, gap filling.

A series is a long table ``(keys..., ds, y)``. Preparation numbers each
series' rows by ``(ds, y)`` as ``t`` (from 0) and attaches its length ``n``.
Everything sized by a series' length (holdout, season, lags) is a column,
never a driver-side value, so one job handles series of any lengths.
All windows are partitioned by the series keys: one shuffle places each
series in one task, and later windows and aggregates reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Keys = Sequence[str]

#: Fewer usable months than this: the series is described but not forecast.
MIN_MONTHS = 6


def series_window(keys: Keys):
    return Window.partitionBy(*keys).orderBy("t")


def prepare_series(history: DataFrame, keys: Keys = ("series_id",)) -> DataFrame:
    """Drop rows whose ``ds`` or ``y`` is null (or NaN), turn an infinite ``y``
    into 0, number each series' rows by ``(ds, y)`` as ``t`` from 0 and attach
    the series length ``n``. Negative values and repeated rows stay."""
    y = F.col("y")
    usable = history.filter(F.col("ds").isNotNull() & y.isNotNull())
    if isinstance(history.schema["y"].dataType, (T.DoubleType, T.FloatType)):
        usable = usable.filter(~F.isnan(y)).withColumn(
            "y", F.when(F.abs(y) == float("inf"), F.lit(0.0)).otherwise(y)
        )
    order = Window.partitionBy(*keys).orderBy("ds", "y")
    return (
        usable.withColumn("t", (F.row_number().over(order) - 1).cast("int"))
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("int"))
    )


def history_gate(history: DataFrame, keys: Keys = ("series_id",),
                 min_months: int = MIN_MONTHS) -> DataFrame:
    """Usable months per series and whether there are enough to forecast.
    Series left with no usable row get ``months = 0``."""
    y = F.col("y")
    usable = F.col("ds").isNotNull() & y.isNotNull()
    if isinstance(history.schema["y"].dataType, (T.DoubleType, T.FloatType)):
        usable = usable & ~F.isnan(y)
    return (
        history.groupBy(*keys)
        .agg(F.count_if(usable).cast("int").alias("months"))
        .withColumn("eligible", F.col("months") >= min_months)
    )


def n_test_of(n: Column) -> Column:
    """Holdout size for a series of ``n`` rows: 12 from 24 rows on; a quarter
    (at least 3) from 12 rows on; otherwise a third (at least 2)."""
    return (
        F.when(n >= 24, F.lit(12))
        .when(n >= 12, F.greatest(F.lit(3), F.floor(n / 4).cast("int")))
        .otherwise(F.greatest(F.lit(2), F.floor(n / 3).cast("int")))
        .cast("int")
    )


def holdout_split(prepared: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Keep series with at least ``min_months`` rows and mark their holdout:
    adds ``n_test``, ``n_train`` and ``is_test`` (the last ``n_test`` rows)."""
    return (
        prepared.filter(F.col("n") >= min_months)
        .withColumn("n_test", n_test_of(F.col("n")))
        .withColumn("n_train", F.col("n") - F.col("n_test"))
        .withColumn("is_test", F.col("t") >= F.col("n_train"))
    )


def fill_month_gaps(prepared: DataFrame, keys: Keys = ("series_id",)) -> DataFrame:
    """Add a zero-sales row (``filled = true``) for every month missing between
    a series' first and last month. Existing rows keep ``filled = false``.

    Each row looks at the next row of its series; the months between them are
    generated in place, so no join and no second shuffle is needed.
    """
    w = series_window(keys)
    month, nxt = F.trunc("ds", "month"), F.trunc(F.lead("ds").over(w), "month")
    base = prepared.withColumn("_month", month).withColumn("_next", nxt)
    gaps = (
        base.filter(F.months_between(F.col("_next"), F.col("_month")) > 1)
        .select(*keys, F.explode(F.sequence(
            F.add_months(F.col("_month"), 1), F.add_months(F.col("_next"), -1),
            F.expr("INTERVAL 1 MONTH"))).alias("ds"))
        .withColumn("y", F.lit(0.0))
        .withColumn("filled", F.lit(True))
    )
    kept = base.select(*keys, "ds", F.col("y").cast("double").alias("y"), F.lit(False).alias("filled"))
    return kept.unionByName(gaps)


def future_months(split: DataFrame, keys: Keys = ("series_id",), horizon: int = 12) -> DataFrame:
    """The ``horizon`` month starts after each series' last observation,
    numbered ``h`` from 1."""
    last = split.groupBy(*keys).agg(F.max("ds").alias("_last"))
    return last.select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "_last"
    ).select(*keys, F.col("h").cast("int").alias("h"),
             F.trunc(F.add_months("_last", F.col("h")), "month").alias("ds"))
