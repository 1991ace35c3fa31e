"""KPIs, target attainment and the six recommendation rules.

Each rule is one row per subject (a series or a company) built from
one-row-per-subject facts with ``when`` chains; the messages are composed
only from the computed facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.text import money, percent
from tillcast.operators.evaluate import accuracy_grade

Keys = Sequence[str]

#: Default monthly sales goal and alert threshold (percent of the goal).
DEFAULT_TARGET = 500_000.0
DEFAULT_ALERT_PCT = 90.0
#: A mean forecast under this share of the historical mean is a falling trend.
TREND_RATIO = 0.95
#: Attainment bands: under 70 well below, under 90 slightly below, up to 110
#: on target, otherwise above.
BANDS = ((70.0, "well_below", "lt"), (90.0, "slightly_below", "lt"), (110.0, "on_target", "le"))


def attainment(forecast: Column, target: Column) -> Column:
    """``100 * forecast / target``; null when the target is null or 0."""
    return F.try_divide(forecast.cast("double") * 100.0, target.cast("double"))


def attainment_alert(att: Column, alert_pct: float = DEFAULT_ALERT_PCT) -> tuple[Column, Column]:
    """(alert, surplus): ``warning`` under ``alert_pct``; ``success`` at 100 or
    more, with the surplus over 100; otherwise ``none``."""
    alert = F.when(att < alert_pct, "warning").when(att >= 100, "success").otherwise("none")
    surplus = F.when(alert == "success", att - 100.0)
    return alert, surplus


def attainment_band(att: Column) -> Column:
    """The band of an attainment; ignores the alert threshold."""
    expr = F.lit("above")
    for limit, name, op in reversed(BANDS):
        cond = att < limit if op == "lt" else att <= limit
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return F.when(att.isNotNull(), expr)


def target_rule(facts: DataFrame, alert_pct: float = DEFAULT_ALERT_PCT) -> DataFrame:
    """Rule 1: ``alert`` when the next-month forecast is under ``alert_pct``
    percent of the target, else ``positive``. Needs ``forecast``, ``target``
    and ``attainment`` columns."""
    kind = F.when(F.col("attainment") < alert_pct, "alert").otherwise("positive")
    message = F.when(
        kind == "alert",
        F.concat(F.lit("Next month's forecast of "), money("forecast"), F.lit(" reaches "),
                 percent("attainment"), F.lit(" of the "), money("target"),
                 F.lit(" target, under the "), F.lit(f"{alert_pct:g}%"), F.lit(" alert line.")),
    ).otherwise(
        F.concat(F.lit("Next month's forecast of "), money("forecast"), F.lit(" reaches "),
                 percent("attainment"), F.lit(" of the "), money("target"), F.lit(" target."))
    )
    return facts.withColumns({"rule_no": F.lit(1), "kind": kind, "title": F.lit("Sales target"),
                              "message": message})


def trend_rule(facts: DataFrame, ratio: float = TREND_RATIO) -> DataFrame:
    """Rule 2: ``alert`` when the mean forecast over the horizon is under
    ``ratio`` times the historical monthly mean, else ``positive``. Needs
    ``forecast_avg`` and ``hist_avg``."""
    kind = F.when(F.col("forecast_avg") < F.col("hist_avg") * ratio, "alert").otherwise("positive")
    change = F.try_divide((F.col("forecast_avg") - F.col("hist_avg")) * 100.0, F.col("hist_avg"))
    message = F.concat(
        F.lit("Forecast monthly mean "), money("forecast_avg"), F.lit(" against a historical mean of "),
        money("hist_avg"), F.lit(" ("), percent(change), F.lit(").")
    )
    return facts.withColumns({"rule_no": F.lit(2), "kind": kind, "title": F.lit("Sales trend"),
                              "message": message})


def concentration_rule(pareto: DataFrame) -> DataFrame:
    """Rule 3, always emitted: how concentrated sales are in few items."""
    message = F.concat(
        F.col("n_80").cast("string"), F.lit(" of "), F.col("n_items").cast("string"),
        F.lit(" items ("), percent("pct_items"), F.lit(") make up at most 80% of sales. Top items: "),
        F.coalesce(F.col("top5"), F.lit("")), F.lit(".")
    )
    return pareto.withColumns({"rule_no": F.lit(3), "kind": F.lit("strategic"),
                               "title": F.lit("Sales concentration"), "message": message})


def low_rotation_rule(low: DataFrame) -> DataFrame:
    """Rule 4, always emitted: items selling at or below the 10th percentile."""
    message = F.concat(
        F.col("n_low").cast("string"), F.lit(" items sold at most "), money("threshold"),
        F.lit(" each over the whole history (10th percentile of item sales); review them.")
    )
    return low.withColumns({"rule_no": F.lit(4), "kind": F.lit("operational"),
                            "title": F.lit("Low-rotation items"), "message": message})


def staffing_rule(peaks: DataFrame) -> DataFrame:
    """Rule 5: the peak sales hours and their share, to plan staff."""
    message = F.concat(
        F.lit("Peak sales hours "), F.col("hours_text"), F.lit(" hold "), percent("share_pct"),
        F.lit(" of sales.")
    )
    return peaks.withColumns({"rule_no": F.lit(5), "kind": F.lit("operational"),
                              "title": F.lit("Staffing at peak hours"), "message": message})


def accuracy_rule(metrics: DataFrame) -> DataFrame:
    """Rule 6, always emitted: the chosen model's holdout MAPE and its grade."""
    grade = accuracy_grade(F.col("mape"))
    message = F.concat(
        F.lit("Model "), F.col("model"), F.lit(" has a holdout MAPE of "), percent("mape"),
        F.lit(", graded "), grade, F.lit(".")
    )
    return metrics.withColumns({"rule_no": F.lit(6), "kind": F.lit("strategic"), "grade": grade,
                                "title": F.lit("Forecast accuracy"), "message": message})


RECOMMENDATION_COLUMNS = ("subject_type", "subject", "rule_no", "kind", "title", "message")


def as_recommendations(rule: DataFrame, subject_type: str, subject: Column) -> DataFrame:
    """A rule's rows in the common recommendations schema."""
    return rule.select(
        F.lit(subject_type).alias("subject_type"), subject.cast("string").alias("subject"),
        F.col("rule_no").cast("int").alias("rule_no"), "kind", "title", "message",
    )
