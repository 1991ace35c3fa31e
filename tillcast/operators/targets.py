"""Sales targets: the goal in force per branch and month, and attainment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.insights import attainment

Keys = Sequence[str]


def latest_targets(targets: DataFrame) -> DataFrame:
    """The goal per company, branch and month: of the entries dated in that
    month, the one keyed in last (ties: the larger id). Entries loaded twice
    are identical, so they cannot disagree. Its target may be null."""
    latest = F.max_by(F.col("target"), F.struct("set_at", "target_id"))
    return (
        targets.groupBy(
            F.col("doc_ruc_compania").alias("company"),
            F.col("doc_serie_sucursal").alias("branch"),
            F.trunc("ds", "month").alias("ds"),
        )
        .agg(latest.alias("target"))
    )


def attainment_history(actual: DataFrame, goals: DataFrame, keys: Keys = ("company", "branch")) -> DataFrame:
    """Every branch-month with an actual or a goal: ``actual``, ``target`` and
    ``attainment = 100 * actual / target`` (null when either is missing)."""
    return (
        actual.join(goals, [*keys, "ds"], "full_outer")
        .withColumn("attainment", attainment(F.col("actual"), F.col("target")))
        .select(*keys, "ds", "actual", "target", "attainment")
    )
