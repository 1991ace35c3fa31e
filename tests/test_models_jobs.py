"""Model jobs over many series: row shapes, error rows, bands and routing."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tillcast.operators.evaluate import model_comparison
from tillcast.operators.series import holdout_split, prepare_series
from tillcast.plans import series
from tillcast.sources.tables import load


def test_branch_run_forecasts_each_eligible_branch(spark, sf001):
    from tillcast.plans import branches
    out = branches.branch_forecast_run_all_models(spark, sf001, trees=5)
    per = out.groupBy("company", "branch").agg(F.countDistinct("model").alias("m"), F.count(F.lit(1)).alias("n"))
    assert per.count() >= 1
    assert per.filter("m != 1 or n != 12").count() == 0
