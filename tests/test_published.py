"""Published tables: replaced in one step, or not at all."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType
from tillcast.plans import ingest
from tillcast.session import scratch_path
from tillcast.sources.tables import load

SHAPE = StructType([StructField("ds", DateType()), StructField("y", IntegerType())])


def _table(spark, *rows):
    return spark.createDataFrame([(dt.date(2024, month, 1), y) for month, y in rows], SHAPE)


def test_load_without_clean_lines_leaves_the_old_table(spark, sf0001):
    raw, path = load(spark, sf0001, "invoice_lines"), scratch_path(spark, "lines")
    counts = ingest.write_clean_lines(raw, path)
    with pytest.raises(ingest.NoCleanLines):
        ingest.write_clean_lines(raw.withColumn("d_valor", F.lit("0")), path)
    assert ingest.read_published_lines(spark, path).count() == counts["rows_kept"]
