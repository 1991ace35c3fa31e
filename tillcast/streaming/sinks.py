"""Idempotent upserts of micro-batch results into published tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillcast.sources import published


def _same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert_partitions(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
                      partition: str, schema: T.StructType) -> None:
    """Replace the rows of ``updates``' keys in the table at ``path`` (keys
    compared null-safely) and keep the other rows of the partitions touched.
    Only these are read and written, and they replace the old ones in one step:
    a stream that stops before it finds the old table when it sends the batch
    again."""
    columns = [f.name for f in schema.fields]
    merged = updates = updates.select(*columns)
    touched = [r[0] for r in updates.select(partition).distinct().collect()]
    old = published.read(spark, path, schema, touched)
    if old is not None:
        keep = old.join(updates.select(*keys), _same_keys(old, updates.select(*keys), keys), "left_anti")
        merged = keep.select(*columns).unionByName(updates)
    published.switch(spark, path, published.write_aside(merged, path, partition))
