"""Writing result tables: the report's contents and job outputs."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

#: Formats a report table can be written in.
FORMATS = ("parquet", "csv", "json")


def write_tables(tables: Mapping[str, DataFrame], out_dir: str, fmt: str = "parquet",
                 partition_by: Mapping[str, list[str]] | None = None) -> dict[str, str]:
    """Write each table to ``out_dir/<name>`` (overwriting) and return the
    paths. CSV gets a header line; nested columns need Parquet or JSON."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    paths = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        writer = df.write.mode("overwrite")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        if fmt == "csv":
            writer = writer.option("header", "true")
        getattr(writer, fmt)(path)
        paths[name] = path
    return paths


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return getattr(spark.read, fmt)(path)
