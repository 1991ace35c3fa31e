"""Loading the stored tables by name from a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: Tables of the workload and what they hold.
TABLES = {
    "invoice_lines": "raw ERP export lines, all 32 fields as strings, plus export_id and line_no",
    "landed_files": "one row per file in the landing folder: path, time, size and first bytes",
    "monthly_history": "stored monthly series of an earlier system (series_id, ds, y)",
    "sales_targets": "monthly sales goals per company and branch, as keyed in",
    "holiday_calendar": "holiday names and dates",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table. Column pruning and filter pushdown reach the
    Parquet scan through whatever the caller selects."""
    return spark.read.parquet(table_path(data_dir, name))
