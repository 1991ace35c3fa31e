"""Loading jobs: raw export lines to stored clean lines, and the landing
folder's ingest with a per-file audit that survives restarts."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.operators import clean
from tillcast.operators.refresh import has_data
from tillcast.plans.sales import CLEAN_LINES_SQL
from tillcast.session import python_workers, scratch_path
from tillcast.sources import formats, published
from tillcast.sources.erp import ERP_COLUMNS
from tillcast.sources.readers import first_row, read_exports, read_large_csv
from tillcast.sources.tables import load

CLEAN_SCHEMA = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("branch", T.StringType()),
    T.StructField("export_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("doc_ts", T.TimestampNTZType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("voided", T.IntegerType()),
    T.StructField("item", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("major", T.DoubleType()),
    T.StructField("quantity", T.DecimalType(18, 4)),
    T.StructField("amount", T.DecimalType(18, 4)),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("period", T.DateType()),
    T.StructField("hour", T.IntegerType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_valid", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("delimiter", T.StringType()),
    T.StructField("n_fields", T.IntegerType()),
    T.StructField("layout", T.StringType()),
])


class NoCleanLines(RuntimeError):
    """Raised when an export holds no line that survives cleaning."""


def write_clean_lines(raw: DataFrame, out_path: str, *more: str) -> dict[str, int]:
    """Clean ``raw`` export lines and write them partitioned by month, counting
    rows read and rows kept in the same pass (no second scan). ``more`` raw
    columns are kept beside the clean ones. When nothing is kept it raises
    ``NoCleanLines``, and a table already at ``out_path`` stays as it is."""
    obs = Observation("etl")
    typed = clean.typed_lines(raw, *more).observe(
        obs, F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("reason") == "kept").alias("rows_kept"))
    lines = clean.with_calendar(typed.filter(F.col("reason") == "kept")).select(*clean.CLEAN_COLUMNS, *more)
    folder = published.write_aside(lines, out_path, "period")
    counts = {k: int(v) for k, v in obs.get.items()}
    if counts["rows_kept"] == 0:
        raise NoCleanLines(f"none of {counts['rows_read']} lines survived cleaning")
    published.switch(raw.sparkSession, out_path, folder, replace_all=True)
    return counts


def read_published_lines(spark: SparkSession, path: str, *more: str) -> DataFrame:
    """The lines that :func:`write_clean_lines` wrote."""
    return published.read(spark, path, T.StructType([*CLEAN_SCHEMA, *(T.StructField(c, T.StringType()) for c in more)]))


def read_clean_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """The clean lines in the store that :func:`ingest` fills."""
    lines = spark.read.schema(CLEAN_SCHEMA).parquet(os.path.join(store_dir, "lines"))
    return lines.where(F.col("period").isNotNull()).select(*clean.CLEAN_COLUMNS)


def etl_clean_lines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Export lines to typed clean sales lines, written by month to
    ``out_path`` (a new folder under the checkpoint root by default) and
    returned from the written table."""
    path = out_path or scratch_path(spark, "clean-lines")
    write_clean_lines(load(spark, data_dir, "invoice_lines"), path)
    return read_published_lines(spark, path)


def load_history(spark: SparkSession, path: str, out_path: str) -> tuple[DataFrame, dict[str, int]]:
    """Load a first upload, the whole sales history in one headerless file of
    any size, into a table of clean lines at ``out_path``; returns the table,
    and how many rows were read and kept.

    Fields beyond the ERP's 32 are kept as text, as ``extra_0`` and so on. A
    damaged file, and one without a clean line, is an error; a table already
    there then stays."""
    extra = [f"extra_{i}" for i in range(len(first_row(spark, path, ";")[1]) - len(ERP_COLUMNS))]
    rows = read_large_csv(spark, path, ";", header=False, extra=len(extra))
    try:
        counts = write_clean_lines(rows, out_path, *extra)
    except NoCleanLines as error:
        found = rows.select("problem").first()
        raise NoCleanLines(f"{path}: {found and found.problem or error}") from error
    return read_published_lines(spark, out_path, *extra), counts


def load_exports(spark: SparkSession, folder: str, out_path: str, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Load every file in ``folder`` into one typed table and report on each.

    Files are read once. Their lines are written to ``out_path`` with the
    ``reason`` they were rejected for as the partition, so that clean lines
    are those under ``reason=kept`` and the others can be looked into. The
    report has a row per file: lines read, clean lines and their sales, a
    ``status`` (``loaded``, or ``failed`` without clean lines) and the
    ``problem`` of a file that could not be read, of which no line is kept.
    """
    rows = read_exports(spark, folder, mapping)
    clean.with_calendar(clean.typed_lines(rows, "path", "problem")).write.partitionBy("reason").parquet(out_path)
    kept = F.col("reason") == "kept"
    return (spark.read.parquet(out_path).groupBy("path").agg(
        F.count_if(F.col("problem").isNull()).alias("rows_read"), F.count_if(kept).alias("rows_valid"),
        F.coalesce(F.sum(F.when(kept, F.col("amount"))), F.lit(0)).cast("decimal(38,4)").alias("sales"),
        F.max("problem").alias("problem"))
        .withColumn("status", F.when(F.col("rows_valid") > 0, "loaded").otherwise("failed")))


def ingest(spark: SparkSession, listing: DataFrame, raw: DataFrame, store_dir: str) -> DataFrame:
    """Ingest the files of a landing folder into ``store_dir``.

    ``listing`` has one row per landed file (``file_id``, ``path``, ``head``);
    ``raw`` holds every file's lines in the 32-field string schema with
    ``export_id`` = ``file_id``. Files already loaded by an earlier run are
    skipped. Lines are read once and written under ``store_dir/lines`` by
    month and file, rejected ones without a month and with their ``reason``.
    Dynamic partition overwrite makes a rerun after a stop rewrite the same
    partitions rather than add lines twice. A file with no clean line is
    reported as ``failed`` without stopping the others. Returns the audit table
    at ``store_dir/audit``: format, CSV layout (null for spreadsheets), counts
    and status of every file.
    """
    lines_path = os.path.join(store_dir, "lines")
    audit_path = os.path.join(store_dir, "audit")
    previous = spark.read.schema(AUDIT_SCHEMA).parquet(audit_path) if has_data(spark, audit_path) else None
    todo = listing
    if previous is not None:
        loaded = previous.filter(F.col("status") == "loaded").select("file_id")
        todo = listing.join(loaded, "file_id", "left_anti")
    todo_ids = todo.select(F.col("file_id").alias("export_id"))
    (clean.with_calendar(clean.typed_lines(raw.join(todo_ids, "export_id", "left_semi")))
     .withColumn("period", F.when(F.col("reason") == "kept", F.col("period")))
     .select(*clean.CLEAN_COLUMNS, "reason")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period", "export_id").parquet(lines_path))
    # Only partition columns are needed, so counting reads no line again.
    counts = (spark.read.schema(CLEAN_SCHEMA).parquet(lines_path).groupBy(F.col("export_id").alias("file_id"))
              .agg(F.count(F.lit(1)).alias("rows_read"), F.count("period").alias("rows_valid")))
    python_workers(spark)
    layout = {name: F.when(F.col("format") != "xlsx", found) for name, found in formats.csv_layout("head").items()}
    audit = (
        todo.withColumn("format", formats.file_format("path", "head")).withColumns(layout)
        .join(counts, "file_id", "left")
        .withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("rows_read", "rows_valid")})
        .withColumn("status", F.when(F.col("rows_valid") > 0, "loaded").otherwise("failed"))
        .select(*AUDIT_SCHEMA.names)
    )
    if previous is not None:
        kept = previous.join(audit.select("file_id"), "file_id", "left_anti")
        audit = kept.unionByName(audit)
    audit.checkpoint(eager=True).write.mode("overwrite").parquet(audit_path)
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path)


def ingest_landing_folder(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest every landed file with the stored export lines as its content;
    returns the per-file audit (format, rows read and valid, status)."""
    listing = load(spark, data_dir, "landed_files")
    raw = load(spark, data_dir, "invoice_lines")
    audit = ingest(spark, listing, raw, store_dir or scratch_path(spark, "landing"))
    return audit.select("file_id", "path", "format", "rows_read", "rows_valid", "status")


def detect_csv_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimiter, field count and layout of every landed text file."""
    return formats.detect_csv_layout(load(spark, data_dir, "landed_files"))


# Reference SQL (DuckDB) ---------------------------------------------------

ETL_CLEAN_LINES_SQL = "WITH " + CLEAN_LINES_SQL + """
SELECT company, branch, export_id, line_no, doc_id, doc_ts, business_date,
       0 AS voided, item, family, major, quantity, amount,
       year, month, day, weekday, period, hour
FROM clean
"""

INGEST_LANDING_FOLDER_SQL = "WITH " + CLEAN_LINES_SQL + """
, counts AS (SELECT export_id, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE reason = 'kept') AS rows_valid
             FROM classified GROUP BY export_id)
SELECT f.file_id, f.path,
       CASE WHEN lower(f.path) LIKE '%.xlsx' OR lower(f.path) LIKE '%.xls' THEN 'xlsx'
            WHEN lower(f.path) LIKE '%.gz' THEN 'gzip'
            WHEN hex(f.head) LIKE '504B0304%' THEN 'xlsx'
            WHEN hex(f.head) LIKE '1F8B%' THEN 'gzip' ELSE 'csv' END AS format,
       COALESCE(c.rows_read, 0) AS rows_read, COALESCE(c.rows_valid, 0) AS rows_valid,
       CASE WHEN COALESCE(c.rows_valid, 0) > 0 THEN 'loaded' ELSE 'failed' END AS status
FROM landed_files f LEFT JOIN counts c ON c.export_id = f.file_id
"""

REFERENCE_SQL = {
    "etl_clean_lines": ETL_CLEAN_LINES_SQL,
    "ingest_landing_folder": INGEST_LANDING_FOLDER_SQL,
}
