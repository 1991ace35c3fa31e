"""Cleaning raw export lines into typed sales lines.

A raw line (all 32 ERP fields as strings) is a sale when, in this order:

1. its business date (``fecha_negocio``) is a valid ``YYYY-MM-DD`` date;
2. its void flag, read as a number and truncated, is 0 (unreadable = 0);
3. its major group is not 6 (bags, tips, deposits); an unknown group stays;
4. its amount, read as a point decimal (else 0), is positive. Refunds are
   dropped, not netted.

Repeated lines are kept: the export has no line key to de-duplicate on.
Everything is one narrow projection and filter, fused into the scan's stage;
columns a caller does not use are pruned before the Parquet read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.parsing import (
    business_date,
    doc_timestamp,
    major_group,
    point_decimal,
    void_flag,
)

#: Reasons a line is removed, in the order the rules are checked.
REJECTION_REASONS = ("undated", "voided", "non_commercial", "non_positive")

#: Major product group that holds bags, tips and deposits rather than sales.
NON_COMMERCIAL_MAJOR = 6

#: Column order of a clean line.
CLEAN_COLUMNS = (
    "company", "branch", "export_id", "line_no", "doc_id", "doc_ts", "business_date",
    "voided", "item", "family", "major", "quantity", "amount", "year", "month", "day",
    "weekday", "period", "hour",
)


def _typed(raw: DataFrame, *more: str | Column) -> DataFrame:
    cols = set(raw.columns)

    def opt(name: str, expr, default):
        return expr if name in cols else default

    return raw.select(
        F.col("doc_ruc_compania").alias("company"),
        opt("doc_serie_sucursal", F.col("doc_serie_sucursal"), F.lit(None).cast("string")).alias("branch"),
        opt("export_id", F.col("export_id"), F.lit(None).cast("bigint")).alias("export_id"),
        opt("line_no", F.col("line_no"), F.lit(None).cast("bigint")).alias("line_no"),
        opt("doc_id", F.col("doc_id"), F.lit(None).cast("string")).alias("doc_id"),
        opt("doc_fecha", doc_timestamp("doc_fecha"), F.lit(None).cast("timestamp_ntz")).alias("doc_ts"),
        business_date("fecha_negocio").alias("business_date"),
        opt("doc_anulada", void_flag("doc_anulada"), F.lit(0)).alias("voided"),
        opt("d_item", F.col("d_item"), F.lit(None).cast("string")).alias("item"),
        opt("d_family", F.col("d_family"), F.lit(None).cast("string")).alias("family"),
        opt("d_major", major_group("d_major"), F.lit(None).cast("double")).alias("major"),
        opt("d_cantidad", point_decimal("d_cantidad"), point_decimal(F.lit(None))).alias("quantity"),
        point_decimal("d_valor").alias("amount"),
        *more,
    )


def rejection_reason() -> Column:
    """The first cleaning rule a typed line fails, or ``kept``."""
    return (
        F.when(F.col("business_date").isNull(), "undated")
        .when(F.col("voided") != 0, "voided")
        .when(F.coalesce(F.col("major") == NON_COMMERCIAL_MAJOR, F.lit(False)), "non_commercial")
        .when(F.col("amount") <= 0, "non_positive")
        .otherwise("kept")
    )


def is_clean() -> Column:
    """True for a typed line that passes every cleaning rule."""
    return (
        F.col("business_date").isNotNull()
        & (F.col("voided") == 0)
        & ~F.coalesce(F.col("major") == NON_COMMERCIAL_MAJOR, F.lit(False))
        & (F.col("amount") > 0)
    )


def with_calendar(lines: DataFrame) -> DataFrame:
    """Year, month, day, weekday (Monday = 0), period (first of the month) of
    the business date, and the hour of the invoice timestamp (0 when it is
    missing, so hour and date may come from different days)."""
    d = F.col("business_date")
    return lines.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "weekday": F.weekday(d),
        "period": F.trunc(d, "month"),
        "hour": F.coalesce(F.hour("doc_ts"), F.lit(0)),
    })


def typed_lines(raw: DataFrame, *more: str | Column) -> DataFrame:
    """Every raw line typed, with its rejection reason and ``more`` of its raw
    columns; nothing is removed."""
    return _typed(raw, *more).withColumn("reason", rejection_reason())


def clean_lines(raw: DataFrame) -> DataFrame:
    """Typed clean sales lines with calendar columns (``CLEAN_COLUMNS``)."""
    return with_calendar(_typed(raw).filter(is_clean())).select(*CLEAN_COLUMNS)


def rejection_breakdown(raw: DataFrame, keys=("company",)) -> DataFrame:
    """Lines removed by each cleaning rule, and lines kept, per ``keys``.
    Counts per key add up to its raw lines."""
    return (
        typed_lines(raw)
        .groupBy(*keys, "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def ingest_audit(raw: DataFrame, keys=("export_id",)) -> DataFrame:
    """Rows read and rows valid per ``keys`` (per export file by default)."""
    return (
        _typed(raw)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(is_clean()).alias("rows_valid"))
    )
