"""Rollups of clean sales lines.

All are plain group-bys over clean lines, planned as a partial (map-side)
aggregate, one shuffle on the grouping keys, and a final aggregate. A hot key
(one item holding a tenth of all lines) is combined inside each map task
before the shuffle, so it costs one row per task rather than one per line.
Null group keys are left out explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import month_label, weekday_label

#: Type of summed money and quantities.
SUM_TYPE = "decimal(38,4)"

Keys = Sequence[str]


def _sum(c: str):
    return F.sum(c).cast(SUM_TYPE)


def _not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.filter(cond)


def monthly_sales(lines: DataFrame, keys: Keys = ("company",)) -> DataFrame:
    """Sales per month (``ds`` = first day). Months without clean lines are
    absent, not zero; a partial last month counts as it is."""
    return (
        lines.groupBy(*keys, F.col("period").alias("ds"))
        .agg(_sum("amount").alias("y"))
    )


def monthly_sales_and_lines(lines: DataFrame, keys: Keys = ("company",)) -> DataFrame:
    """Sales and number of clean lines per month."""
    return (
        lines.groupBy(*keys, F.col("period").alias("ds"))
        .agg(_sum("amount").alias("y"), F.count(F.lit(1)).alias("lines"))
    )


def daily_sales(lines: DataFrame, keys: Keys = ("company",)) -> DataFrame:
    """Sales and exact number of distinct non-null invoices per business day.

    Planned as two aggregations: first per (keys, day, invoice), then per
    (keys, day). Both combine map-side, so a repeated line adds its amount
    again but no invoice, and no task holds a whole day's invoice set.
    """
    per_invoice = (
        lines.groupBy(*keys, "business_date", "doc_id")
        .agg(F.sum("amount").alias("sales"))
    )
    return (
        per_invoice.groupBy(*keys, "business_date")
        .agg(F.sum("sales").cast(SUM_TYPE).alias("sales"),
             F.count("doc_id").alias("transactions"))
    )


def approx_daily_invoices(lines: DataFrame, keys: Keys = ("company",), log_size: int = 14) -> DataFrame:
    """Estimated distinct non-null invoices per business day (HyperLogLog).

    One aggregation with sketches of bounded size, cheaper than the exact
    count's second shuffle. A sketch keeps a list while there are few
    invoices, so that small days are exact; at the default ``log_size`` the
    standard error of large ones is under one percent.
    """
    return (
        lines.groupBy(*keys, "business_date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("doc_id", log_size)).alias("transactions"))
    )


def item_monthly(lines: DataFrame, item_col: str, keys: Keys = ("company",)) -> DataFrame:
    """Sales and quantity per ``item_col`` value and month; null values left out."""
    return (
        _not_null(lines, item_col)
        .groupBy(*keys, item_col, F.col("period").alias("ds"))
        .agg(_sum("amount").alias("sales"), _sum("quantity").alias("quantity"))
    )


def product_monthly(lines: DataFrame, keys: Keys = ("company",)) -> DataFrame:
    """Sales and quantity per item (exactly as stored) and month."""
    return item_monthly(lines, "item", keys)


def family_monthly(lines: DataFrame, keys: Keys = ("company",)) -> DataFrame:
    """Sales and quantity per family (exactly as stored) and month."""
    return item_monthly(lines, "family", keys)


def totals_by(lines: DataFrame, col: str, keys: Keys = ("company",)) -> DataFrame:
    """Sales per value of ``col`` over the whole history; nulls left out."""
    return _not_null(lines, col).groupBy(*keys, col).agg(_sum("amount").alias("sales"))


def product_totals(lines: DataFrame, keys: Keys = ("company",)) -> DataFrame:
    """Sales per item over the whole history; null items left out (they still
    count in monthly totals)."""
    return totals_by(lines, "item", keys)


def _mean_line(lines: DataFrame, part: str, keys: Keys) -> DataFrame:
    return (
        lines.groupBy(*keys, part)
        .agg((F.sum("amount").cast("double") / F.count(F.lit(1))).alias("avg_line_amount"))
    )


def month_seasonality(lines: DataFrame, keys: Keys = ("company",)) -> DataFrame:
    """Mean line amount per month of the year (1-12) with its short label.
    A mean of lines, not of monthly totals."""
    return (
        _mean_line(lines, "month", keys)
        .withColumn("label", month_label("month"))
        .select(*keys, "month", "label", "avg_line_amount")
    )


def weekday_pattern(lines: DataFrame, keys: Keys = ("company",)) -> DataFrame:
    """Mean line amount per weekday (Monday = 0) with its name."""
    return (
        _mean_line(lines, "weekday", keys)
        .withColumn("label", weekday_label("weekday"))
        .select(*keys, "weekday", "label", "avg_line_amount")
    )


def hourly_sales(lines: DataFrame, keys: Keys = ("company",)) -> DataFrame:
    """Sales per hour of the invoice timestamp (0 when it is missing)."""
    return lines.groupBy(*keys, "hour").agg(_sum("amount").alias("sales"))


def year_over_year(lines: DataFrame, keys: Keys = ("company",)) -> DataFrame:
    """Sales per year and month, to compare a month across years."""
    return lines.groupBy(*keys, "year", "month").agg(_sum("amount").alias("sales"))


def year_over_year_wide(lines: DataFrame, keys: Keys = ("company",)) -> DataFrame:
    """One row per year with ``m01``..``m12`` sales columns (null for a month
    without sales). The pivot values are fixed, so no extra job finds them."""
    wide = lines.groupBy(*keys, "year").pivot("month", list(range(1, 13))).agg(_sum("amount"))
    return wide.select(*keys, "year", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def historical_average(monthly: DataFrame, keys: Keys = ("company",), value: str = "y") -> DataFrame:
    """Mean of the monthly totals that exist, and how many there are."""
    return monthly.groupBy(*keys).agg(
        F.avg(F.col(value).cast("double")).alias("avg_monthly"),
        F.count(F.lit(1)).cast("int").alias("months"),
    )


def moving_average(monthly: DataFrame, keys: Keys = ("company",), width: int = 3) -> DataFrame:
    """Trailing mean over this month and up to ``width - 1`` earlier ones, by
    row order: gaps are skipped and the first rows average fewer months."""
    w = Window.partitionBy(*keys).orderBy("ds").rowsBetween(-(width - 1), 0)
    return monthly.withColumn("ma3" if width == 3 else f"ma{width}", F.avg(F.col("y").cast("double")).over(w))


def dataset_summary(lines: DataFrame, keys: Keys = ("company",)) -> DataFrame:
    """First and last business date, clean lines and months per key.

    Months are counted by grouping per (key, month) first, which avoids a
    distinct aggregate over the lines."""
    per_month = lines.groupBy(*keys, "period").agg(
        F.min("business_date").alias("first_date"),
        F.max("business_date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_month.groupBy(*keys).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("lines").cast("bigint").alias("clean_lines"),
        F.count(F.lit(1)).cast("int").alias("months"),
    )


def drop_partial_month(lines: DataFrame, keys: Keys = ("company",)) -> DataFrame:
    """Monthly sales without each key's last month when that month is not
    complete, i.e. the key's latest business date is not the month's last day."""
    monthly = lines.groupBy(*keys, F.col("period").alias("ds")).agg(
        _sum("amount").alias("y"), F.max("business_date").alias("latest")
    )
    w = Window.partitionBy(*keys)
    last = F.col("_last")
    partial = (F.col("ds") == F.trunc(last, "month")) & (last != F.last_day(last))
    return (
        monthly.withColumn("_last", F.max("latest").over(w))
        .filter(~partial)
        .select(*keys, "ds", "y")
    )


def sales_gaps(lines: DataFrame, keys: Keys = ("company",), branch: str = "branch") -> DataFrame:
    """Longest runs of days without a clean line of a branch, from its first
    business date to its company's latest one: ``first_day``, ``last_day`` and
    ``days``. A branch that stopped selling has a last, open run."""
    place = [*keys, branch]
    selling = lines.select(*place, "business_date").distinct()
    following = F.lead("business_date").over(Window.partitionBy(*place).orderBy("business_date"))
    between = selling.withColumn("_next", following)
    ends = selling.groupBy(*place).agg(F.max("business_date").alias("business_date"))
    ends = ends.withColumn("_next", F.date_add(F.max("business_date").over(Window.partitionBy(*keys)), 1))
    days = F.datediff("_next", "business_date") - 1
    return (between.unionByName(ends).filter(days > 0)
            .select(*place, F.date_add("business_date", 1).alias("first_day"),
                    F.date_sub("_next", 1).alias("last_day"), days.alias("days")))
