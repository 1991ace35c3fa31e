"""Column expressions shared by the operators: lenient parsing, calendar labels
and number formatting. All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from tillcast.functions.parsing import (
    business_date,
    doc_timestamp,
    major_group,
    point_decimal,
    void_flag,
)
from tillcast.functions.calendar import month_label, weekday_label
from tillcast.functions.text import money, percent

__all__ = [
    "business_date",
    "doc_timestamp",
    "major_group",
    "point_decimal",
    "void_flag",
    "month_label",
    "weekday_label",
    "money",
    "percent",
]
