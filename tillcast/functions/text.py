"""Number formatting for recommendation messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(c: str | Column, decimals: int = 2) -> Column:
    """``$1,234.56``; ``N/A`` for null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.concat(F.lit("$"), F.format_number(c.cast("double"), decimals)), F.lit("N/A"))


def percent(c: str | Column, decimals: int = 1) -> Column:
    """``12.3%``; ``N/A`` for null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.concat(F.format_number(c.cast("double"), decimals), F.lit("%")), F.lit("N/A"))
