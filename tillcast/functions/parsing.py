"""Lenient parsing of the ERP's raw string fields.

The export prints every field as text and many are dirty: dates in other
formats or impossible, void flags such as ``x`` or ``0.9``, decimal commas,
``NaN``. Each parser here turns a raw string column into a typed column and
maps anything unreadable to null (or to the documented default), never to an
error, so ANSI mode cannot fail a job over one bad line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A business date is ``YYYY-MM-DD``, optionally followed by a time part.
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$"

#: Plain decimal notation with a point: ``12``, ``-3.50``, ``.5``. A decimal
#: comma, an exponent or ``NaN`` is not a point decimal.
POINT_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

#: Invoice timestamps are ``YYYY-MM-DD HH:MM:SS`` with a space or a ``T``.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")

#: Money is kept as an exact decimal so that sums do not depend on the order
#: in which partitions are combined.
AMOUNT_TYPE = "decimal(18,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_date(c: str | Column) -> Column:
    """Date of a ``YYYY-MM-DD`` text (a time may follow); null when the text
    has another shape or names an impossible day such as ``2023-02-31``."""
    c = _col(c)
    return F.when(
        c.rlike(DATE_PREFIX_PATTERN),
        F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"),
    )


def doc_timestamp(c: str | Column) -> Column:
    """``TIMESTAMP_NTZ`` of a ``YYYY-MM-DD HH:MM:SS`` text (space or ``T``);
    null for any other text, such as ``DD/MM/YYYY HH:MM`` or ``sin fecha``.

    Validity is tested with ``try_to_timestamp``; the wall-clock value is then
    parsed without a time zone, so no session zone can shift it.
    """
    c = _col(c)
    out = None
    for fmt in TIMESTAMP_FORMATS:
        branch = F.when(
            F.try_to_timestamp(c, F.lit(fmt)).isNotNull(),
            F.to_timestamp_ntz(c, F.lit(fmt)),
        )
        out = branch if out is None else F.coalesce(out, branch)
    return out


def void_flag(c: str | Column) -> Column:
    """The void flag as an integer: the text read as a number and truncated
    toward zero. Unreadable, null or NaN reads as 0 (live), so ``x`` and ``0.9``
    are live while ``1``, ``1.0`` and ``-1`` are voided. A number too large for
    an integer is voided."""
    num = _col(c).try_cast("double")
    return (
        F.when(num.isNull() | F.isnan(num), F.lit(0))
        .otherwise(F.coalesce(num.try_cast("int"), F.lit(1)))
        .cast("int")
    )


def major_group(c: str | Column) -> Column:
    """The major product group as a number; null when unreadable (``NA``)."""
    return _col(c).try_cast("double")


def point_decimal(c: str | Column, default: float | None = 0) -> Column:
    """A point-decimal text as ``DECIMAL(18,4)``; anything else (``3,50``,
    ``NaN``, null, out of range) becomes ``default``."""
    c = F.trim(_col(c))
    parsed = F.when(c.rlike(POINT_DECIMAL_PATTERN), c.try_cast(AMOUNT_TYPE))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast(AMOUNT_TYPE))
