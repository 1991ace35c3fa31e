"""Calendar labels used by the descriptive reports (Spanish, as printed on
the reports the ERP's users read)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Short month labels, January to December.
MONTH_LABELS = ("Ene", "Feb", "Mar", "Abr", "May", "Jun",
                "Jul", "Ago", "Sep", "Oct", "Nov", "Dic")

#: Weekday names, Monday (0) to Sunday (6).
WEEKDAY_LABELS = ("Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo")


def _label(index: Column, labels: Sequence[str], base: int) -> Column:
    arr = F.array(*[F.lit(x) for x in labels])
    return F.try_element_at(arr, (index - F.lit(base) + F.lit(1)).cast("int"))


def month_label(month: str | Column, labels: Sequence[str] = MONTH_LABELS) -> Column:
    """Label of a month number 1-12; null outside that range."""
    return _label(F.col(month) if isinstance(month, str) else month, labels, 1)


def weekday_label(weekday: str | Column, labels: Sequence[str] = WEEKDAY_LABELS) -> Column:
    """Label of a weekday number, Monday = 0; null outside 0-6."""
    return _label(F.col(weekday) if isinstance(weekday, str) else weekday, labels, 0)
