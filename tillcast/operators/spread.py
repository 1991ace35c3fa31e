"""Joining a value per key to that key's many rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that the rows of one key are spread over.
PARTS = 32


def join_key_values(rows: DataFrame, values: DataFrame, keys: Sequence[str], within: str,
                    parts: int = PARTS) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row per key.

    A company may own most of the rows, so its rows are spread over ``parts``
    tasks by their ``within`` column, and each key's one row is repeated for
    every part."""
    part = F.pmod(F.hash(within), F.lit(parts))
    copies = values.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("_part", part).join(copies, [*keys, "_part"]).drop("_part")
