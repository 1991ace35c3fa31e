"""Which items are sold together, and how much of the key ones to stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.rankings import ranked_with_offsets
from tillcast.operators.rollups import SUM_TYPE, product_totals
from tillcast.operators.spread import join_key_values

Keys = Sequence[str]


def bought_together(lines: DataFrame, keys: Keys = ("company",), invoice: str = "doc_id",
                    item: str = "item_code") -> DataFrame:
    """Pairs of items on the same invoice: the invoices that hold both, and
    the lift, how many times more often that is than by chance.

    An invoice holds an item once, however many of its lines name it. Lines
    are shuffled once, by invoice; removing repeats and pairing both run on
    that shuffle, and pairs are counted in each task before the next one.
    """
    held = (lines.select(*keys, invoice, F.col(item).alias("item")).dropna()
            .repartition(*keys, invoice).distinct())
    pairs = (held.withColumnRenamed("item", "item_a")
             .join(held.withColumnRenamed("item", "item_b"), [*keys, invoice])
             .filter(F.col("item_a") < F.col("item_b"))
             .groupBy(*keys, "item_a", "item_b").agg(F.count(F.lit(1)).alias("invoices")))
    totals = held.groupBy(*keys, invoice).agg(F.lit(1)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_all"))
    items = join_key_values(held.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("_n")), totals, keys, "item")
    first = items.select(*keys, F.col("item").alias("item_a"), F.col("_n").alias("_a"), "_all")
    second = items.select(*keys, F.col("item").alias("item_b"), F.col("_n").alias("_b"))
    lift = F.col("invoices").cast("double") * F.col("_all") / (F.col("_a").cast("double") * F.col("_b"))
    return (pairs.join(first, [*keys, "item_a"]).join(second, [*keys, "item_b"])
            .select(*keys, "item_a", "item_b", "invoices", lift.alias("lift")))


def supply_plan(lines: DataFrame, keys: Keys = ("company",), branch: str = "branch", pct: int = 80,
                min_months: int = 6, season: int = 12) -> DataFrame:
    """Expected quantity of each key item in every branch next month.

    Key items are the best sellers that together make up at most ``pct``
    percent of a key's sales. The expected quantity is what the branch sold
    ``season`` of its months ago (in its first month if it has fewer), 0 if
    none. Branches with fewer than ``min_months`` months are left out."""
    place = [*keys, branch]
    key_items = (ranked_with_offsets(product_totals(lines, keys), keys)
                 .filter(F.col("cum_sales") * 100 <= F.col("total_sales") * pct).select(*keys, "item"))
    sold = lines.groupBy(*place, "item", "period").agg(F.sum("quantity").alias("quantity"))
    months = Window.partitionBy(*place)
    n = F.count(F.lit(1)).over(months)
    plan = (sold.select(*place, "period").distinct()
            .withColumns({"_t": F.row_number().over(months.orderBy("period")) - 1, "_n": n,
                          "ds": F.add_months(F.max("period").over(months), 1)})
            .filter((F.col("_n") >= min_months) & (F.col("_t") == F.col("_n") - F.least(F.lit(season), F.col("_n"))))
            .select(*place, F.col("period").alias("_like"), "ds"))
    quantity = F.sum(F.when(F.col("period") == F.col("_like"), F.col("quantity")))
    return (sold.join(key_items, [*keys, "item"], "left_semi").join(plan, place)
            .groupBy(*place, "item", "ds")
            .agg(F.coalesce(quantity, F.lit(0)).cast(SUM_TYPE).alias("quantity"))
            .select(*place, "item", "ds", "quantity"))
