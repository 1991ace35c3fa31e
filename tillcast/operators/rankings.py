"""Rankings over item, family and hour totals: Pareto curve and summary,
top-k lists, low-rotation items and peak hours.

Rankings have a total order: descending sales, then ascending name in code
point order, so results never depend on partitioning. Each ranking is a
window partitioned by the keys over *aggregated* totals (one row per item),
never over raw lines. Top-k filters on ``row_number`` so that Spark plans a
group limit and keeps at most k rows per key and task before the final sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.spread import join_key_values

Keys = Sequence[str]


def _rank_window(keys: Keys, value: str, name: str):
    return Window.partitionBy(*keys).orderBy(F.col(value).desc(), F.col(name).asc())


#: Parts that all rows together are ranked in, and rows sampled for each.
RANK_PARTS, SAMPLED_PER_PART = 128, 16


def ranked_with_offsets(totals: DataFrame, keys: Keys = ("company",), name: str = "item",
                        value: str = "sales", parts: int = RANK_PARTS) -> DataFrame:
    """Every row with its rank from 1 (descending ``value``, then ascending
    ``name``), the cumulative ``value`` of its rank and all better ones
    (``cum_sales``), the key's total (``total_sales``) and row count (``n``).

    A parallel prefix sum: a small sample of the rows gives cuts in the order
    of value and name, the ranges between them are ranked and summed side by
    side, and a small table of range sizes gives each range's offset. Since
    names take part in the cuts, rows of one and the same value spread too.
    Where the cuts fall changes no result."""
    keys = list(keys)
    place = F.struct(F.col(value).isNull().alias("missing"), (-F.col(value)).alias("value"), F.col(name).alias("name"))
    step = max(1, totals.count() // (parts * SAMPLED_PER_PART))
    sampled = F.when(F.pmod(F.xxhash64(*keys, name), F.lit(step)) == 0, place)
    cuts = (totals.groupBy(*keys).agg(F.array_sort(F.collect_list(sampled)).alias("_sample"))
            .select(*keys, F.filter("_sample", lambda row, i: (i + 1) % SAMPLED_PER_PART == 0).alias("_cuts")))
    part = F.size(F.filter("_cuts", lambda cut: cut < place))
    placed = join_key_values(totals, cuts, keys, name).withColumn("_b", part).drop("_cuts")
    w = Window.partitionBy(*keys, "_b").orderBy(F.col(value).desc(), F.col(name).asc())
    within = (placed.withColumn("_r", F.row_number().over(w))
              .withColumn("_cum", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (placed.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_cnt"), F.sum(value).alias("_sum"))
             .withColumn("_off_n", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
             .withColumn("_off_s", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
             .withColumn("total_sales", F.sum("_sum").over(Window.partitionBy(*keys)))
             .withColumn("n", F.sum("_cnt").over(Window.partitionBy(*keys))))
    return (
        within.join(sizes.select(*keys, "_b", "_off_n", "_off_s", "total_sales", "n"), [*keys, "_b"])
        .withColumn("rank", (F.col("_off_n") + F.col("_r")).cast("int"))
        .withColumn("cum_sales", F.col("_off_s") + F.col("_cum"))
        .drop("_b", "_r", "_cum", "_off_n", "_off_s")
    )


def pareto_curve(totals: DataFrame, keys: Keys = ("company",), name: str = "item",
                 value: str = "sales") -> DataFrame:
    """Items ranked from 1 by descending total, with the cumulative percent of
    the key's total held by this rank and all better ones."""
    return ranked_with_offsets(totals, keys, name, value).withColumn(
        "cum_pct", F.col("cum_sales").cast("double") * 100.0 / F.col("total_sales").cast("double"))


def pareto_summary(curve: DataFrame, keys: Keys = ("company",), name: str = "item",
                   pct: int = 80, top: int = 5) -> DataFrame:
    """Per key: ``n_80``, the items whose cumulative total is at most ``pct``
    percent of the key's total (compared exactly in decimal, so the item that
    crosses the line is excluded and ``n_80`` may be 0); the item count; their
    ratio in percent; and the top ``top`` names joined by ``", "``."""
    within = F.col("cum_sales") * 100 <= F.col("total_sales") * pct
    top_names = F.array_join(
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("rank") <= top, F.struct("rank", name)))),
            lambda s: s[name],
        ),
        ", ",
    )
    return (
        curve.groupBy(*keys)
        .agg(F.count_if(within).cast("int").alias("n_80"),
             F.count(F.lit(1)).cast("int").alias("n_items"),
             top_names.alias("top5"))
        .withColumn("pct_items", F.col("n_80") * 100.0 / F.col("n_items"))
        .select(*keys, "n_80", "n_items", "pct_items", "top5")
    )


def top_k(totals: DataFrame, k: int, keys: Keys = ("company",), name: str = "item",
          value: str = "sales") -> DataFrame:
    """The ``k`` highest rows per key, ranked from 1 (all rows if fewer)."""
    w = _rank_window(keys, value, name)
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def top_with_share(totals: DataFrame, k: int = 10, keys: Keys = ("company",), name: str = "family",
                   value: str = "sales") -> DataFrame:
    """Top ``k`` per key and each one's share of the sum of those ``k``."""
    top = top_k(totals, k, keys, name, value)
    share = F.col(value).cast("double") * 100.0 / F.sum(value).over(Window.partitionBy(*keys)).cast("double")
    return top.withColumn("share_pct", share)


#: Value ranges among which the one that holds a quantile is looked for.
VALUE_RANGES = 64


def low_rotation(totals: DataFrame, keys: Keys = ("company",), q: float = 0.1,
                 value: str = "sales", name: str = "item") -> DataFrame:
    """Exact ``q`` quantile of the totals per key, interpolated linearly between
    the neighbours of position ``q * (N - 1)`` in ascending order, and the
    number of totals at or below it.

    The catalogue is not ranked. A sketch per key cuts its totals into ranges,
    these are counted, and only the one or two that hold the position are
    sorted. Equal totals travel as one row with their number. The sketch
    decides how much is sorted, never the result."""
    keys = list(keys)
    v = F.col(value).cast("double")
    quantiles = [i / VALUE_RANGES for i in range(1, VALUE_RANGES)]
    cuts = totals.groupBy(*keys).agg(F.percentile_approx(v, quantiles, 10000).alias("_cuts"))
    values = (join_key_values(totals, cuts, keys, name)
              .select(*keys, v.alias("_v"), F.size(F.filter("_cuts", lambda cut: cut < v)).alias("_range"))
              .groupBy(*keys, "_range", "_v").agg(F.count(F.lit(1)).alias("_rows")))
    low, high = (f(F.lit(q) * (F.col("n") - 1)) for f in (F.floor, F.ceil))
    ranges = (values.groupBy(*keys, "_range").agg(F.sum("_rows").alias("_size"))
              .withColumn("n", F.sum("_size").over(Window.partitionBy(*keys)))
              .withColumn("_before", F.sum("_size").over(Window.partitionBy(*keys).orderBy("_range")) - F.col("_size"))
              .where((F.col("_before") <= high) & (F.col("_before") + F.col("_size") > low)))
    upward = Window.partitionBy(*keys, "_range").orderBy("_v")
    near = (join_key_values(values, ranges, [*keys, "_range"], "_v")
            .withColumn("_upto", F.col("_before") + F.sum("_rows").over(upward)))

    def at(position):
        holds = (F.col("_upto") > position) & (F.col("_upto") - F.col("_rows") <= position)
        return F.max(F.when(holds, F.struct("_v", "_upto")))

    threshold = F.col("_low._v") + (F.col("_high._v") - F.col("_low._v")) * (F.lit(q) * (F.col("n") - 1) - low)
    return (near.groupBy(*keys, "n").agg(at(low).alias("_low"), at(high).alias("_high"))
            .withColumn("threshold", threshold)
            .select(*keys, "threshold",
                    F.when(F.col("threshold") >= F.col("_high._v"), F.col("_high._upto"))
                    .otherwise(F.col("_low._upto")).cast("int").alias("n_low"),
                    F.col("n").cast("int").alias("n_items")))


def approx_low_rotation(totals: DataFrame, keys: Keys = ("company",), q: float = 0.1,
                        value: str = "sales", accuracy: int = 10000, name: str = "item") -> DataFrame:
    """Approximate ``q`` quantile per key (a total whose rank is within
    ``N / accuracy`` of the exact position) from mergeable sketches, then the
    exact number of totals at or below it."""
    v = F.col(value).cast("double")
    thresholds = totals.groupBy(*keys).agg(
        F.percentile_approx(v, q, accuracy).alias("threshold"),
        F.count(F.lit(1)).cast("int").alias("n_items"),
    )
    counted = (
        join_key_values(totals, thresholds, keys, name)
        .groupBy(*keys)
        .agg(F.count_if(v <= F.col("threshold")).cast("int").alias("n_low"))
    )
    return thresholds.join(counted, list(keys)).select(*keys, "threshold", "n_low", "n_items")


def peak_hours(hourly: DataFrame, keys: Keys = ("company",), k: int = 5) -> DataFrame:
    """The ``k`` hours with the highest sales per key (earlier hour wins a
    tie), their share of all sales in percent, and the hours in ascending
    order as ``H:00`` joined by ``", "``."""
    w = Window.partitionBy(*keys).orderBy(F.col("sales").desc(), F.col("hour").asc())
    ranked = hourly.withColumn("_rank", F.row_number().over(w))
    is_peak = F.col("_rank") <= k
    hours = F.array_sort(F.collect_list(F.when(is_peak, F.col("hour"))))
    return ranked.groupBy(*keys).agg(
        (F.sum(F.when(is_peak, F.col("sales"))).cast("double") * 100.0
         / F.sum("sales").cast("double")).alias("share_pct"),
        F.array_join(F.transform(hours, lambda h: F.concat(h.cast("string"), F.lit(":00"))), ", ")
        .alias("hours_text"),
        hours.alias("peak_hours"),
    )
