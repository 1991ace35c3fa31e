"""Mixing sources to target weights, with DataFrame functions only.

A token budget runs down a tree such as domain, language, source. At every
node it is dealt to the children by weight; what a child cannot supply goes
to its siblings, and reaches an ancestor's siblings only when all below is
used up. Each leaf then supplies whole epochs and a prefix of a last one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a leaf's shuffled order; only the part where the budget ends is ranked row by row.
PARTS = 4096

#: Leaves that are broadcast, at most; beyond it Spark joins by shuffling.
BROADCAST_LEAVES = 50_000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def deal(nodes: DataFrame, parents: Sequence[str], budget: str = "budget") -> DataFrame:
    """Deal each parent's ``budget`` to its children by ``weight``, none more
    than its ``supply``; what is left goes to the others by weight again.

    Children fill up in the order of supply per weight. The share of each is
    what the fuller ones leave, dealt to all from it on; from the first child
    that takes less than its supply, this share is the same for all.
    """
    fill = F.try_divide("supply", "weight")
    group = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    order = group.orderBy(fill.asc_nulls_last(), "_name")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    dealt = (nodes
             .withColumn("_level", F.try_divide(
                 F.col(budget) - F.coalesce(F.sum("supply").over(before), F.lit(0.0)), F.sum("weight").over(rest)))
             .withColumn("_full", fill <= F.col("_level"))
             .withColumn("_level", F.min(F.when(~F.col("_full"), F.struct(fill.alias("f"), "_name", "_level"))).over(group)["_level"]))
    return (dealt.withColumn(budget, F.when(F.col("weight") <= 0, 0.0).when(F.col("_full"), F.col("supply"))
                             .otherwise(F.greatest(F.lit(0.0), F.least("supply", F.col("weight") * F.col("_level")))))
            .drop("_level", "_full"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: dict[tuple, float], share: float,
                 most_epochs: int) -> DataFrame:
    """Budgets of all leaves, given their ``tokens``. ``weights`` holds a
    weight for a path of level values; a node not listed weighs 1."""
    supplied = leaves.withColumn("supply", F.col("tokens").cast("double") * most_epochs)
    budget: DataFrame | None = None
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        weight = F.lit(1.0)
        for names, value in weights.items():
            if len(names) == depth:
                here = F.lit(True)
                for level, name in zip(path, names):
                    here = here & F.col(level).eqNullSafe(F.lit(name))
                weight = F.when(here, float(value)).otherwise(weight)
        nodes = (supplied.groupBy(*path).agg(F.sum("supply").alias("supply"), F.sum("tokens").alias("tokens"))
                 .withColumns({"weight": weight, "_name": F.col(path[-1]).cast("string")}))
        if budget is None:
            total = F.sum("tokens").over(Window.partitionBy(F.lit(0)))
            nodes = nodes.withColumn("budget", F.least(F.sum("supply").over(Window.partitionBy(F.lit(0))), total * share))
        else:
            above = budget.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(path[:-1])], "budget")
            same = [nodes[c].eqNullSafe(above[f"_{i}"]) for i, c in enumerate(path[:-1])]
            nodes = nodes.join(above, same).drop(*[f"_{i}" for i in range(depth - 1)])
        budget = deal(nodes, path[:-1])
    return budget.select(*levels, "tokens", "budget")


def mix_sources(texts: DataFrame, levels: dict[str, Column], weights: dict[tuple, float], share: float = 0.6,
                most_epochs: int = 2, seed: int = 1, key: str = "doc_id", tokens: Column | None = None) -> DataFrame:
    """Select texts so that the tokens of each leaf meet its budget.

    ``levels`` names the tree's levels from the top and how to read them from
    a row. The whole budget is ``share`` of all tokens. A leaf is read in an
    order shuffled anew for each epoch, at most ``most_epochs`` times; the
    last epoch ends before the text that would pass the budget. Adds
    ``epoch`` (from 1), with one row for each time that a text is used; other
    columns pass through. Null level values are a leaf of their own. Texts
    without tokens cost nothing and go with their order; rows with equal
    keys are taken or left together. Columns may have any names that do not
    begin with ``_``. An empty table stays empty.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    tokens = word_count() if tokens is None else tokens
    spread = lambda epoch: F.xxhash64(F.lit(seed), epoch, F.col(key))
    facts = texts.select(F.col(key), *[c.alias(n) for n, c in zip(names, levels.values())],
                         tokens.alias("tokens")).checkpoint()
    budgets = leaf_budgets(facts.groupBy(*names).agg(F.sum("tokens").alias("tokens")), names, weights, share, most_epochs)
    # A budget that equals whole epochs may miss them by rounding.
    whole = F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9)
    leaves = (budgets.withColumn("whole", whole)
              .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens")))
              .select(*names, "whole", "rest").checkpoint())
    small = leaves.count() <= BROADCAST_LEAVES

    def with_leaf(rows: DataFrame, table: DataFrame) -> DataFrame:
        other = table.select(*[F.col(n).alias(f"{n}_") for n in names],
                             *[c for c in table.columns if c not in names])
        on = [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names]
        return rows.join(F.broadcast(other) if small else other, on, "left").drop(*[f"{n}_" for n in names])

    order = with_leaf(facts, leaves).withColumn("_at", spread(F.col("whole") + 1))
    order = order.withColumn("_part", F.shiftrightunsigned(F.col("_at"), 52).cast("int"))
    leaf = Window.partitionBy(*names)
    parts = (order.groupBy(*names, "_part").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
             .withColumn("upto", F.sum("n").over(leaf.orderBy("_part")))
             .groupBy(*names).agg(F.min(F.when(F.col("upto") > F.col("rest"), F.struct("_part", (F.col("upto") - F.col("n"))
                                                                                      .alias("before")))).alias("last")))
    inside = (with_leaf(order, parts).where(F.col("_part") == F.col("last._part"))
              .withColumn("upto", F.col("last.before") + F.sum("tokens").over(leaf.orderBy(F.col("_at")))))
    # Orders are compared as unsigned numbers: part first, then the hash, whose sign is the same within a part.
    ends = inside.groupBy(*names).agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("_at"))).alias("end"))
    cuts = with_leaf(with_leaf(leaves, parts), ends).select(
        *names, F.col("whole").alias("_whole"), F.col("last._part").alias("_last_part"), F.col("end").alias("_end")).checkpoint()

    at = spread(F.col("_whole") + 1)
    part = F.shiftrightunsigned(at, 52).cast("int")
    taken = (F.col("_whole") < most_epochs) & (F.col("_last_part").isNull() | (part < F.col("_last_part"))
                                               | ((part == F.col("_last_part")) & (at <= F.col("_end"))))
    times = (F.col("_whole") + F.when(taken, 1).otherwise(0)).cast("int")
    kept = [c for c in texts.columns if c.lower() != "epoch"]
    return (with_leaf(texts.select(*kept, *[c.alias(n) for n, c in zip(names, levels.values())]), cuts)
            .withColumn("_times", times).where(F.col("_times") > 0)
            .select(*kept, F.explode(F.sequence(F.lit(1), "_times")).alias("epoch")))
