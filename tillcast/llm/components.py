"""Links between rows: connected components, and exact counts in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Links that one task may hold.
TASK_LINKS = 1 << 20


def _contract(batches: Iterator[pa.RecordBatch], most: int, names: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's links by at most one for each id, to the smallest it reaches."""
    def links(parts: list) -> tuple[np.ndarray, np.ndarray]:
        return spanning(*(np.concatenate(ends) for ends in zip(*parts)))

    parts, held, none = [], 0, np.zeros(0, np.int64)
    for batch in batches:
        parts.append([np.asarray(batch.column(i)) for i in (0, 1)])
        held += batch.num_rows
        if held > 2 * most:
            parts = [links(parts)]
            held = len(parts[0][0])
            if held > most:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in parts[0]], names=names)
                parts, held = [], 0
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (links(parts) if parts else (none, none))], names=names)


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """For every id in ``links`` (columns a, b) the smallest id that it is
    connected with, as (id, component).

    Each partition first reduces its links to a forest. If one task can hold
    what is left, it joins the forests. Else each round links the larger
    neighbours of every node, then the smaller ones, to the smallest; paths
    shorten by a constant factor until only stars are left. Rounds are cut off
    by checkpoints.
    """
    forest = (links.select("a", "b").where("a != b")
              .mapInArrow(lambda b: _contract(b, task_links, ("a", "b")), "a bigint, b bigint").checkpoint())
    if forest.count() <= task_links:
        stars = forest.coalesce(1).mapInArrow(lambda b: _contract(b, 2 * task_links, ("a", "b")), "a bigint, b bigint").checkpoint()
    else:
        stars = _stars(forest)
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _stars(links: DataFrame) -> DataFrame:
    """Links (a, b) from each id to the smallest it is connected with, found in rounds."""
    edges, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if state == before:
            return edges
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.withColumnRenamed("m", "b")))
        edges = small.distinct().checkpoint()


LINK_COUNTS = "a bigint, b bigint, links bigint"


def pair_blocks(rows: DataFrame, family: DataFrame, block_rows: int) -> DataFrame:
    """Deal the rows of each family (id, component) so that every two meet in
    exactly one group of (component, low, high), of two blocks at most.
    ``right`` marks rows of the second block."""
    blocks = family.groupBy("component").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("_blocks"))
    return (rows.join(blocks, "component")
            .withColumn("_block", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumns({"low": F.least("_block", "_other"), "high": F.greatest("_block", "_other"),
                          "right": F.col("_block") > F.col("_other")})
            .drop("_block", "_blocks", "_other"))


def label(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its component."""
    n = len(linked)
    labels = np.arange(n)
    while True:
        least = np.minimum(labels, np.where(linked, labels, n).min(axis=1, initial=n))
        least = np.minimum(least, least[least])
        if (least == labels).all():
            return labels
        labels = least


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same ids: each with the smallest it reaches."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right, labels = ends[:len(a)], ends[len(a):], np.arange(len(ids))
    while True:
        least, before = np.minimum(labels[left], labels[right]), labels.copy()
        np.minimum.at(labels, left, least)
        np.minimum.at(labels, right, least)
        labels = labels[labels]
        if (labels == before).all():
            moved = labels != np.arange(len(ids))
            return ids[moved], ids[labels[moved]]


def tally(ids: np.ndarray, copies: np.ndarray, right: np.ndarray,
          linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.Table:
    """Per row of a group of :func:`pair_blocks` the number of rows that
    ``linked`` finds linked to it, each counted with its copies, and one row
    ``b`` that it is connected with."""
    lefts, rights = (np.flatnonzero(~right), np.flatnonzero(right)) if right.any() else [np.arange(len(ids))] * 2
    matrix, links = linked(lefts, rights), np.zeros(len(ids))
    if lefts is rights:
        np.fill_diagonal(matrix, False)
        links[lefts] = matrix @ copies
    else:
        links[lefts], links[rights] = matrix @ copies[rights], copies[lefts] @ matrix
        whole = np.zeros((len(ids), len(ids)), bool)
        whole[np.ix_(lefts, rights)] = matrix
        matrix = whole | whole.T
    return pa.table([ids, ids[label(matrix)], links.astype(np.int64)], names=["a", "b", "links"])


def summary(counted: DataFrame) -> DataFrame:
    """Links and component of each row (``first``) over all its groups."""
    links = counted.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    return links.join(components(counted.select("a", "b")).withColumnRenamed("id", "first"), "first", "left")
