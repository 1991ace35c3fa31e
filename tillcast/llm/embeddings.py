"""Near-duplicate embeddings by small-world graphs.

Different vectors are spread over shards, each with a graph of its own. Every
vector is looked up in every shard, ever wider until its worst hit is no link
any more. A shard starts wider if links of a sample, counted by brute force,
are missed. Links connect vectors to families, within which all cosines are
computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import LINK_COUNTS, components, pair_blocks, spanning, summary, tally
from tillcast.llm.graphs import Graph
from tillcast.llm.spans import key_column
from tillcast.session import python_workers

#: Cosine of a link, and the share of links that a shard's audit must find.
COSINE, RECALL = 0.95, 0.98

#: Vectors in a shard and shards at least; vectors looked up by one task.
SHARD_ROWS, LEAST_SHARDS, QUERY_ROWS = 200_000, 8, 50_000

#: Width of the first search, and vectors in an audit.
BEAM, AUDITED = 12, 256

#: Vectors of a family compared at once, and vectors compared with a whole shard at once.
BLOCK_ROWS, SCANNED = 2048, 128


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hits(graph: Graph, queries: np.ndarray, beam: int, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a query and a node with at least the given cosine, in
    parts. A query whose hits fill its search is searched again twice as wide,
    and compared with every node once that costs less."""
    left = np.arange(len(queries))
    while len(left) and beam * beam < len(graph.vectors):
        nodes, likeness = graph.search(queries[left], beam)
        full = likeness[:, -1] >= cosine
        query, slot = np.nonzero((likeness >= cosine) & ~full[:, None])
        yield left[query], nodes[query, slot]
        left, beam = left[full], beam * 2
    for at in range(0, len(left), SCANNED):
        part = left[at:at + SCANNED]
        query, node = np.nonzero(queries[part] @ graph.vectors.T >= cosine)
        yield part[query], node


def _build(group: pa.Table, cosine: float, recall: float) -> pa.Table:
    """A shard's graph, and how wide a search has to be."""
    ids = np.asarray(group["id"])
    order = np.argsort(ids)[np.random.default_rng(1).permutation(len(ids))]
    vectors = _unit(group["vector"])[order]
    graph, beam = Graph(vectors), BEAM
    audited = np.random.default_rng(2).permutation(len(vectors))[:AUDITED]
    links = lambda parts: sum(int((audited[query] != node).sum()) for query, node in parts)
    true = links(_hits(graph, graph.vectors[audited], len(vectors), cosine))
    while beam * beam < len(vectors) and links(_hits(graph, graph.vectors[audited], beam, cosine)) < recall * true:
        beam *= 2
    return pa.table([group["width"][:1], group["shard"][:1], pa.array([ids[order].tobytes()], pa.binary()),
                     pa.array([graph.to_bytes()], pa.binary()), pa.array([beam], pa.int32())],
                    names=["width", "shard", "ids", "graph", "beam"])


def _look_up(queries: pa.Table, index: pa.Table, cosine: float) -> pa.Table:
    if not len(queries) or not len(index):
        return pa.table([pa.array([], pa.int64())] * 2, names=["a", "b"])
    ids = np.frombuffer(index["ids"][0].as_py(), np.int64)
    asked, graph = np.asarray(queries["id"]), Graph.from_bytes(index["graph"][0].as_py())
    parts = [spanning(asked[query], ids[node]) for query, node in _hits(
        graph, _unit(queries["vector"]).astype(np.float32), index["beam"][0].as_py(), cosine - 1e-5)]
    a, b = spanning(*(np.concatenate(ends) for ends in zip(*parts)))
    return pa.table([a, b], names=["a", "b"])


def _count_links(group: pa.Table, cosine: float) -> pa.Table:
    vectors = _unit(group["vector"])
    return tally(np.asarray(group["id"]), np.asarray(group["copies"]).astype(float), np.asarray(group["right"]).astype(bool),
                 lambda lefts, rights: vectors[lefts] @ vectors[rights].T >= cosine)


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE,
                           recall: float = RECALL) -> DataFrame:
    """Link vectors with at least the given cosine: (id, component, n_links),
    one row for each vector.

    ``component`` is the smallest id reachable by links, ``n_links`` the
    number of other vectors linked directly, equal ones included. Vectors
    that are null, empty, zero or hold null or non-finite components link
    with nothing, and so do vectors of different lengths. Rows without an id
    count as one last id.
    """
    python_workers(vectors.sparkSession)
    facts = vectors.select(key_column(key).alias("id"), F.col(vector).alias("vector"))
    classes = (facts.where(usable(F.col("vector"))).groupBy("vector")
               .agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint())
    total = classes.count()
    shards, blocks = max(LEAST_SHARDS, math.ceil(total / SHARD_ROWS)), max(1, math.ceil(total / QUERY_ROWS))
    width, shard = F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    index = (classes.select("id", "vector", width, shard).groupBy("width", "shard")
             .applyInArrow(lambda group: _build(group, cosine, recall),
                           "width int, shard int, ids binary, graph binary, beam int").checkpoint())
    every = lambda count, name: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block")
    asked = classes.select("id", "vector", width, block, every(shards, "shard")).groupBy("width", "shard", "block")
    links = asked.cogroup(index.select("*", every(blocks, "block")).groupBy("width", "shard", "block")).applyInArrow(
        lambda queries, graph: _look_up(queries, graph, cosine), "a bigint, b bigint")
    family = components(links)
    counted = (pair_blocks(classes.join(family, "id"), family, BLOCK_ROWS).groupBy("component", "low", "high")
               .applyInArrow(lambda group: _count_links(group, cosine), LINK_COUNTS).checkpoint())
    found = (classes.withColumnRenamed("id", "first").join(summary(counted), "first", "left")
             .select("vector", F.coalesce("component", "first").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (facts.join(found, "vector", "left")
            .select("id", F.coalesce("component", "id").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
