"""Embedding groups against all cosines of a small table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillcast.llm.embeddings import _build, _hits, near_duplicate_vectors
from tillcast.llm.graphs import Graph


def test_matches_brute_force(spark):
    pick = np.random.default_rng(3)
    rows = [[float(x) for x in v] for v in pick.normal(size=(700, 24))]
    for i in range(260):
        base = np.array(rows[i % 7])
        rows.append([float(x) for x in base + pick.normal(size=24) * 0.12 * np.linalg.norm(base) / 5])
    rows += [rows[3]] * 30 + [[2 * x for x in rows[5]]]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    labels = np.arange(len(rows))
    for _ in range(len(rows)):
        new = np.minimum(labels, np.where(linked, labels, len(rows)).min(axis=1))
        if (new == labels).all():
            break
        labels = new
    want = {i: (int(labels[i]), int(linked[i].sum())) for i in range(len(rows))}
    want |= {len(rows) + i: (len(rows) + i, 0) for i in range(len(odd))}
    df = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<float>").repartition(5)
    got = {r.id: (r.component, r.n_links) for r in near_duplicate_vectors(df).collect()}
    assert got.keys() == want.keys()
    assert sum(got[i] == want[i] for i in want) >= 0.98 * len(want)
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_tight_groups_are_linked(spark):
    pick = np.random.default_rng(5)
    centres = np.zeros((2, 32))
    centres[:, 0], centres[1, 1] = 1, np.tan(np.arccos(0.96))
    rows = np.repeat(centres / np.linalg.norm(centres, axis=1)[:, None], 400, axis=0) + pick.normal(size=(800, 32)) * 1e-4
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<float>")
    assert {(r.component, r.n_links) for r in near_duplicate_vectors(df).collect()} == {(0, 799)}


def test_search_widens_until_all_links_are_found():
    pick = np.random.default_rng(6)
    rows = np.repeat(pick.normal(size=(150, 32)), 30, axis=0) + pick.normal(size=(4500, 32)) * 0.05
    rows = (rows / np.linalg.norm(rows, axis=1)[:, None]).astype(np.float32)
    table = pa.table({"id": np.arange(4500), "vector": pa.array(list(rows)), "width": [32] * 4500, "shard": [0] * 4500})
    built = _build(table, 0.95, 0.98).to_pylist()[0]
    order = np.frombuffer(built["ids"], np.int64)
    found = {(int(q), int(order[n])) for query, node in _hits(Graph.from_bytes(built["graph"]), rows, built["beam"], 0.95)
             for q, n in zip(query, node)}
    want = set(zip(*(x.tolist() for x in np.nonzero(rows @ rows.T >= 0.95))))
    # The share is met on a sample, so that all vectors together may miss it slightly.
    assert len(want) > 100_000 and len(found & want) >= 0.97 * len(want)
