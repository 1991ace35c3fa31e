"""Near duplicates against all pairs of small tables."""

from __future__ import annotations

import random

import pytest

from tillcast.llm.jaccard import near_duplicates


def expected(rows):
    sets = {}
    for doc, text in rows:
        words = (text or "").split()
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    docs = sorted(sets)
    links = {d: [e for e in docs if e != d and sets[d] and 10 * len(sets[d] & sets[e]) >= 8 * len(sets[d] | sets[e])]
             for d in docs}
    out = {}
    for d in docs:
        seen, todo = {d}, [d]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        out[d] = (min(seen), len(links[d]))
    return out


@pytest.mark.parametrize("rows_at_once", [1024, 8])
def test_matches_all_pairs(spark, rows_at_once):
    pick = random.Random(8)
    rows = [(0, None), (1, ""), (2, "a"), (3, "a"), (4, "a b c d"), (5, "a b c d e f")]
    for base in range(12):
        words = [f"w{pick.randrange(4000)}" for _ in range(pick.randrange(30, 200))]
        for _ in range(pick.choice([1, 2, 5, 30])):
            copy = list(words)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = f"x{pick.randrange(9999)}"
            rows.append((len(rows), " ".join(copy)))
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.id: (r.component, r.n_links) for r in near_duplicates(df, bucket_rows=rows_at_once, block_rows=rows_at_once).collect()}
    want = expected(rows)
    assert got.keys() == want.keys()
    assert sum(got[d] == want[d] for d in want) >= 0.98 * len(want)


def test_crowded_bucket(spark):
    """Every text holds one passage, and most are copies of one text."""
    pick = random.Random(5)
    shared = [f"s{i}" for i in range(30)]
    rows = []
    for base in range(60):
        own = [f"w{pick.randrange(9000)}" for _ in range(60)]
        for _ in range(40 if base == 0 else 2):
            copy = list(own)
            copy[pick.randrange(60)] = f"x{pick.randrange(9999)}"
            rows.append((len(rows), " ".join(shared + copy)))
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.id: r.n_links for r in near_duplicates(df, bucket_rows=16, block_rows=32).collect()}
    want = expected(rows)
    assert all(got[d] <= want[d][1] for d in want)
    assert sum(got.values()) >= 0.99 * sum(links for _, links in want.values())


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (5, None)], "doc_id long, text string")
    got = sorted((min(r.id, 99), r.component, r.n_links) for r in near_duplicates(rows).collect())
    assert got == [(4, 4, 2), (4, 4, 2), (5, 5, 0), (99, 4, 2)]
