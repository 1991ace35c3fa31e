"""Fingerprints against exact similarities, and the join on them against all pairs."""

from __future__ import annotations

import hashlib
import random

from tests.llm.test_jaccard import expected
from tillcast.llm.fingerprints import compare_with_edited, near_copies


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def likeness(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def check(spark, rows, partitions=5):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    got = {r.doc_id: r for r in compare_with_edited(df).collect()}
    ordered = sorted((doc, text or "") for doc, text in rows)
    assert len(got) == len(rows)
    errors = []
    for (doc, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert got[doc].n_chars == len(text)
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        errors += [got[doc].near_edited - likeness(text, edited), got[doc].near_next - likeness(text, after)]
    assert max(map(abs, errors)) < 0.25 and sum(map(abs, errors)) / len(errors) < 0.03
    return got


def test_fingerprints(spark, monkeypatch):
    monkeypatch.setattr("tillcast.llm.fingerprints.RANGE_BYTES", 2000)
    pick = random.Random(6)
    word = lambda: pick.choice(["é", "ß", "a", "\U0001f600", "b"]) + str(pick.randrange(5000))
    rows = [(3 * i - 50, " ".join(word() for _ in range(pick.randrange(300)))) for i in range(150)]
    rows += [(1000, None), (1001, ""), (1002, "a"), (1003, rows[7][1]), (1004, rows[7][1]), (1005, "long text " * 200_000)]
    pick.shuffle(rows)
    got = check(spark, rows)
    assert got[1003].fingerprint == got[1004].fingerprint and got[1003].near_next == 1


def test_odd_tables(spark):
    assert compare_with_edited(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    check(spark, [(5, "one two three four five six seven eight")], 1)
    df = spark.createDataFrame([(None, "a b", 1), (None, "a b", 2), (7, "c", 3), (7, None, 4)],
                               "doc_id long, text string, part int")
    got = compare_with_edited(df).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 3), (0, 3), (7, 0), (7, 1)]


def test_near_copies(spark):
    pick = random.Random(8)
    rows = [(0, None), (1, ""), (2, "a"), (3, "a")]
    for copies in (1, 1, 2, 3, 30, 5):
        words = [f"w{pick.randrange(4000)}" for _ in range(pick.randrange(40, 200))]
        for _ in range(copies):
            copy = list(words)
            copy[pick.randrange(len(copy))] = f"x{pick.randrange(9999)}"
            rows.append((len(rows), " ".join(copy)))
    pick.shuffle(rows)
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.id: (r.component, r.n_links) for r in found} == expected(rows)
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
