"""Ranked search against a plain reading of its scores."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tillcast.llm.ranking import rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    lowered = re.sub("[A-Z]", lambda c: c.group().lower(), text or "")
    return WORD.findall(lowered)


def expected(documents, items, most):
    bags = [(doc, Counter(words(text))) for doc, text in documents]
    filled = sum(1 for _, bag in bags if bag)
    total = sum(sum(bag.values()) for _, bag in bags)
    holds = Counter(word for _, bag in bags for word in bag)
    out = []
    for item in {i for i, _ in items}:
        asked = {word for i, text in items if i == item for word in words(text)}
        found = []
        for doc, bag in bags:
            m = 50 + 50 * sum(bag.values()) * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holds[word] + 1)))
                        * (10 ** 9 * bag[word] // (1000 * bag[word] + 20 * m)) for word in asked if word in bag)
            if score > 0:
                found.append((-score, doc is None, doc))
        for rank, (score, _, doc) in enumerate(sorted(found)[:most], 1):
            out.append((item, rank, doc, -score))
    return sorted(out, key=str)


def check(spark, documents, items, **options):
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = rank_documents(docs, asked, **options)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(documents, items, options.get("most", 50))


def test_ranks_match_brute_force(spark):
    pick = random.Random(3)
    word = lambda: pick.choice("abcdefgäß") + str(int(pick.paretovariate(0.7)) % 90)
    documents = [(doc, " ".join(word().upper() if pick.random() < 0.2 else word() for _ in range(pick.randrange(60))))
                 for doc in range(300)]
    documents += [(1000 + i, documents[i % 3][1]) for i in range(90)]  # copies, more than places
    documents += [(2000, None), (2001, ""), (2002, "-- ?"), (2003, "a1 " * 30000)]
    items = [(item, ", ".join(word() for _ in range(12))) for item in range(25)]
    items += [(30, documents[0][1]), (31, None), (32, "nowhere"), (3, "a1 a2 a3"), (None, "B1 b2")]
    pick.shuffle(documents)
    check(spark, documents, items)
    check(spark, documents, items, most=7, block_terms=40)


def test_odd_tables(spark):
    check(spark, [], [(1, "a")])
    check(spark, [(1, "a b"), (2, "c")], [])
    check(spark, [(None, "a b"), (7, "a b"), (7, "a b"), (3, "c"), (4, "d")], [(1, "A"), (1, "c a")])
    docs = spark.createDataFrame([(1, "a", 5, 6), (2, "b", 5, 6)], "doc_id long, text string, rank int, item_id int")
    items = spark.createDataFrame([(4, "a", 1)], "item_id long, text string, m int")
    assert [tuple(r)[:3] for r in rank_documents(docs, items).collect()] == [(4, 1, 1)]
