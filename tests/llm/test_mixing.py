"""Source mixing: budgets by hand, and selections that meet them."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tillcast.llm.jobs import mix_documents
from tillcast.llm.mixing import leaf_budgets, mix_sources


def test_shortage_goes_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "x", 200), ("c", "x", 5)],
                                   "d string, s string, tokens long")
    got = {(r.d, r.s): r.budget for r in leaf_budgets(leaves, ["d", "s"], {("a",): 2.0, ("c",): 0.0}, 120 / 315, 1).collect()}
    # a gets 80 and b 40; x has 10 of its 40, so y takes the other 70.
    assert {k: round(v, 6) for k, v in got.items()} == {("a", "x"): 10, ("a", "y"): 70, ("b", "x"): 40, ("c", "x"): 0}
    more = {(r.d, r.s): r.budget for r in leaf_budgets(leaves, ["d", "s"], {("a",): 9.0}, 250 / 315, 1).collect()}
    # a is used up at 110; b and c share what is left, and c has only 5.
    assert {k: round(v, 6) for k, v in more.items()} == {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 135, ("c", "x"): 5}


def test_selection_meets_budgets(spark):
    rows = [(i, None if i % 50 == 0 else "abc"[min(i % 7, 2)], "w " * (i % 9), 7) for i in range(3000)]
    texts = spark.createDataFrame(rows, "doc_id long, source string, text string, epoch int").repartition(7)
    picked = mix_sources(texts, {"source": F.col("source")}, {("a",): 3.0, ("b",): 1.0, ("c",): 1.0}, share=0.9,
                         most_epochs=2).collect()
    size = {i: len(t.split()) for i, _, t, _ in rows}
    have, used, times = defaultdict(int), defaultdict(int), defaultdict(set)
    for i, source, _, _ in rows:
        have[source] += size[i]
    for r in picked:
        used[r.source] += size[r.doc_id]
        assert r.epoch not in times[r.doc_id]
        times[r.doc_id].add(r.epoch)
    budget = {r["source"]: r.budget for r in leaf_budgets(
        spark.createDataFrame(list(have.items()), "source string, tokens long"), ["source"],
        {("a",): 3.0, ("b",): 1.0, ("c",): 1.0}, 0.9, 2).collect()}
    assert set(used) == set(have) and abs(sum(budget.values()) - 0.9 * sum(have.values())) < 1e-6
    for source, tokens in used.items():
        assert budget[source] - 9 < tokens <= budget[source] + 1e-6


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(empty, {"source": F.col("source")}, {}).count() == 0
    rows = spark.createDataFrame([(None, None, None), (1, "a", ""), (1, "a", "x y")], "doc_id long, source string, text string")
    assert mix_sources(rows, {"source": F.col("source")}, {}, share=1.0, most_epochs=1).count() == 3


def test_columns_of_any_name(spark):
    names = ["end", "whole", "last_part", "tokens", "rest", "before", "upto"]
    rows = spark.createDataFrame([(i, "a", "x y", *range(7)) for i in range(9)],
                                 "doc_id long, source string, text string, " + ", ".join(f"{n} int" for n in names))
    got = mix_sources(rows, {"source": F.col("source")}, {}, share=1.0, most_epochs=1).select(*names).collect()
    assert [tuple(r) for r in got] == [tuple(range(7))] * 9


def test_stored_documents_are_mixed_to_their_full_number_of_tokens(spark):
    rows = [(i, f"src{i % 20}", ["en", "de", "fr", "es"][i // 20 % 4], "w " * 5) for i in range(4000)]
    mixed = mix_documents(spark.createDataFrame(rows, "doc_id long, source string, lang string, text string"))
    assert 0.95 * 4000 < mixed.count() <= 4000
