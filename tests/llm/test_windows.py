"""Window removal against a plain reading of its definition."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tillcast.llm import spans, windows
from tillcast.llm.texts import pieces
from tillcast.llm.windows import remove_repeated_windows


def expected(rows, length):
    first = {}
    for doc, text in rows:
        words = (text or "").split()
        for i in range(len(words) - length + 1):
            key = tuple(words[i:i + length])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < doc:
                gone.update(range(i, i + length))
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


def test_windows_match_brute_force(spark):
    pick = random.Random(5)
    passages = [[pick.choice("abcdefgh") + str(pick.randrange(9)) for _ in range(30)] for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "  \t\n "), (3, "é b  c")]
    for doc in range(4, 90):
        words = []
        for _ in range(pick.randrange(5)):
            words += pick.choice(passages)[pick.randrange(12):] if pick.random() < 0.6 else \
                [f"w{pick.randrange(1000)}ü" for _ in range(pick.randrange(25))]
        rows.append((doc, " \n".join(words)))
    rows.append((200, " ".join(["x"] * 3000)))
    rows.append((201, " ".join(["x"] * 20)))
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = remove_repeated_windows(df, length=13).select("doc_id", "n_words", "n_removed", "text").collect()
    assert sorted(map(tuple, got)) == expected(rows, 13)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_windows(empty).count() == 0
    line = " ".join(map(str, range(13)))
    rows = [(None, line, 1), (7, line, 2), (7, line, 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words long")
    got = {(r.doc_id, r.n_words, r.n_removed, r.text) for r in remove_repeated_windows(df).collect()}
    assert got == {(None, 13, 13, ""), (7, 13, 0, line)}


def test_phrase_in_every_text_fills_no_bucket(spark, monkeypatch):
    monkeypatch.setattr(spans, "SAMPLED", 1.0)
    pick = random.Random(8)
    texts = []
    for _ in range(3000):
        words = [f"w{pick.randrange(10**6)}" for _ in range(40)]
        texts.append(" ".join(words[:20] + "all of us read these eight words here".split() + words[20:]))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    common = spans.common_codes(df, "text", lambda piece: windows._triples(piece, 13))
    assert len(common) == 6

    def sizes(known):
        counts = np.zeros(64, np.int64)
        for piece in pieces(pa.array(texts)):
            counts += np.bincount(windows.window_buckets(piece, 13, 64, known)[3], minlength=64)
        return counts

    assert sizes(common).max() < 2 * np.median(sizes(common))
    assert sizes(common[:0]).max() > 5 * np.median(sizes(common[:0]))
    rows = [(i, t) for i, t in enumerate(texts[:200] + texts[:20])]
    got = remove_repeated_windows(spark.createDataFrame(rows, df.schema)).select("doc_id", "n_words", "n_removed", "text")
    assert sorted(map(tuple, got.collect())) == expected(rows, 13)
