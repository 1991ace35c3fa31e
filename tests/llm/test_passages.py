"""Passage removal and suffix arrays against plain versions."""

from __future__ import annotations

import random

import pyarrow as pa

from tillcast.llm import passages, spans
from tillcast.llm.passages import remove_repeated_passages
from tillcast.llm.suffixes import suffix_array
from tillcast.llm.texts import pieces


def test_suffix_array():
    pick = random.Random(1)
    for _ in range(3000):
        text = [pick.randrange(pick.choice([1, 2, 3, 6])) for _ in range(pick.randrange(26))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def expected(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i:i + length]
            if part in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(part)
        spans = sum(gone[i] and (i == 0 or not gone[i - 1]) for i in range(len(data)))
        out[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_passages_match_brute_force(spark):
    pick = random.Random(6)
    letters = "abcdeé \n"
    passages = ["".join(pick.choice(letters) for _ in range(pick.randrange(90, 400))) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "x" * 700), (3, "ab" * 90), (4, "y" * 100), (5, "x" * 100)]
    for doc in range(6, 150):
        text = ""
        for _ in range(pick.randrange(1, 6)):
            part = pick.choice(passages)
            a = pick.randrange(60)
            part = part[a:len(part) - pick.randrange(60)]
            if pick.random() < 0.5:
                i = pick.randrange(len(part) + 1)
                part = part[:i] + pick.choice("QZ") + part[i + pick.randrange(2):]
            text += part + "".join(pick.choice(letters) for _ in range(pick.randrange(40)))
        rows.append((doc, text))
    want = expected(rows, 100)
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(df).collect()}
    assert got == want


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(empty).count() == 0
    rows = [(None, "é" * 60, 1), (7, "é" * 60, 2), (7, "é" * 60, 3), (8, "aé" + "é" * 59, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_spans long")
    got = sorted((r.doc_id or 99, r.text) for r in remove_repeated_passages(df, as_text=True).collect())
    assert [d for d, _ in got] == [7, 7, 8, 99] and got[3][1] == "" and got[2][1] == "a"


def test_common_phrase_does_not_gather_its_surroundings(spark, monkeypatch):
    monkeypatch.setattr(spans, "SAMPLED", 1.0)
    pick = random.Random(8)
    noise = lambda n: "".join(pick.choice("abcdefgh ") for _ in range(n))
    phrase, footer, copied = noise(60), noise(130), noise(90)
    rows = [(i, noise(150) + (copied if i % 10 == 0 else "") + phrase + noise(150) + (footer if i % 2 else ""))
            for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    common = passages.common_pieces(df, "text", 100)
    piece = next(pieces(pa.array([t for _, t in rows])))

    def most_different(common):
        """Different strings around one anchor, at most."""
        areas, around = passages.Areas(piece, 100, common), {}
        for code, start, count in zip(areas.code.tolist(), areas.start.tolist(), areas.count.tolist()):
            around.setdefault(code, set()).add(piece.data[start:start + count + 99].tobytes())
        return max(map(len, around.values()))

    assert most_different(common[:0]) > 250 and most_different(common) < 40
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(df).collect()}
    assert got == expected(rows, 100)
