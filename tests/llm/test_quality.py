"""Text statistics against a plain reading, and accuracy of learned rules."""

from __future__ import annotations

import random
import re
from collections import Counter

from tillcast.llm.quality import learn_from_labels, rejected, text_statistics


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, dup = Counter(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += lines[line] > 0
            lines[line] += 1
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(again)


def test_statistics(spark):
    pick = random.Random(3)
    texts = [None, "", " ", "\n\n", "a a a a", "é#ü\nx\n x\nx\r\nx", "a b c a b c", "日本 語<> x"]
    texts += ["".join(pick.choice(["ab ", "ab ", "c\n", "é ", "# ", "\n"]) for _ in range(pick.randrange(80))) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in text_statistics(df).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_rules_hold_on_unseen_texts(spark):
    pick = random.Random(4)
    rows, labels = [], []
    for i in range(1200):
        words = [f"word{pick.randrange(5000)}" for _ in range(pick.randrange(40, 200))]
        bad = pick.random() < 0.2
        if bad:
            words = [w + "###" for w in words] if i % 2 else words[:3] * 40
        rows.append((i, " ".join(words)))
        labels.append((i, None if i == 5 else int(not bad)))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame(labels, "doc_id long, quality int")
    rules = learn_from_labels(texts, table.where("doc_id < 600"))
    judged = text_statistics(texts).withColumn("rule", rejected(rules)).where("doc_id >= 600").collect()
    truth = dict(labels)
    assert sum((r.rule is None) == (truth[r.doc_id] == 1) for r in judged) >= 0.98 * len(judged)
    assert learn_from_labels(texts, table.where("quality = 1")) == []
    assert learn_from_labels(texts.limit(0), table) == []
