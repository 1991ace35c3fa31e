"""Licence statements: places of phrases, and suppression of overlaps."""

from __future__ import annotations

import re
import time

from tillcast.llm.license_rules import RULES
from tillcast.llm.licenses import detect, license_digest, parse_rules, scan_licenses


def test_scan(spark):
    texts = ["x CC-BY, cc by 4.0 é", "GNU General Public License, version 3.", "ALL rights_reserved all rights reserved",
             "", None, "Released under the MIT License.", "accc by"]
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: tuple(r)[1:7] for r in license_digest(scan_licenses(df)).collect()}
    assert got == {0: (8, 2, 1, 3, "cc-by", "cc-by,cc-by-4.0"), 1: (6, 1, 1, 1, "gpl", "gpl,gpl-3.0"),
                   2: (6, 2, 0, 3, "reserved", "reserved"), 3: (0, 0, None, None, "", ""), 4: (0, 0, None, None, "", ""),
                   5: (5, 0, None, None, "", "mit"), 6: (2, 0, None, None, "", "")}
    spans = {r.doc_id: [(d.label, d.start, d.stop) for d in r.detections] for r in scan_licenses(df).collect()}
    assert spans[5] == [("mit", 0, 5)] and spans[1] == [("gpl-3.0", 0, 6)]
    assert scan_licenses(df.limit(0)).count() == 0


def test_long_text_takes_time_in_proportion(spark):
    text = "cc by " * 100_000
    began = time.perf_counter()
    got = license_digest(scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    assert (got.n_words, got.n_base, got.last_word) == (200_000, 100_000, 199_998)
    assert time.perf_counter() - began < 40


def wordings(pattern):
    """All texts that a rule's pattern stands for, with ~ for any characters and
    digits of a range, and repeated letters once."""
    pattern = re.sub(r"(\.|\[\d-\d\])(\{[\d,]+\}\??)?", "~", pattern).replace("+", "")
    pattern = re.sub(r"\[(\w+)\]", lambda m: f"({'|'.join(m[1])})", pattern)
    pattern = re.sub(r"([^()|?])\?", r"(\1)?", pattern)
    if inner := re.search(r"\(([^()]*)\)(\??)", pattern):
        options = inner[1].split("|") + [""] * bool(inner[2])
        return [w for o in options for w in wordings(pattern[:inner.start()] + o + pattern[inner.end():])]
    assert re.fullmatch(r"[\w ~|]+", pattern), pattern
    return pattern.split("|")


def test_every_wording_holds_its_keyword():
    rules = parse_rules(RULES)
    assert [(r.pattern, w) for r in rules for w in wordings(r.pattern) if r.keyword not in w] == []
    for text, label in {"for academic use only": "non-commercial", "psf license": "python-2.0"}.items():
        assert [rule.label for _, _, rule in detect(f" {text} ".encode(), rules)] == [label]
