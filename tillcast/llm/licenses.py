"""Licence statements in texts: ordered signature rules behind keywords."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.license_rules import RULES
from tillcast.llm.texts import Piece, with_text_columns

#: Phrases reported at every place where their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: How sure a detection of each priority is.
CONFIDENCE = {3: 0.95, 2: 0.8, 1: 0.4}

#: ASCII letters in lower case, digits and all bytes from 0x80 on make words.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))

_FOUND = "array<struct<label: string, start: bigint, stop: bigint, priority: int>>"


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keyword: str
    pattern: str


def parse_rules(table: str) -> tuple[Rule, ...]:
    rows = (re.split(r" \| ", line, maxsplit=3) for line in table.strip().splitlines())
    return tuple(Rule(label, int(priority), keyword, pattern) for label, priority, keyword, pattern in rows)


@lru_cache(maxsize=4)
def _by_keyword(rules: tuple[Rule, ...]) -> list[tuple[bytes, list[tuple[int, Rule, re.Pattern]]]]:
    gates: dict[str, list] = {}
    for order, rule in enumerate(rules):
        pattern = re.compile(b"(?<= )(?:" + rule.pattern.encode() + b")(?= )")
        gates.setdefault(rule.keyword, []).append((order, rule, pattern))
    return [(keyword.encode(), group) for keyword, group in gates.items()]


def suppress(hits: list[tuple[int, int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Drop each (start, end, order, rule) hit that lies within one of higher
    priority, or within a longer or earlier-ruled one of its own."""
    kept: list[tuple[int, int, int, Rule]] = []
    for priority in sorted({hit[3].priority for hit in hits}, reverse=True):
        level, reach, left = kept + [h for h in hits if h[3].priority == priority], -1, []
        for hit in sorted(level, key=lambda h: (h[0], -h[1], -h[3].priority, h[2])):
            if hit[3].priority > priority or hit[1] > reach:
                left.append(hit)
            reach = max(reach, hit[1])
        kept = left
    return [(start, end, rule) for start, end, _, rule in kept]


def detect(words: bytes, rules: tuple[Rule, ...]) -> list[tuple[int, int, Rule]]:
    """Byte spans that rules match in words with a space around each."""
    return suppress([(m.start(), m.end(), order, rule)
                     for keyword, group in _by_keyword(rules) if keyword in words
                     for order, rule, pattern in group for m in pattern.finditer(words)])


def _places(words: bytes, phrase: bytes) -> Iterator[int]:
    at = words.find(phrase)
    while at >= 0:
        yield at + 1
        at = words.find(phrase, at + 1)


def scan_licenses(texts: DataFrame, text: str = "text", rules: Iterable[Rule] = parse_rules(RULES),
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Replace the text column by what its licence statements say.

    Adds ``n_words``, ``phrases`` (every place of a listed phrase) and
    ``detections`` (rule matches left after suppression), both as arrays of
    label, first word, word after the last, and priority (0 for phrases).
    Words are counted from 0. Null and empty texts have no words and empty
    arrays; repeated rows are scanned alike; an empty table stays empty.
    Other columns pass through; ones named like the added are replaced.
    """
    rules = tuple(rules)
    sought = [(f" {phrase} ".encode(), label) for phrase, label in phrases.items()]

    def scan(piece: Piece) -> tuple[list, list, list]:
        counts, places, found = [], [], []
        for raw in piece.texts():
            split = raw.translate(_TO_WORDS).split()
            words = b" " + b" ".join(split) + b" "
            gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20)
            number = lambda at: int(np.searchsorted(gaps, at)) - 1
            counts.append(len(split))
            places.append([{"label": label, "start": (first := number(at)), "stop": first + phrase.count(b" ") - 1,
                            "priority": 0} for phrase, label in sought for at in _places(words, phrase)])
            found.append([{"label": rule.label, "start": number(start), "stop": number(end) + 1,
                           "priority": rule.priority} for start, end, rule in detect(words, rules)])
        return counts, places, found

    return with_text_columns(texts, text, scan, f"n_words bigint, phrases {_FOUND}, detections {_FOUND}",
                             keep_text=False)


def license_digest(scanned: DataFrame) -> DataFrame:
    """One line per text of :func:`scan_licenses`: counts and first and last
    place of the listed phrases, all labels, and how sure it is that the text
    bears a licence statement (one minus the chance that every sign errs)."""
    base, starts = F.col("phrases.label"), F.col("phrases.start")
    missed = F.aggregate("detections", F.lit(1.0), lambda acc, d: acc * (
        F.when(d["priority"] == 3, 1 - CONFIDENCE[3]).when(d["priority"] == 2, 1 - CONFIDENCE[2])
        .otherwise(1 - CONFIDENCE[1])))
    return scanned.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("detections.label"))), ",").alias("labels"),
        F.when((F.size("detections") == 0) & (F.size("phrases") > 0), 0.5).otherwise(1 - missed).alias("score"))
