"""Quality rules: decision lists learned from labelled text statistics.

Sequential covering learns one rule after the other. A rule is a conjunction
of thresholds; it is grown on one part of the examples until it covers no
acceptable text, pruned on the rest, and the texts it covers are set aside.
The list is applied as one ordered Spark CASE expression.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.texts import Piece, count_by, covered, repeated, with_text_columns

#: Labelled texts that the rules are learned from, at most.
SAMPLE_ROWS = 6000

#: A rule must be right on this share of the held-out texts it covers.
PRECISION = 0.95

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_digits",
              "n_capitals", "n_marks")

#: What thresholds are learned on: shares, so that rules fit texts of any length.
RATIOS = {
    "n_words": ("n_words", None), "chars_per_word": ("word_chars", "n_words"), "symbol_share": ("n_symbols", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"), "repeat_share": ("n_repeat_words", "n_words"),
    "digit_share": ("n_digits", "word_chars"), "capital_share": ("n_capitals", "word_chars"),
    "mark_share": ("n_marks", "word_chars"), "words_per_line": ("n_words", "n_lines"),
}


def _bytes_in(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _DIGITS = _bytes_in("#*$%&|<>"), _bytes_in("0123456789")
_CAPITALS, _MARKS = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes_in("!?;:()[]{}\"'/\\=+_~^@")


def _statistics(piece: Piece) -> list[np.ndarray]:
    data, n = piece.data, len(piece)

    def count(places: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(places)])
        return sums[piece.offsets[1:]] - sums[piece.offsets[:-1]]

    start, end, row = piece.words()
    white = np.zeros(256, bool)
    white[[0x20, *range(0x09, 0x0E)]] = True
    line_break = np.zeros(256, bool)
    line_break[0x0A] = True
    line_start, line_end, line_row = piece.words(line_break)
    filled = np.concatenate([[0], np.cumsum(~white[data])])
    worded = filled[line_end] > filled[line_start]
    line_start, line_end, line_row = line_start[worded], line_end[worded], line_row[worded]
    again, _ = repeated(line_row, piece.hashes(line_start, line_end))

    word = piece.hashes(start, end)
    at = np.flatnonzero(row[2:] == row[:-2]) if len(row) > 2 else np.zeros(0, np.int64)
    windows = word[at] * np.uint64(3) + word[at + 1] * np.uint64(5) + word[at + 2] * np.uint64(7) if len(at) else word[:0]
    _, shared = repeated(row[at], windows)
    repeats = covered(at[shared], at[shared] + 3, len(word))
    return [count_by(row, n), count(~white[data] & (data & 0xC0 != 0x80)), count(_SYMBOLS[data]),
            count_by(line_row[again], n), count_by(row[repeats], n), count_by(line_row, n), count(_DIGITS[data]),
            count(_CAPITALS[data]), count(_MARKS[data])]


def text_statistics(texts: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the counts in ``STATISTICS`` for every text.

    Words are runs without ASCII white space. ``word_chars`` counts code
    points in words; ``n_dup_lines`` lines with a word that equal an earlier
    one; ``n_repeat_words`` words in three-word windows that the text holds
    twice or more. Null and empty texts count zero; repeated rows count alike;
    columns of the same names are replaced.
    """
    return with_text_columns(texts, text, _statistics, ", ".join(f"{s} bigint" for s in STATISTICS), keep_text)


@dataclass(frozen=True)
class Threshold:
    """``value <= limit`` if ``below``, else ``value > limit``."""

    ratio: str
    below: bool
    limit: float

    def column(self) -> Column:
        value = ratio(self.ratio)
        return value <= self.limit if self.below else value > self.limit

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.ratio] <= self.limit if self.below else values[self.ratio] > self.limit


Rule = tuple[Threshold, ...]


def ratio(name: str) -> Column:
    count, of = RATIOS[name]
    return F.col(count).cast("double") if of is None else F.col(count) / F.greatest(F.col(of), F.lit(1))


def _ratios(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {name: counts[a].astype(float) if b is None else counts[a] / np.maximum(counts[b], 1)
            for name, (a, b) in RATIOS.items()}


def _best_threshold(values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Threshold | None]:
    """The threshold with the highest FOIL gain among the given texts."""
    total, best, chosen = bad.sum(), 1e-9, None
    before = np.log2(total / len(bad))
    for name, all_values in values.items():
        order = np.argsort(all_values, kind="stable")
        value, hits = all_values[order], np.cumsum(bad[order])
        cut = np.flatnonzero(value[1:] > value[:-1])
        for below in (True, False):
            rows = cut + 1 if below else len(value) - cut - 1
            right = hits[cut] if below else total - hits[cut]
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(right > 0, right * (np.log2(right / rows) - before), -1.0)
            if len(gain) and gain.max() > best:
                i = int(gain.argmax())
                best, chosen = float(gain[i]), Threshold(name, below, float(value[cut[i]] + value[cut[i] + 1]) / 2)
    return best, chosen


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return functools.reduce(operator.and_, (t.holds(values) for t in rule))


def learn_rules(counts: dict[str, np.ndarray], bad: np.ndarray, precision: float = PRECISION,
                most_rules: int = 20, most_thresholds: int = 4) -> list[Rule]:
    """An ordered list of rules that cover bad texts.

    Each rule is tried three times: grown on two thirds of the examples,
    pruned and judged on the rest. Of those that are right often enough on
    examples they were not grown on, the one that covers most bad texts joins
    the list; when there is none, the list is complete.
    """
    values = _ratios(counts)
    fold = np.arange(len(bad)) % 3
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < most_rules:
        found = []
        for held in (fold == i for i in range(3)):
            rule = _grow(values, bad, left & ~held, most_thresholds)
            if not rule:
                continue

            def worth(shorter: Rule) -> float:
                hit = bad[left & held & _covers(shorter, values)]
                return (hit.sum() + 1) / (len(hit) + 2)

            rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
            hit = left & _covers(rule, values)
            if (hit & held).any() and bad[hit & held].mean() >= precision and bad[hit].mean() >= precision:
                found.append((int(bad[hit].sum()), rule))
        if not found:
            break
        _, rule = max(found, key=lambda f: f[0])
        rules.append(rule)
        left &= ~_covers(rule, values)
    return rules


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray, most: int) -> Rule:
    """Add thresholds until no good text is covered."""
    rule: Rule = ()
    while len(rule) < most and bad[inside].any() and not bad[inside].all():
        _, threshold = _best_threshold({k: v[inside] for k, v in values.items()}, bad[inside])
        if threshold is None:
            break
        rule, inside = (*rule, threshold), inside & threshold.holds(values)
    return rule


def learn_from_labels(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                      label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn rules from texts whose label is 0 (bad) or not (good).

    A sample of ``sample_rows`` labels, spread by a hash of the key, bounds
    what is broadcast and gathered. Null labels are left out. Without bad or
    without good examples there are no rules, and every text is kept.
    """
    sample = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key).alias("_key"), (F.col(label) == 0).alias("_bad"))
              .orderBy(F.xxhash64("_key"), "_key", "_bad").limit(sample_rows))
    chosen = texts.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(sample), "_key")
    rows = text_statistics(chosen, "_text", keep_text=False).orderBy(F.xxhash64("_key"), "_key").toPandas()
    bad = rows["_bad"].to_numpy(bool)
    if bad.all() or not bad.any():
        return []
    return learn_rules({s: rows[s].to_numpy() for s in STATISTICS}, bad)


def rejected(rules: list[Rule]) -> Column:
    """The number of the first rule that covers a text, from 1; null if none."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        verdict = F.when(functools.reduce(operator.and_, (t.column() for t in rule)), number).otherwise(verdict)
    return verdict


def too_thin(least_words: int = 50, most_repeated_percent: int = 50) -> Column:
    """Texts that no label is needed for: too short, or mostly repetition."""
    return ((F.col("n_words") < least_words)
            | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")))
