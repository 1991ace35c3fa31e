"""Byte-pair encoding in linear time, and decoding by an offset table.

The encoder reads a word from left to right. An Aho-Corasick automaton over
the vocabulary gives the longest token at each place; a token stands if a
table of pairs says that merging could have left it next to the one before.
Otherwise shorter tokens are tried, then the token before is taken back. The
result equals applying all merges in order.
"""

from __future__ import annotations

import json
import re
import struct
import sys
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.texts import Piece, with_text_columns

#: Words whose tokens a worker remembers, at most, and the longest of them in characters.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 400_000, 40


def _byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each
    byte: itself where it prints, else the next unused one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


#: Letters, then numbers of Unicode 16, which Python's tables may lack.
NEW_CHARACTERS = """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B
1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0
10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"""

#: Small letters of capitals that Unicode 16 and 17 add.
NEW_CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5,
                0xA7DA: 0xA7DB, 0xA7DC: 0x19B, **{c: c + 0x20 for c in range(0x10D50, 0x10D66)},
                **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}

#: Only texts with such characters need the tables above, which are slow to search.
_BEYOND_LATIN = re.compile("[\u0558-\u1dff\u2080-\u209f\u2c00-\u2fff\ua000-\uabff\ufb00-\ufdff\U00010000-\U0001efff\U00020000-\U0010ffff]")


@lru_cache
def _pattern(split: str) -> tuple[regex.Pattern, frozenset[str]]:
    """A vocabulary's split pattern, with the letters and numbers of Unicode 16: the
    ``regex`` module already knows later ones, which the libraries that apply
    these vocabularies take for other characters. It is slow, so it comes with the
    characters that need it."""
    ends = [[int(end, 16) for end in part.split("-")] for part in NEW_CHARACTERS.split()]
    both, known = regex.compile(r"[\p{L}\p{N}]"), {c for part in ends for c in range(part[0], part[-1] + 1)}
    late = "".join(chr(c) for c in range(sys.maxunicode + 1)
                   if unicodedata.category(chr(c)) == "Cn" and c not in known and both.match(chr(c)))
    if not late:
        return regex.compile(split), frozenset()
    for kind in "LN":
        split = split.replace(rf"[\p{{{kind}}}]", rf"[\p{{{kind}}}--[{late}]]")
    return regex.compile(split.replace(r"[^\s\p{L}\p{N}]", rf"[[^\s\p{{L}}\p{{N}}]||[{late}]]"), regex.V1), frozenset(late)


class _Memory(dict):
    """Results of a function by argument, forgotten all at once when full. Long
    arguments are not remembered."""

    def __init__(self, make: Callable[[str], bytes], most: int):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key: str) -> bytes:
        if len(key) > REMEMBERED_LENGTH:
            return self.make(key)
        if len(self) >= self.most:
            self.clear()
        made = self[key] = self.make(key)
        return made


class WordEncoder:
    """Encodes and decodes with a byte-level vocabulary of words.

    A word's last byte is a symbol of its own (256 more), since vocabularies
    with word ends merge it apart from the same byte inside a word.
    """

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        model, self.suffix = tokenizer["model"], tokenizer["model"].get("end_of_word_suffix") or ""
        byte_of = _byte_characters()
        steps = tokenizer["pre_tokenizer"]["pretokenizers"]
        split = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.word, (self.rare_word, self.rare) = regex.compile(split), _pattern(split)
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        def symbols(token: str) -> str:
            ends = bool(self.suffix) and token.endswith(self.suffix)
            read = [byte_of[c] for c in (token[:-len(self.suffix)] if ends else token)]
            return "".join(map(chr, read[:-1])) + chr(read[-1] + 256 * ends)

        self.id_of = {symbols(token): i for token, i in model["vocab"].items()}
        self.length = {i: len(s) for s, i in self.id_of.items()}
        self.rank = dict.fromkeys(self.length, -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            made, parts = model["vocab"][left + right], (model["vocab"][left], model["vocab"][right])
            self.merged[parts], self.parts[made], self.rank[made] = rank, parts, rank
        self.automaton = ahocorasick.Automaton()
        for s, i in self.id_of.items():
            self.automaton.add_word(s[::-1], i)
        self.automaton.make_automaton()
        self.shorter = {i: next((self.id_of[s[:k]] for k in range(len(s) - 1, 0, -1) if s[:k] in self.id_of), None)
                        for s, i in self.id_of.items()}
        self.fits: dict[tuple[int, int], bool] = {}
        self.known = _Memory(self._packed, REMEMBERED_WORDS)

        names = {i: token.encode() for token, i in [*model["vocab"].items(), *self.special.items()]}
        ordered = [names.get(i, b"") + b" " for i in range(max(names) + 1)]
        self.names = np.frombuffer(b"".join(ordered), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(name) for name in ordered])])

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging all of ``left`` and ``right`` can end with the two
        side by side: undo their merges from the last on, and see that no
        merge across the border would have come before."""
        pair, limit = (left, right), 1 << 62
        known = self.fits.get(pair)
        while known is None:
            across = self.merged.get((left, right))
            if across is not None and across < limit:
                known = False
            elif self.rank[left] > self.rank[right]:
                limit, left = self.rank[left], self.parts[left][1]
            elif self.rank[right] >= 0:
                limit, right = self.rank[right] + 1, self.parts[right][0]
            else:
                known = True
            if known is not None:
                if len(self.fits) > 4 * REMEMBERED_WORDS:
                    self.fits.clear()
                self.fits[pair] = known
        return known

    def _longest(self, word: str) -> list[int | None]:
        """The longest token that starts at each place: reversed tokens end
        there when the word is read backwards."""
        found: list[int | None] = [None] * (len(word) + 1)
        last = len(word) - 1
        for end, token in self.automaton.iter(word[::-1]):
            if found[last - end] is None:  # the longest of an end comes first
                found[last - end] = token
        return found

    def word_ids(self, data: bytes) -> list[int]:
        """Tokens of one word, given as its bytes."""
        word = data[:-1].decode("latin-1") + chr(data[-1] + 256 * bool(self.suffix))
        longest, taken, at = self._longest(word), [], 0
        open_at = [True] * (len(word) + 1)
        token = longest[0]
        while at < len(word):
            before = taken[-1] if taken else None
            while token is not None and not (open_at[at + self.length[token]]
                                             and (before is None or self.compatible(before, token))):
                token = self.shorter[token]
            if token is not None:
                taken.append(token)
                at += self.length[token]
                token = longest[at]
            else:
                if before is None:
                    raise ValueError("the vocabulary lacks a byte")
                open_at[at] = False
                at -= self.length[taken.pop()]
                token = before
        return taken

    def _packed(self, word: str) -> bytes:
        ids = self.word_ids(word.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        parts = self.specials.split(text) if self.specials and "<" in text else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(struct.pack("<I", self.special[part]))
            elif part:
                # One character at a time, so a final sigma is not special.
                lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                pattern = self.word
                if not lower.isascii() and _BEYOND_LATIN.search(lower):
                    lower = lower.translate(NEW_CAPITALS)
                    pattern = pattern if self.rare.isdisjoint(lower) else self.rare_word
                out += map(self.known.__getitem__, pattern.findall(lower))
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' strings, joined by single spaces."""
        start, size = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        total = np.cumsum(size)
        if not len(ids):
            return b""
        return self.names[np.repeat(start - total + size, size) + np.arange(total[-1])][:-1].tobytes()


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def read_definition(path: str) -> str:
    """The text of a tokenizer's JSON file, to be sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(texts: DataFrame, definition: str, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``tokens``: each text's ids as little-endian unsigned 32-bit
    integers. Null and empty texts have none; repeated rows are encoded
    alike; special tokens written out in a text become their own ids. A
    column named ``tokens`` is replaced, others pass through."""
    def run(piece: Piece) -> list[list[bytes]]:
        encoder = _encoder(definition)
        return [[encoder.encode(raw.decode()) for raw in piece.texts()]]

    return with_text_columns(texts, text, run, "tokens binary", keep_text)


def decode(encoded: DataFrame, definition: str, tokens: str = "tokens", into: str = "decoded",
           keep_tokens: bool = True) -> DataFrame:
    """Add the text that ids stand for, read from a table of all tokens'
    strings and their offsets. Null and empty ids give an empty text."""
    def run(piece: Piece) -> list[list[str]]:
        encoder = _encoder(definition)
        return [[encoder.decode(np.frombuffer(raw, "<u4").astype(np.int64)).decode() for raw in piece.texts()]]

    return with_text_columns(encoded, tokens, run, f"`{into}` string", keep_tokens)


def token_digest(decoded: DataFrame) -> DataFrame:
    """Number of tokens, and hashes of ids and decoded text."""
    return decoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
