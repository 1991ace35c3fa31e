"""Removal of word windows that an earlier document already holds.

Every window of a fixed number of words gets a Rabin-Karp hash. Hashes are
counted in buckets; the smallest word triple inside a window names its
bucket, so that neighbouring windows travel together and leave as one span.
Triples that are common in the corpus name it only for windows without any
other, so that a phrase in very many texts does not fill one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.spans import (PACKED, SPANS, bucket_count, common_codes, common_last, flat_spans, join_spans,
                                key_column, pack, runs, span_table, unpack)
from tillcast.llm.texts import Piece, Rolling, count_by, covered, mix, pieces, with_text_columns
from tillcast.session import python_workers

#: Words in a window.
WINDOW = 13

#: Text that feeds one bucket, in bytes.
BUCKET_BYTES = 4 << 20


def least_in_window(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest value of each window of ``length`` values, by doubling."""
    step = 1
    while 2 * step <= length:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (length - step)], values[length - step:]) if length > step else values


def _triples(piece: Piece, length: int) -> np.ndarray:
    """Hashes of all runs of three words, or fewer where windows are shorter."""
    start, end, _ = piece.words()
    size = min(3, length)
    return Rolling(piece.hashes(start, end)).windows(size) if len(start) >= size else np.zeros(0, np.uint64)


def window_buckets(piece: Piece, length: int, buckets: int, common: np.ndarray):
    """Row, first word within the row, hash and bucket of every window."""
    start, end, row = piece.words()
    if len(start) < length:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none
    word = piece.hashes(start, end)
    inside = row[length - 1:] == row[:len(row) - length + 1]
    size = min(3, length)
    triple = Rolling(word).windows(size)
    least = least_in_window(common_last(triple, triple, common), length - size + 1)
    bucket = (mix(least) % np.uint64(buckets)).astype(np.int64)
    first = np.searchsorted(row, np.arange(len(piece)))
    at = np.flatnonzero(inside)
    return row[at], at - first[row[at]], Rolling(word).windows(length)[at], bucket[at]


def _pack(batches: Iterator[pa.RecordBatch], length: int, buckets: int,
          common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = np.asarray(batch.column(0))
        for piece in pieces(batch.column(1)):
            row, place, code, bucket = window_buckets(piece, length, buckets, common)
            if not len(row):
                continue
            doc = ids[piece.first + row]
            # Only the smallest id of a window in this piece can be its first
            # holder; the others are known to repeat and go out as such.
            order = np.lexsort((doc, code))
            head = np.append(True, code[order][1:] != code[order][:-1])
            smallest = np.empty(len(doc), np.int64)
            smallest[order] = doc[order][head][np.cumsum(head) - 1]
            known = doc > smallest
            begin, size = runs(np.append(True, (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
                                         | (bucket[1:] != bucket[:-1]) | (known[1:] != known[:-1])))
            yield pack(bucket[begin], known[begin], doc[begin], place[begin], size, begin, code)


def _judge(group: pa.Table, length: int) -> pa.Table:
    """Spans of words whose windows start in a document with a smaller id."""
    (doc, place, many), (ids, starts, sizes, code) = unpack(group)
    out = [(doc, place, place + many + length - 1)]
    if len(code):
        run = np.repeat(np.arange(len(sizes)), sizes)
        place = starts[run] + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        doc = ids[run]
        order = np.argsort(code, kind="stable")
        head, _ = runs(np.append(True, code[order][1:] != code[order][:-1]))
        smallest = np.empty(len(doc), np.int64)
        smallest[order] = np.repeat(np.minimum.reduceat(doc[order], head), np.diff(np.append(head, len(doc))))
        at = np.flatnonzero(doc > smallest)
        if len(at):
            begin, size = runs(np.append(True, (run[at][1:] != run[at][:-1]) | (np.diff(at) != 1)))
            out.append((doc[at[begin]], place[at[begin]], place[at[begin]] + size + length - 1))
    return span_table(out)


def repeated_windows(texts: DataFrame, key: str = "doc_id", text: str = "text", length: int = WINDOW) -> DataFrame:
    """Word spans (id, start, stop) covered by windows of ``length`` words
    that also start in a document with a smaller id. Spans may overlap."""
    python_workers(texts.sparkSession)
    buckets = bucket_count(texts, text, BUCKET_BYTES)
    common = common_codes(texts, text, lambda piece: _triples(piece, length))
    packed = (texts.select(key_column(key), text)
              .mapInArrow(lambda batches: _pack(batches, length, buckets, common), PACKED))
    return packed.groupBy("bucket").applyInArrow(lambda group: _judge(group, length), SPANS)


def remove_repeated_windows(texts: DataFrame, key: str = "doc_id", text: str = "text",
                            length: int = WINDOW) -> DataFrame:
    """Cut from every text the words that an earlier document holds in a run
    of at least ``length`` words, and join the words left by single spaces.

    Words are runs without ASCII white space, compared unchanged. Adds
    ``n_words`` and ``n_removed``; other columns pass through. Windows are
    judged on the input, and only a smaller id counts as earlier: rows with
    equal ids leave each other alone and are cut at the same places. Rows
    without an id come last. Null and empty texts become empty.
    """
    spans = repeated_windows(texts, key, text, length)

    def cut(piece: Piece, found: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
        _, _, row = piece.words()
        first = np.searchsorted(row, np.arange(len(piece) + 1))
        at, start, stop = flat_spans(found)
        last = first[at + 1]
        gone = covered(np.minimum(first[at] + start, last), np.minimum(first[at] + stop, last), len(row))
        removed, kept = count_by(row[gone], len(piece)), []
        for i, (raw, lost) in enumerate(zip(piece.texts(), removed.tolist())):
            words = raw.split()
            if lost:
                words = [w for w, g in zip(words, gone[first[i]:first[i + 1]].tolist()) if not g]
            kept.append(b" ".join(words).decode("utf-8", "replace"))
        return np.diff(first), removed, kept

    joined = join_spans(texts.withColumn("_id", key_column(key)), spans).drop("_id")
    return with_text_columns(joined, text, cut, f"n_words bigint, n_removed bigint, `{text}` string",
                             keep_text=False, beside="_spans")


def window_digest(cut: DataFrame) -> DataFrame:
    """What :func:`remove_repeated_windows` left, as one hash a document."""
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
