"""Removal of repeated passages of text, found with suffix arrays.

Every string of the given length holds an anchor: the short piece with the
smallest hash. Equal strings have equal anchors, so anchors deal them to
buckets. Pieces that are common in a sample of the corpus are anchors only of
strings without any other, so that a phrase in very many texts does not draw
all that surrounds it into one bucket. Anchors that occur once in the corpus are dropped first. The strings
around the others meet in their bucket as sequences of blocks counted from
the anchor; a suffix array brings equal sequences together, and what they
share is then compared byte by byte through rolling hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.spans import (PACKED, SPANS, bucket_count, common_codes, common_last, flat_spans, join_spans,
                                key_column, narrow, pack, runs, span_table, unpack, widen)
from tillcast.llm.suffixes import suffix_array
from tillcast.llm.texts import BYTE_VALUES, Piece, Rolling, count_by, covered, mix, pieces, with_text_columns
from tillcast.llm.windows import least_in_window
from tillcast.session import python_workers

#: Bytes that a repeated passage has at least.
LENGTH = 100

#: Bytes of an anchor and of a block.
ANCHOR, BLOCK = 32, 8

#: Text that feeds one bucket of anchors, in bytes.
BUCKET_BYTES = 8 << 20

_AREAS = ("bucket int, known boolean, ids binary, starts binary, lengths binary, leads binary, anchors binary, "
          "texts binary")


def common_pieces(texts: DataFrame, text: str, length: int) -> np.ndarray:
    """Hashes of the pieces that are common in a sample of the texts."""
    return common_codes(texts, text, lambda piece: Rolling(BYTE_VALUES[piece.data]).windows(min(ANCHOR, length)))


class Areas:
    """The strings of ``length`` bytes in a piece, as runs that share an
    anchor: row, first start, number of strings, place and hash of the anchor."""

    def __init__(self, piece: Piece, length: int, common: np.ndarray):
        self.bytes = Rolling(BYTE_VALUES[piece.data])
        n, size = len(piece.data) - length + 1, min(ANCHOR, length)
        self.row = self.start = self.count = self.at = np.zeros(0, np.int64)
        self.code = np.zeros(0, np.uint64)
        if n <= 0:
            return
        hashes = self.bytes.windows(size)
        bits = np.uint64(max(23, len(hashes).bit_length()))
        ranked = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
        ranked = common_last(ranked, hashes, common)
        anchor = (least_in_window(ranked, length - size + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        text = np.repeat(np.arange(len(piece), dtype=np.int32), np.diff(piece.offsets))
        inside = text[:n] == text[length - 1:]
        breaks = np.append(True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]) | (text[1:n] != text[:n - 1]))
        start, count = runs(breaks)
        keep = inside[start]
        self.start, self.count = start[keep], count[keep]
        self.at, self.row = anchor[self.start], text[self.start].astype(np.int64)
        self.code = hashes[self.at]


def _pack_anchors(batches: Iterator[pa.RecordBatch], length: int, buckets: int,
                  common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = np.asarray(batch.column(0))
        for piece in pieces(batch.column(1)):
            found = Areas(piece, length, common)
            if not len(found.at):
                continue
            # Anchors that repeat within the piece are known to; the first stands for them elsewhere.
            order = np.argsort(found.code, kind="stable")
            same = found.code[order][1:] == found.code[order][:-1]
            later, known = np.append(False, same), np.append(False, same) | np.append(same, False)
            sent = np.concatenate([order[~later], order[known]])
            sure = np.arange(len(sent)) >= (~later).sum()
            yield pack((found.code[sent] % np.uint64(buckets)).astype(np.int64), sure, ids[piece.first + found.row[sent]],
                       found.at[sent] - piece.offsets[found.row[sent]], np.ones(len(sent), np.int64),
                       np.arange(len(sent)), found.code[sent])


def _repeated_anchors(group: pa.Table) -> pa.Table:
    (doc, place, _), (ids, starts, _, code) = unpack(group)
    _, which, times = np.unique(code, return_inverse=True, return_counts=True)
    again = times[which] > 1 if len(code) else np.zeros(0, bool)
    return span_table([(doc, place, place + 1), (ids[again], starts[again], starts[again] + 1)])


def _first_of_each(doc: np.ndarray, start: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Which entries are the earliest (smallest document, then start) of their code."""
    order = np.lexsort((start, doc, code))
    first = np.zeros(len(code), bool)
    first[order] = np.append(True, code[order][1:] != code[order][:-1])[:len(code)]
    return first


def _pack_areas(batches: Iterator[pa.RecordBatch], text: str, length: int, buckets: int,
                common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, spans = (batch.column(batch.schema.get_field_index(c)) for c in ("_id", text, "_spans"))
        ids = np.asarray(ids)
        for piece in pieces(texts):
            found = Areas(piece, length, common)
            row, anchor, _ = flat_spans(spans.slice(piece.first, len(piece)))
            use = np.isin(found.at, piece.offsets[row] + anchor)
            start, count, code = found.start[use], found.count[use], found.code[use]
            lead, row = found.at[use] - start, found.row[use]
            if not len(start):
                continue
            doc, place = ids[piece.first + row], start - piece.offsets[row]
            whole = found.bytes.spans(start, start + count + length - 1) ^ mix(code + lead.astype(np.uint64))
            known = ~_first_of_each(doc, place, whole)
            group = (code % np.uint64(buckets)).astype(np.int64) * 2 + known
            order = np.argsort(group, kind="stable")
            heads, counts = runs(np.append(True, group[order][1:] != group[order][:-1]))
            data, out = piece.data.tobytes(), []
            for a, n in zip(heads.tolist(), counts.tolist()):
                at = order[a:a + n]
                sure = bool(group[at[0]] & 1)
                texts = b"" if sure else b"".join(data[s:s + c + length - 1] for s, c in zip(start[at].tolist(), count[at].tolist()))
                out.append((int(group[at[0]] >> 1), sure, narrow(doc[at]), narrow(place[at]), narrow(count[at]),
                            b"" if sure else narrow(lead[at]), b"" if sure else code[at].tobytes(), texts))
            kinds = (pa.int32(), pa.bool_(), *[pa.binary()] * 6)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                             names=["bucket", "known", "ids", "starts", "lengths", "leads", "anchors", "texts"])


def _shared_blocks(data: np.ndarray, begin: np.ndarray, end: np.ndarray, lead: np.ndarray, anchor: np.ndarray,
                   length: int) -> tuple[np.ndarray, np.ndarray]:
    """Area and first byte of every sequence of whole blocks that two areas
    share and that fits into ``length`` bytes wherever they start."""
    many = (length - BLOCK + 1) // BLOCK
    first = begin + lead % BLOCK
    blocks = np.maximum((end - first) // BLOCK, 0)
    area = np.repeat(np.arange(len(begin)), blocks)
    at = first[area] + BLOCK * (np.arange(len(area)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    values = np.ascontiguousarray(data[at[:, None] + np.arange(BLOCK)]).view(np.uint64).ravel() if len(at) else anchor[:0]
    _, symbol, times = np.unique(mix(values) + anchor[area], return_inverse=True, return_counts=True)
    # A block that occurs once ends every shared sequence.
    alone = times[symbol] == 1 if len(symbol) else np.zeros(0, bool)
    begins, sizes = runs(np.append(True, (area[1:] != area[:-1]) | alone[1:] | alone[:-1])[:len(area)])
    long_enough = sizes >= many
    begins, sizes = begins[long_enough], sizes[long_enough]
    if not len(begins):
        return area[:0], at[:0]
    inner = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    where = np.insert(inner, np.cumsum(sizes), -1)  # -1 closes each sequence
    text = np.where(where < 0, 0, symbol[where] + 1)
    fits = np.zeros(len(text), bool)
    left = np.repeat(np.cumsum(sizes + 1), sizes + 1) - 1 - np.arange(len(text))
    fits = left >= many
    order = np.array(suffix_array(text.tolist()))
    order = order[fits[order]]
    same_start = Rolling(mix(text.astype(np.uint64))).windows(many)[order]
    equal = same_start[1:] == same_start[:-1]
    shared = where[order[np.append(False, equal) | np.append(equal, False)]]
    return area[shared], at[shared]


def _repeated_passages(group: pa.Table, length: int) -> pa.Table:
    rows = list(zip(*(group.column(i).to_pylist() for i in range(1, 8))))
    out = [(widen(r[1]), widen(r[2]), widen(r[2]) + widen(r[3]) + length - 1) for r in rows if r[0]]
    asked = [r for r in rows if not r[0]]
    if not asked:
        return span_table(out)
    doc, place, count, lead = (np.concatenate([widen(r[i]) for r in asked]) for i in range(1, 5))
    anchor = np.concatenate([np.frombuffer(r[5], np.uint64) for r in asked])
    data = np.frombuffer(b"".join(r[6] for r in asked), np.uint8)
    end = np.cumsum(count + length - 1)
    begin = end - count - length + 1
    hashes = Rolling(BYTE_VALUES[data])
    first = _first_of_each(doc, place, hashes.spans(begin, end) ^ mix(anchor + lead.astype(np.uint64)))
    out.append((doc[~first], place[~first], place[~first] + count[~first] + length - 1))
    # Different areas around one anchor may still share some of their strings.
    _, which, times = np.unique(anchor[first], return_inverse=True, return_counts=True)
    left = np.flatnonzero(first)[times[which] > 1]
    doc, place, begin, end, lead, anchor = (x[left] for x in (doc, place, begin, end, lead, anchor))
    area, at = _shared_blocks(data, begin, end, lead, anchor, length)
    start = (at[:, None] - np.arange(BLOCK)).ravel()
    area = np.repeat(area, BLOCK)
    valid = (start >= begin[area]) & (start + length <= end[area])
    start, area = start[valid], area[valid]
    where = place[area] + start - begin[area]
    again = ~_first_of_each(doc[area], where, hashes.spans(start, start + length))
    found, where = doc[area][again], where[again]
    order = np.lexsort((where, found))
    found, where = found[order], where[order]
    head, size = runs(np.append(True, (found[1:] != found[:-1]) | (np.diff(where) != 1))[:len(found)])
    return span_table([*out, (found[head], where[head], where[head] + size + length - 1)])


def repeated_passages(keyed: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Byte spans (id, start, stop) covered by strings of ``length`` bytes
    that also start earlier: in a smaller ``_id``, or before in the same text."""
    python_workers(keyed.sparkSession)
    buckets, common = bucket_count(keyed, text, BUCKET_BYTES), common_pieces(keyed, text, length)
    anchors = (keyed.select("_id", text).mapInArrow(lambda batches: _pack_anchors(batches, length, buckets, common), PACKED)
               .groupBy("bucket").applyInArrow(_repeated_anchors, SPANS))
    areas = join_spans(keyed, anchors, "inner").mapInArrow(
        lambda batches: _pack_areas(batches, text, length, buckets, common), _AREAS)
    return areas.groupBy("bucket").applyInArrow(lambda group: _repeated_passages(group, length), SPANS)


def remove_repeated_passages(texts: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                             as_text: bool = False) -> DataFrame:
    """Cut from every text the bytes of strings of at least ``length`` bytes
    that occur earlier in the corpus.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``,
    the bytes left; with ``as_text`` they replace the text instead, without
    characters that a cut has split. Strings are judged on the input. Rows
    without an id come last; rows with equal ids are cut at the same places.
    Null and empty texts become empty; columns of the added names are replaced.
    """
    def cut(piece: Piece, found: pa.Array) -> tuple:
        row, start, stop = flat_spans(found)
        last = piece.offsets[row + 1]
        gone = covered(np.minimum(piece.offsets[row] + start, last), np.minimum(piece.offsets[row] + stop, last),
                       len(piece.data))
        owner = np.repeat(np.arange(len(piece)), np.diff(piece.offsets))
        heads = gone & np.append(True, ~gone[:-1] | (owner[1:] != owner[:-1]))[:len(gone)]
        removed, left = count_by(owner[gone], len(piece)), piece.data[~gone].tobytes()
        ends = np.cumsum(np.diff(piece.offsets) - removed).tolist()
        kept = [left[a:b] for a, b in zip([0, *ends[:-1]], ends)]
        return (np.diff(piece.offsets), removed, count_by(owner[heads], len(piece)),
                [k.decode("utf-8", "ignore") for k in kept] if as_text else kept)

    keyed = texts.withColumn("_id", key_column(key))
    joined = join_spans(keyed, repeated_passages(keyed, text, length)).drop("_id")
    last = f"`{text}` string" if as_text else "kept binary"
    return with_text_columns(joined, text, cut, f"n_bytes bigint, n_removed bigint, n_spans bigint, {last}",
                             keep_text=False, beside="_spans")


def passage_digest(cut: DataFrame) -> DataFrame:
    """What :func:`remove_repeated_passages` left, as one hash a document."""
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
