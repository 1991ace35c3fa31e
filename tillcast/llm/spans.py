"""Shared parts of the operators that cut repeated spans out of texts."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.texts import Piece, pieces

#: Rows without an id come after all others.
LAST_ID = (1 << 63) - 1


def key_column(key: str) -> Column:
    return F.coalesce(F.col(key).cast("long"), F.lit(LAST_ID))


def bucket_count(texts: DataFrame, text: str, bytes_each: int) -> int:
    """Buckets needed for groups that stay small however large the table is."""
    total = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(8, 1 << math.ceil(math.log2(total / bytes_each + 1)))


#: Share of the texts sampled for common codes, how often one occurs there at
#: least, and how many there can be at most.
SAMPLED, COMMON, MOST_COMMON = 1 / 512, 32, 1 << 17


def common_codes(texts: DataFrame, text: str, codes: Callable[[Piece], np.ndarray]) -> np.ndarray:
    """Hashes, of those that ``codes`` gives for texts, that are common in a
    sample of the table: each makes up such a share of it that the list stays
    short however large the table is. Which ones are found decides how evenly
    buckets fill, never what is repeated."""
    sample = texts.select(text).sample(SAMPLED, seed=1)
    size = sample.agg(F.sum(F.octet_length(text))).first()[0] or 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(0)):
                code, times = np.unique(codes(piece), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(times)], names=["code", "times"])

    found = (sample.mapInArrow(count, "code bigint, times bigint").groupBy("code").agg(F.sum("times").alias("times"))
             .where(F.col("times") >= max(COMMON, size // MOST_COMMON + 1)).select("code").collect())
    return np.array([r.code for r in found], np.int64).view(np.uint64)


def common_last(values: np.ndarray, codes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The values with their top bit set where the code is common and cleared
    elsewhere, so that common ones are never the smallest beside others."""
    if not len(common):
        return values
    # A table of the codes' last bits rules most of them out.
    last, top = np.uint64((1 << 20) - 1), np.uint64(1 << 63)
    table = np.zeros(1 << 20, bool)
    table[common & last] = True
    found = table[codes & last]
    found[found] = np.isin(codes[found], common)
    return np.where(found, values | top, values & ~top)


def join_spans(keyed: DataFrame, spans: DataFrame, how: str = "left") -> DataFrame:
    """Attach each text's spans, rows of (id, start, stop), as the array
    ``_spans``; texts without any get null, or go in an inner join. Texts
    carry their :func:`key_column` as ``_id``. Joins of one table of texts
    read one shuffle of it, as long as none drops a column before."""
    found = spans.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("_spans"))
    return keyed.join(found.withColumnRenamed("id", "_id"), "_id", how)


def flat_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, starts and stops of an array-of-spans column."""
    lengths = np.array(pa.compute.fill_null(pa.compute.list_value_length(column), 0))
    pairs = column.flatten()
    return (np.repeat(np.arange(len(column)), lengths), np.asarray(pairs.field(0)).astype(np.int64),
            np.asarray(pairs.field(1)).astype(np.int64))


def narrow(values: np.ndarray) -> bytes:
    """Integers as their least value and the rest in as few bytes as fit."""
    low = values.min() if len(values) else np.int64(0)
    rest = (values - low).astype(np.uint64)
    kind = np.min_scalar_type(rest.max() if len(rest) else 0)
    return np.int64(low).tobytes() + bytes([kind.itemsize]) + rest.astype(kind).tobytes()


def widen(data: bytes) -> np.ndarray:
    """The integers packed by :func:`narrow`."""
    return np.frombuffer(data, f"u{data[8]}", offset=9).astype(np.int64) + np.frombuffer(data, np.int64, 1)[0]


def runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs, given where a new one begins."""
    first = np.flatnonzero(breaks)
    return first, np.diff(np.append(first, len(breaks)))


#: Rows that carry runs of hashed places to the bucket that judges them.
PACKED = "bucket int, known boolean, ids binary, starts binary, lengths binary, hashes binary"
SPANS = "id bigint, start bigint, stop bigint"

#: Bytes kept of each hash; the bucket adds to what tells two apart.
HASH_BYTES = 7


def pack(bucket: np.ndarray, known: np.ndarray, doc: np.ndarray, start: np.ndarray, length: np.ndarray,
         first: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
    """One row a bucket from runs of places. Each run has its document, first
    place, length and the index of its first hash in ``code``. Known runs need
    no judgement and travel without hashes."""
    group = bucket * 2 + known
    order = np.argsort(group, kind="stable")
    doc, start, length, first, group = (x[order] for x in (doc, start, length, first, group))
    each, out = code.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES], []
    heads, counts = runs(np.append(True, group[1:] != group[:-1])[:len(group)])
    for a, n in zip(heads.tolist(), counts.tolist()):
        part, many = slice(a, a + n), length[a:a + n]
        places = np.repeat(first[part] - np.cumsum(many) + many, many) + np.arange(many.sum())
        out.append((int(group[a] >> 1), bool(group[a] & 1), narrow(doc[part]), narrow(start[part]), narrow(many),
                    b"" if group[a] & 1 else each[places].tobytes()))
    kinds = (pa.int32(), pa.bool_(), *[pa.binary()] * 4)
    columns = zip(*out) if out else [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["bucket", "known", "ids", "starts", "lengths", "hashes"])


def unpack(group: pa.Table) -> tuple[tuple, tuple]:
    """Known runs of a bucket as (documents, starts, lengths), and the others
    with the hashes of all their places in order."""
    parts: tuple[list, list] = ([[np.zeros(0, np.int64)] * 3], [[np.zeros(0, np.int64)] * 3])
    hashes = []
    for known, ids, starts, lengths, code in zip(*(group.column(i).to_pylist() for i in range(1, 6))):
        parts[known].append([widen(ids), widen(starts), widen(lengths)])
        hashes.append(np.frombuffer(code, np.uint8))
    asked, sure = (tuple(np.concatenate(c) for c in zip(*part)) for part in parts)
    code = np.zeros((int(asked[2].sum()), 8), np.uint8)
    code[:, :HASH_BYTES] = np.concatenate(hashes).reshape(-1, HASH_BYTES) if hashes else 0
    return sure, (*asked, code.view(np.uint64).ravel())


def span_table(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    merged = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3
    return pa.table(merged, names=["id", "start", "stop"])
