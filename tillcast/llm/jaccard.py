"""Near-duplicate texts: a join on the Jaccard similarity of word n-grams.

Candidates come from chosen paths: a text's set is split, level by level, on
sampled members that it shares with others (read off a min-wise sketch).
Small buckets are compared by brute force; crowded ones in parts, after which
their members go on to smaller buckets, one standing for those very like it.
The whole is repeated until pairs at the threshold are found with the wanted
probability, even if one more member splits their bucket. Every pair within a
family of candidates is then counted exactly, block against block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import LINK_COUNTS, components, label, pair_blocks, summary, tally
from tillcast.llm.spans import key_column, runs
from tillcast.llm.texts import Piece, Rolling, mix, repeated, with_text_columns
from tillcast.session import python_workers

#: Words in an n-gram, the least similarity of a link, and the share of links to find.
WORDS, SIMILARITY, RECALL = 5, 0.8, 0.999

#: Members in a sketch, and members that a path's first step samples.
SKETCH, FIRST_STEP = 64, 2

#: Sketches that agree in this share belong to one family of candidates.
RELATED = 0.55

#: Of sketches that agree in this share, one stands for the others in further buckets.
ALIKE = 0.75

#: Texts compared at once: sketches in a bucket, and exact sets of a family.
BUCKET_ROWS, BLOCK_ROWS = 1024, 2048


def ngrams(piece: Piece, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of the distinct n-grams of every text, in row order. A
    shorter text has one n-gram of all its words, if any."""
    start, end, row = piece.words()
    if not len(start):
        return row, np.zeros(0, np.uint64)
    first, size = runs(np.append(True, row[1:] != row[:-1]))
    at = np.arange(len(row))
    stop = np.repeat(first + size, size)
    keep = (at + words <= stop) | (at == np.repeat(first, size))
    at, row = at[keep], row[keep]
    code = Rolling(piece.hashes(start, end)).spans(at, np.minimum(at + words, stop[keep]))
    again, _ = repeated(row, code)
    return row[~again], code[~again]


def sketches(row: np.ndarray, code: np.ndarray, n: int) -> np.ndarray:
    """Min-wise sketches: the smallest hash in each of ``SKETCH`` bins. An
    empty bin borrows from others, in an order that is the same for all."""
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    least = np.full(n * SKETCH, none)
    np.minimum.at(least, row * SKETCH + (code % np.uint64(SKETCH)).astype(np.int64), code)
    least = least.reshape(n, SKETCH)
    filled, attempt = least != none, 0
    made = least.copy()
    some = filled.any(axis=1)
    while True:
        empty = (made == none) & some[:, None]
        if not empty.any():
            return made
        attempt += 1
        r, b = np.nonzero(empty)
        lender = (mix((b * 1000 + attempt).astype(np.uint64)) % np.uint64(SKETCH)).astype(np.int64)
        made[r, b] = np.where(filled[r, lender], mix(least[r, lender] + np.uint64(attempt)), none)


def _describe(piece: Piece, words: int) -> list:
    row, code = ngrams(piece, words)
    n = len(piece)
    size = np.bincount(row, minlength=n)
    sums = [np.zeros(n, np.uint64) for _ in range(2)]
    for salt, total in enumerate(sums):
        np.add.at(total, row, mix(code + np.uint64(salt + 1)))
    sketch = sketches(row, code, n).astype("<u8")
    return [size, *(total.view(np.int64) for total in sums), [s.tobytes() for s in mix(sketch).astype("<u4")]]


def _first_buckets(batches: Iterator[pa.RecordBatch], repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = np.asarray(batch.column(0))
        sketch = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u4").reshape(-1, SKETCH)
        short = [s.tobytes() for s in sketch.astype(np.uint8)]
        for repeat in range(repeats):
            key = np.full(len(ids), repeat, np.uint64)
            for step in range(FIRST_STEP):
                key = mix(key + sketch[:, (repeat * FIRST_STEP * 7 + step * 5) % SKETCH].astype(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids), pa.array(short, pa.binary())],
                                             names=["bucket", "id", "sketch"])


def _compare(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Link related sketches of each group, which arrives sorted by bucket and part.

    Members of a crowded bucket also go on to smaller ones, but for those very
    like another that does. Where ``crowded`` is unknown, groups end after
    ``most`` rows or with the partition, and meet again under the same key.
    """
    def judge(key: int, ids: list, texts: list, crowded: bool | None) -> list:
        sketch = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, SKETCH)
        same = np.zeros((len(ids), len(ids)), np.uint8)
        for column in sketch.T:
            same += column[:, None] == column
        root = label(same >= RELATED * SKETCH)
        rows = [(ids[i], ids[r], None, None) for i, r in enumerate(root.tolist()) if i != r]
        if crowded is False:
            return rows
        left, heads = np.ones(len(ids), bool), []
        for i in range(len(ids)):
            if left[i]:
                heads.append(i)
                left &= same[i] < ALIKE * SKETCH
        keys = np.full(len(heads), key)
        if crowded:
            seed = keys.view(np.uint64)
            keys = mix(seed + sketch[heads, int(mix(seed[:1])[0] % SKETCH)] + np.uint64(1)).view(np.int64)
        return rows + [(ids[h], None, k, texts[h]) for h, k in zip(heads, keys.tolist())]

    def table(rows: list) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                          names=["a", "b", "bucket", "sketch"])

    group, ids, texts, cut, out = None, [], [], True, []
    for batch in batches:
        for bucket, part, crowded, i, sketch in zip(*(c.to_pylist() for c in batch.columns)):
            if (bucket, part, crowded) != group or crowded is None and len(ids) == most:
                cut |= (bucket, part, crowded) == group
                if ids and (len(ids) > 1 or cut or group[2]):
                    out += judge(group[0], ids, texts, group[2] if group[2] is not None or cut else False)
                cut = (bucket, part, crowded) == group
                group, ids, texts = (bucket, part, crowded), [], []
            ids.append(i), texts.append(sketch)
        yield table(out)
        out = []
    if ids:
        yield table(judge(group[0], ids, texts, group[2]))


def _related(rows: DataFrame, most: int) -> DataFrame:
    """Links (a, b) between related sketches that share a bucket."""
    shape = "a bigint, b bigint, bucket bigint, sketch binary"
    dealt = (rows.select("bucket", F.lit(0).alias("part"), F.lit(None).cast("boolean").alias("crowded"), "id", "sketch")
             .repartitionByRange("bucket", "id").sortWithinPartitions("bucket", "id"))
    links = None
    while True:
        judged = dealt.mapInArrow(lambda b: _compare(b, most), shape).checkpoint()
        found = judged.where("bucket IS NULL").select("a", "b")
        links = found if links is None else links.unionByName(found)
        rows = judged.where("bucket IS NOT NULL").select("bucket", F.col("a").alias("id"), "sketch")
        if rows.isEmpty():
            return links
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        parts = F.ceil(F.col("size") / most)
        dealt = (rows.join(sizes, "bucket")
                 .select("bucket", F.pmod(F.xxhash64("id", "bucket"), parts).cast("int").alias("part"),
                         (parts > 1).alias("crowded"), "id", "sketch")
                 .repartition("bucket", "part").sortWithinPartitions("bucket", "part", "id"))


def _count_links(group: pa.Table, similarity: float) -> pa.Table:
    """Exact links between two blocks of a family, or within one."""
    ids, copies = np.asarray(group["id"]), np.asarray(group["copies"]).astype(float)
    right = np.asarray(group["right"]).astype(bool)
    raw = group["grams"].to_pylist()
    size = np.array([len(r) // 8 for r in raw])
    row = np.repeat(np.arange(len(ids)), size)
    _, gram, times = np.unique(np.frombuffer(b"".join(raw), np.uint64), return_inverse=True, return_counts=True)
    shared = times[gram] > 1
    row, gram = row[shared], gram[shared]
    _, gram = np.unique(gram, return_inverse=True)
    order = np.argsort(gram, kind="stable")
    row, gram = row[order], gram[order]

    def linked(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        common, width = np.zeros((len(lefts), len(rights)), np.float32), 4096
        for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
            part = slice(*np.searchsorted(gram, [low, low + width]))
            has = np.zeros((len(ids), width), np.float32)
            has[row[part], gram[part] - low] = 1
            common += has[lefts] @ has[rights].T
        return common >= similarity * (size[lefts][:, None] + size[rights] - common) - 1e-3

    return tally(ids, copies, right, linked)


def near_duplicates(texts: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                    similarity: float = SIMILARITY, recall: float = RECALL, bucket_rows: int = BUCKET_ROWS,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link texts whose sets of ``words``-grams have at least the given
    Jaccard similarity: (id, component, n_links), one row for each text.

    ``component`` is the smallest id reachable by links, ``n_links`` the
    number of other texts linked directly, equal ones included. Texts without
    a word, null or empty, link with nothing. Rows without an id count as one
    last id. Repeated rows of one id give one row each.
    """
    spark = texts.sparkSession
    python_workers(spark)
    repeats = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** (FIRST_STEP + 1)))
    narrowed = texts.select(key_column(key).alias("id"), F.col(text).alias("text"))
    facts = with_text_columns(narrowed, "text", lambda piece: _describe(piece, words),
                              "size bigint, set_a bigint, set_b bigint, sketch binary", keep_text=False).checkpoint()
    classes = (facts.where("size > 0").groupBy("set_a", "set_b", "size")
               .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("sketch").alias("sketch")).checkpoint())

    rows = classes.select("first", "sketch").mapInArrow(lambda b: _first_buckets(b, repeats),
                                                        "bucket bigint, id bigint, sketch binary")
    return link_exactly(narrowed, facts, classes, _related(rows, bucket_rows), words, similarity, block_rows)


def link_exactly(texts: DataFrame, facts: DataFrame, classes: DataFrame, candidates: DataFrame, words: int,
                 similarity: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Count the links of every text (id, text) within its family of candidates.

    ``facts`` holds each text's id and the identity of its n-grams (set_a,
    set_b, size), ``classes`` the smallest id (first) and number of copies of
    each such set, and ``candidates`` the links (a, b) that join families.
    """
    family = components(candidates)
    members = family.join(classes.select(F.col("first").alias("id"), "copies", F.col("size").alias("_size")), "id")

    def grams(piece: Piece) -> list[list[bytes]]:
        row, code = ngrams(piece, words)
        ends = np.searchsorted(row, np.arange(len(piece) + 1))
        return [[code[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]]

    sets = with_text_columns(texts.join(members, "id"), "text", grams, "grams binary", keep_text=False)
    sets = sets.where(F.octet_length("grams") == 8 * F.col("_size")).dropDuplicates(["id"])
    counted = (pair_blocks(sets, family, block_rows).groupBy("component", "low", "high")
               .applyInArrow(lambda group: _count_links(group, similarity), LINK_COUNTS).checkpoint())
    found = (classes.select("set_a", "set_b", "size", "first", "copies").join(summary(counted), "first", "left")
             .select("set_a", "set_b", "size", F.coalesce("component", "first").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (facts.select("id", "set_a", "set_b", "size").join(found, ["set_a", "set_b", "size"], "left")
            .select("id", F.coalesce("component", "id").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
