"""Ranked lexical search: the best documents for each of many items.

Only words of the items can score, so a document is reduced to the bag of its
words that items use. Documents with equal bags and equal length classes score
alike whatever is asked; each such class is scored once, and only the classes
that win a place are expanded to their documents.

Items are handled in blocks, so that what each task holds of them is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.spans import LAST_ID, key_column
from tillcast.llm.texts import Piece, count_by, with_text_columns
from tillcast.session import python_workers, scratch_path

#: Documents returned for an item.
BEST = 50

#: Different words of items handled at once, and scores computed at once.
BLOCK_TERMS, CELLS = 1_000_000, 4_000_000

#: Bytes that separate words: all of ASCII but letters and digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Bytes with A to Z in lower case.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

RANKED = "item_id bigint, rank int, doc_id bigint, score bigint"


def terms(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of all words, repeats included."""
    lowered = Piece(piece.first, piece.last, LOWER[piece.data], piece.offsets)
    start, end, row = lowered.words(SEPARATORS)
    return row, lowered.hashes(start, end)


def _item_terms(piece: Piece) -> list[list[np.ndarray]]:
    row, code = terms(piece)
    ends = np.searchsorted(row, np.arange(len(piece) + 1))
    return [[np.unique(code[a:b]).view(np.int64) for a, b in zip(ends[:-1], ends[1:])]]


def _bags(piece: Piece, vocabulary: np.ndarray) -> list:
    """Number of words of each text, and its bag: pairs of a word's number in
    the sorted vocabulary and its count."""
    row, code = terms(piece)
    size = count_by(row, len(piece))
    at = np.minimum(np.searchsorted(vocabulary, code), len(vocabulary) - 1)
    known = vocabulary[at] == code
    key, times = np.unique(row[known] * len(vocabulary) + at[known], return_counts=True)
    pairs = np.stack([key % len(vocabulary), times], axis=1).astype("<u4")
    ends = np.searchsorted(key, np.arange(len(piece) + 1) * len(vocabulary))
    return [size, [pairs[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]]


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word number and count of every entry of a column of bags."""
    raw = bags.to_pylist()
    pairs = np.frombuffer(b"".join(raw), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(raw)), [len(bag) // 8 for bag in raw]), pairs[:, 0], pairs[:, 1]


def _document_counts(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    holds = np.zeros(n, np.int64)
    for batch in batches:
        holds += count_by(_pairs(batch.column(0))[1], n)
    used = np.flatnonzero(holds)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(holds[used])], names=["term", "documents"])


class Items:
    """A block of items: which of them use each word, and what words weigh."""

    def __init__(self, item: np.ndarray, code: np.ndarray):
        self.ids, number = np.unique(item, return_inverse=True)
        self.vocabulary, term = np.unique(code, return_inverse=True)
        order = np.argsort(term, kind="stable")
        self.users = number[order]
        self.starts = np.searchsorted(term[order], np.arange(len(self.vocabulary) + 1))
        self.weights = np.zeros(len(self.vocabulary), np.int64)

    def scores(self, row: np.ndarray, term: np.ndarray, times: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Scores of classes (rows) for all items (columns), in exact integers."""
        part = self.weights[term] * ((1_000_000_000 * times) // (1000 * times + 20 * m[row]))
        many = self.starts[term + 1] - self.starts[term]
        place = np.repeat(self.starts[term] - np.cumsum(many) + many, many) + np.arange(many.sum())
        total = np.zeros(len(m) * len(self.ids), np.int64)
        np.add.at(total, np.repeat(row * len(self.ids), many) + self.users[place], np.repeat(part, many))
        return total.reshape(len(m), -1)

    def best(self, batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
        """The best classes of a partition for each item. Equal scores rank by
        the smallest document id, so no better document is in another class."""
        floor = np.ones(len(self.ids), np.int64)
        names = ["item", "score", "first", "m", "digest"]
        kept = [np.zeros(0, np.int64)] * 4 + [np.zeros(0, object)]
        for batch in batches:
            first, m = (np.asarray(batch.column(i)).astype(np.int64) for i in (0, 1))
            digest = np.array(batch.column(2).to_pylist(), object)
            row, term, times = _pairs(batch.column(3))
            cells = len(self.ids) + count_by(row, len(m), self.starts[term + 1] - self.starts[term])
            part = np.cumsum(cells) // CELLS
            for piece in np.unique(part):
                low, high = np.searchsorted(part, [piece, piece + 1])
                a, b = np.searchsorted(row, [low, high])
                scores = self.scores(row[a:b] - low, term[a:b], times[a:b], m[low:high])
                at, item = np.nonzero(scores >= floor)
                found = [item, scores[at, item], first[low + at], m[low + at], digest[low + at]]
                kept = [np.concatenate(pair) for pair in zip(kept, found)]
                order = np.lexsort((kept[2], -kept[1], kept[0]))
                item = kept[0][order]
                place = np.arange(len(item)) - np.searchsorted(item, item)
                kept = [column[order[place < most]] for column in kept]
                last = place == most - 1
                floor[item[last]] = np.maximum(kept[1][np.searchsorted(kept[0], item[last], side="right") - 1], 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(self.ids[kept[0]]), *(pa.array(c) for c in kept[1:4]), pa.array(kept[4], pa.binary())], names=names)


def _item_blocks(items: DataFrame, item_key: str, item_text: str, block_terms: int) -> Iterator[Items]:
    narrowed = items.select(key_column(item_key).alias("item"), F.col(item_text).alias("text"))
    found = (with_text_columns(narrowed, "text", _item_terms, "terms array<bigint>", keep_text=False)
             .select("item", F.explode("terms").alias("term")).distinct().checkpoint())
    blocks = math.ceil(found.count() / block_terms)
    for block in range(blocks):
        rows = found.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        if len(rows):
            yield Items(np.asarray(rows["item"]), np.asarray(rows["term"]).view(np.uint64))


def rank_documents(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", most: int = BEST,
                   block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``most`` best documents for each item: (item_id, rank, doc_id, score).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A
    to Z in lower case. A word weighs more the fewer documents hold it, and
    counts less with each repeat and in longer documents; scores are whole
    numbers, and documents that share no word of weight with an item are left
    out. Equal scores rank by ascending id.

    Null texts have no words. Rows that share an item id are one item with the
    words of all; rows that share a document id rank each by itself. Rows
    without an id rank last among equals and keep a null id. Texts may be of
    any length that Spark can hold. Without documents or items the result is
    empty.
    """
    spark = documents.sparkSession
    python_workers(spark)
    narrowed = documents.select(key_column(key).alias("id"), F.col(text).alias("text"))
    result = spark.createDataFrame([], RANKED)
    for block in _item_blocks(items, item_key, item_text, block_terms):
        result = result.unionByName(_rank(narrowed, block, most))
    return result


def _rank(documents: DataFrame, items: Items, most: int) -> DataFrame:
    """Documents (id, text) ranked for one block of items."""
    spark, vocabulary = documents.sparkSession, items.vocabulary

    def stored(table: DataFrame, name: str) -> DataFrame:
        """A written table, whose size Spark knows when it plans joins."""
        path = scratch_path(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    bags = stored(with_text_columns(documents, "text", lambda piece: _bags(piece, vocabulary), "n bigint, bag binary",
                                    keep_text=False)
                  .withColumn("digest", F.unhex(F.sha2("bag", 256))), "ranked-bags")
    filled, total = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = (bags.select("bag").mapInArrow(lambda b: _document_counts(b, len(vocabulary)), "term bigint, documents bigint")
            .groupBy("term").agg(F.sum("documents").alias("documents")).toArrow())
    for term, count in zip(held["term"].to_pylist(), held["documents"].to_pylist()):
        items.weights[term] = math.floor(1000 * math.log((2 * filled + 2) / (2 * count + 1)))

    length = F.expr(f"50 + CAST(CAST(n AS DECIMAL(20, 0)) * {50 * filled}BD DIV {max(total, 1)} AS BIGINT)")
    bags = bags.withColumn("m", length)
    classes = bags.where("octet_length(bag) > 0").groupBy("digest", "m", "bag").agg(F.min("id").alias("first"))
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "first", "digest")
    winners = stored(classes.select("first", "m", "digest", "bag")
                     .mapInArrow(lambda b: items.best(b, most),
                                 "item bigint, score bigint, first bigint, m bigint, digest binary")
                     .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= most), "ranked-classes")
    members = (bags.join(winners.select("digest", "m").distinct(), ["digest", "m"]).select("digest", "m", "id")
               .withColumn("place", F.row_number().over(Window.partitionBy("digest", "m").orderBy("id")))
               .where(F.col("place") <= most).drop("place"))
    by_document = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    known = lambda name: F.nullif(F.col(name), F.lit(LAST_ID))
    return (winners.drop("place", "first").join(members, ["digest", "m"])
            .withColumn("rank", F.row_number().over(by_document)).where(F.col("rank") <= most)
            .select(known("item").alias("item_id"), "rank", known("id").alias("doc_id"), "score"))
