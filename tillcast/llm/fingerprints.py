"""Document fingerprints: the minima of many universal hashes over word shingles.

The share of equal minima estimates the Jaccard similarity of two texts'
shingles. Texts that agree in a whole band of minima are joined in Spark as
candidates, whose shingles are then compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.jaccard import link_exactly, ngrams
from tillcast.llm.spans import bucket_count, key_column
from tillcast.llm.texts import Piece, mix, pieces, with_text_columns
from tillcast.session import python_workers

#: Words in a shingle, hash functions, minima in a band, and the least similarity of copies.
WORDS, HASHES, BAND, SIMILARITY = 5, 128, 6, 0.8

#: Functions x -> FACTORS * x + ADDENDS modulo 2**64; odd factors make them permutations.
FACTORS, ADDENDS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64) + np.uint64(salt)) | np.uint64(1) for salt in (1000, 2000))

#: Bytes of text that one task compares in order of their ids.
RANGE_BYTES = 64 << 20

COMPARED = ("n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def minima(row: np.ndarray, code: np.ndarray, n: int) -> np.ndarray:
    """The fingerprints of ``n`` texts from the rows and hashes of their
    shingles, in row order. A text without any has the largest value throughout."""
    least = np.full((n, HASHES), 0xFFFFFFFF, np.uint32)
    if len(row):
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        value = np.empty_like(code)
        for i in range(HASHES):
            np.multiply(code, FACTORS[i], out=value)
            value += ADDENDS[i]
            least[row[first], i] = np.minimum.reduceat(value, first) >> np.uint64(32)
    return least


def _fingerprints(texts: list[bytes]) -> np.ndarray:
    parts = [minima(*ngrams(piece, WORDS), len(piece)) for piece in pieces(pa.array(texts, pa.large_binary()))]
    return np.concatenate(parts) if parts else np.zeros((0, HASHES), np.uint32)


def _hex(prints: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in prints.astype(">u4")]


def _compare(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Compare each text with its edited self and the next one. Rows arrive in
    order; one that is ``borrowed`` only serves the row before it."""
    last = None
    for batch in batches:
        for piece in pieces(batch.column(batch.schema.get_field_index("_text"))):
            rows = batch.slice(piece.first, len(piece))
            borrowed, ids = rows.column(0).to_pylist(), rows.column(1).to_pylist()
            texts = [text.decode(errors="surrogateescape") for text in piece.texts()]
            prints = minima(*ngrams(piece, WORDS), len(piece))
            if last:
                borrowed, ids, texts = [last[0], *borrowed], [last[1], *ids], [last[2], *texts]
                prints = np.concatenate([last[3], prints])
            last = borrowed[-1], ids[-1], texts[-1], prints[-1:]
            at = [i for i in range(len(ids) - 1) if not borrowed[i]]
            edited = []
            for i in at:
                cut = len(texts[i]) // 4
                edited.append((texts[i][:len(texts[i]) - cut] + texts[i + 1][:cut]).encode(errors="surrogateescape"))
            changed, own, following = _fingerprints(edited), prints[at], prints[[i + 1 for i in at]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i in at], rows.column(1).type), pa.array([len(texts[i]) for i in at], pa.int64()),
                 pa.array([hashlib.sha256(text).hexdigest() for text in edited], pa.string()),
                 pa.array(_hex(own), pa.string()), pa.array(_hex(changed), pa.string()),
                 pa.array((own == changed).mean(axis=1)), pa.array((own == following).mean(axis=1))],
                names=[key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_edited(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, whose last quarter
    is replaced by the start of the next text, in order of ids; the first one
    follows the last.

    ``near_edited`` and ``near_next`` (0 to 1) estimate how alike the text is
    to its edited version and to the next text. Texts are fingerprinted by
    their runs of five words, shorter ones as a whole. Null texts count as
    empty, and empty texts are alike. Rows that share an id follow each other
    by a hash of their texts; rows without one come last. Tasks read texts one
    after another, however many there are; a text of any length fits as long
    as a few arrays of its words do. Without documents the result is empty.
    """
    spark = documents.sparkSession
    python_workers(spark)
    named = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"),
                             key_column(key).alias("_id"), F.xxhash64(text).alias("_hash"))
    kind = f"{key} {documents.schema[key].dataType.simpleString()}, {COMPARED}"
    ranges = bucket_count(documents, text, RANGE_BYTES)
    firsts = (named.select("_id", "_hash").repartitionByRange(ranges, "_id", "_hash")
              .groupBy(F.spark_partition_id()).agg(F.min(F.struct("_id", "_hash")).alias("first"))
              .select("first.*").distinct().sort("_id", "_hash").toArrow())
    if not len(firsts):
        return spark.createDataFrame([], kind)

    def order(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Keys of 16 bytes that sort as pairs do."""
        pair = np.stack([ids, hashes], axis=1).view(np.uint64) ^ np.uint64(1 << 63)
        return pair.astype(">u8").view("S16").ravel()

    heads, parts = order(*(np.asarray(firsts[c]) for c in ("_id", "_hash"))), len(firsts)

    @F.pandas_udf("int")
    def place(ids: pd.Series, hashes: pd.Series) -> pd.Series:
        """Twice the range of each text, and one more for the first of a range."""
        keys = order(ids.to_numpy(np.int64), hashes.to_numpy(np.int64))
        part = np.searchsorted(heads, keys, side="right") - 1
        return pd.Series((2 * part + (heads[part] == keys)).astype(np.int32))

    where = F.col("_place")
    stay = F.struct(F.floor(where / 2).cast("int").alias("part"), F.lit(False).alias("borrowed"))
    lend = F.struct(F.pmod(F.floor(where / 2) - 1, F.lit(parts)).cast("int").alias("part"), F.lit(True).alias("borrowed"))
    dealt = (named.withColumn("_place", place("_id", "_hash"))
             .withColumn("_at", F.explode(F.when(where % 2 == 1, F.array(stay, lend)).otherwise(F.array(stay))))
             .select("_at.*", key, "_id", "_hash", "_text")
             .repartitionById(parts, "part").sortWithinPartitions("part", "borrowed", "_id", "_hash"))
    return dealt.select("borrowed", key, "_text").mapInArrow(lambda b: _compare(b, key), kind)


def _describe(piece: Piece) -> list:
    """Size and identity of each text's shingles, and a hash of each band of minima."""
    row, code = ngrams(piece, WORDS)
    n = len(piece)
    sums = np.zeros((2, n), np.uint64)
    for salt, total in enumerate(sums):
        np.add.at(total, row, mix(code ^ np.uint64(salt + 77)))
    prints, bands = minima(row, code, n).astype(np.uint64), []
    for number in range(HASHES // BAND):
        band = np.full(n, number, np.uint64)
        for column in range(number * BAND, (number + 1) * BAND):
            band = mix(band + prints[:, column])
        bands.append(band.view(np.int64))
    return [np.bincount(row, minlength=n), *sums.view(np.int64), list(np.stack(bands, axis=1))]


def near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Group texts whose shingles have at least the given Jaccard similarity:
    (id, component, n_links), one row for each text.

    ``component`` is the smallest id reachable by links, ``n_links`` the
    number of other texts linked directly, equal ones included. Of pairs at a
    similarity of 0.8, bands find more than 99.8%. Texts without a word link
    with nothing. Rows without an id count as one last id. Without documents
    the result is empty.
    """
    python_workers(documents.sparkSession)
    narrowed = documents.select(key_column(key).alias("id"), F.col(text).alias("text"))
    facts = with_text_columns(narrowed, "text", _describe, "size bigint, set_a bigint, set_b bigint, bands array<bigint>",
                              keep_text=False).checkpoint()
    classes = (facts.where("size > 0").groupBy("set_a", "set_b", "size")
               .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands")).checkpoint())
    banded = classes.select("first", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("first").alias("b"), F.count("*").alias("texts")).where("texts > 1")
    candidates = banded.join(shared, "band").select(F.col("first").alias("a"), "b")
    return link_exactly(narrowed, facts, classes, candidates, WORDS, similarity)
