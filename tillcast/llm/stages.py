"""Stages of the corpus pipeline. Each works on all documents it is given and
returns documents again, the last one their tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import jaccard, jobs, passages, tokens
from tillcast.session import scratch_path
from tillcast.sources.tables import load


def number_rows(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents as a written table, each row with a number of its own.

    Numbers (``_row``) rise with ids, rows without one coming last, so that
    rows that share an id or have none are still told apart.
    """
    path, order = scratch_path(spark, "numbered-documents"), [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    (documents.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    return spark.read.parquet(path)


def keep_good(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = jobs.quality_verdicts(documents, load(spark, data_dir, "labels"), keep_text=True)
    return judged.where("kept").select(*documents.columns)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    rows = number_rows(spark, documents)
    copies = jaccard.near_duplicates(rows, "_row").where("id != component").select(F.col("id").alias("_row"))
    return rows.join(copies, "_row", "left_anti").select(*documents.columns)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already holds."""
    cut = passages.remove_repeated_passages(number_rows(spark, documents), "_row", as_text=True)
    return cut.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)).select(*documents.columns)


def mix_to_targets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Pick documents so that domains, languages and sources meet their weights."""
    return jobs.mix_documents(documents).select(*documents.columns)


def encode_texts(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts: ids as little-endian unsigned 32-bit integers."""
    encoded = tokens.encode(documents, jobs.vocabulary())
    return encoded.select("doc_id", "lang", "source", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")
