"""The operators applied to the stored tables, one job each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import (embeddings, fingerprints, html, jaccard, licenses, mixing, passages, quality, ranking, tokens,
                          urls, whitening, windows)
from tillcast.sources.tables import load

#: The vocabulary that texts are encoded with, in the folder TOKENIZER_DIR.
VOCABULARY = "word_bpe_49k.json"

#: Kinds of sources, by the number in their names.
DOMAINS = {"web": range(0, 10), "books": range(10, 15), "forums": range(15, 20)}

#: Target weights of domains and languages; sources of one language weigh alike.
TARGETS = {("web",): 5.0, ("books",): 3.0, ("forums",): 2.0,
           **{(domain, language): weight for domain in DOMAINS
              for language, weight in {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}.items()}}


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.license_digest(licenses.scan_licenses(documents))


def quality_verdicts(documents: DataFrame, labels: DataFrame, keep_text: bool) -> DataFrame:
    """Statistics and verdict (``base_failed``, ``kept``) of every document."""
    rules = quality.learn_from_labels(documents, labels)
    return (quality.text_statistics(documents, keep_text=keep_text)
            .withColumn("base_failed", quality.too_thin())
            .withColumn("rule", quality.rejected(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, by rules learned from labels."""
    judged = quality_verdicts(load(spark, data_dir, "documents").select("doc_id", "text"),
                              load(spark, data_dir, "labels"), keep_text=False)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def vocabulary() -> str:
    return tokens.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with hashes of its ids and of their text."""
    definition = vocabulary()
    encoded = tokens.encode(load(spark, data_dir, "documents").select("doc_id", "text"), definition)
    return tokens.token_digest(tokens.decode(encoded, definition))


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without windows that earlier ones hold."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    return windows.window_digest(windows.remove_repeated_windows(documents))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and its number of links."""
    found = jaccard.near_duplicates(load(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("component").alias("class_id"), "n_links",
                        (F.col("id") == F.col("component")).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every embedding, and its number of links."""
    found = embeddings.near_duplicate_vectors(load(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    return passages.passage_digest(passages.remove_repeated_passages(documents))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    return html.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled for training text."""
    pages = load(spark, data_dir, "pages")
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    return (urls.filter_urls(pages.select("page_id", "url"), rules, urls.worthless_pages(pages))
            .select("page_id", "host", "path", "rule", "verdict"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """Documents picked, and repeated by epoch, to meet the target weights with
    as many tokens as there are."""
    number = F.expr("try_cast(regexp_extract(source, '^src([0-9]+)$', 1) AS int)")
    domain = F.lit("other")
    for name, numbers in DOMAINS.items():
        domain = F.when(number.between(numbers.start, numbers.stop - 1), name).otherwise(domain)
    levels = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix_sources(documents, levels, TARGETS, share=1.0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that a training run with the target weights reads."""
    return (mix_documents(load(spark, data_dir, "documents"))
            .select("doc_id", "lang", "source", "epoch", mixing.word_count().alias("n_tokens")))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return ranking.rank_documents(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how it tells an edited text from another."""
    return fingerprints.compare_with_edited(load(spark, data_dir, "documents"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's places along the eight directions of most variance."""
    return whitening.whiten(load(spark, data_dir, "embeddings"))
