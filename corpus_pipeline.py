"""Prepares a corpus for training: documents in, encoded training texts out.

Each stage is a function of (session, documents, data folder). Its result is
written as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import stages
from tillcast.session import scratch_path
from tillcast.sources.tables import load

STAGES = [
    ("quality rules", stages.keep_good),
    ("near duplicates", stages.keep_one_of_each_group),
    ("repeated passages", stages.cut_repeated_passages),
    ("source mix", stages.mix_to_targets),
    ("encoding", stages.encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    documents = load(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, documents, data_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
