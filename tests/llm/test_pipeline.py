"""The corpus pipeline on stored documents, stage by stage."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tillcast.llm import stages


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_stages(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    documents = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    columns, ids, before = documents.columns, {r.doc_id for r in documents.collect()}, documents.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, documents, data_dir).write.parquet(path := str(tmp_path / str(number)))
        documents = spark.read.parquet(path)
        rows = documents.count()
        assert 0 < rows and {r.doc_id for r in documents.select("doc_id").collect()} <= ids
        if name != "encoding":
            assert documents.columns == columns
        if name in {"quality rules", "near duplicates"}:
            assert before / 2 < rows < before
            before = rows
    assert documents.where("n_tokens * 4 != octet_length(tokens)").count() == 0


def test_rows_without_an_id_of_their_own_are_told_apart(spark):
    story = " ".join(f"word{i}" for i in range(80))
    others = [" ".join(f"{name}{i}" for i in range(80)) for name in ("red", "green", "blue")]
    rows = [(1, story), (None, story), (None, others[0]), (2, others[1]), (2, story), (2, others[2]), (2, others[2])]
    documents = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    want = sorted([(1, story), (0, others[0]), (2, others[1]), (2, others[2])])
    kept = stages.keep_one_of_each_group(spark, documents, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == want
    cut = stages.cut_repeated_passages(spark, documents, "").collect()
    assert len(cut) == len(rows) and sorted((r.doc_id or 0, r.text) for r in cut if r.text) == want
