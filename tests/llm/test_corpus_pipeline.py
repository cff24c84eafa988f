"""The corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.rows import odd_documents, prose


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    leaked = prose(100, 30)
    rows = [(i, t, "aa", "s", None, f"key {i}", "x", 1) for i, t in [*odd_documents(), (60, prose(40, 80) + " " + leaked), (61, "12 34")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, row_key string, spans string, row int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/{len(kept)}")
        docs = spark.read.parquet(f"{tmp_path}/{len(kept)}")
        kept.append([r["doc_id"] for r in docs.collect()])
        assert all(r["row_key"] == f"key {r['doc_id']}" and r["spans"] == "x" and r["row"] == 1 for r in docs.collect())
    assert 61 in {i for i, *_ in rows} and 61 not in kept[0] and 6 not in kept[0]
    assert 1 in kept[1] and 2 not in kept[1] and kept[1].count(11) == 1 and kept[1].count(10) == 2
    assert 60 in kept[2] and 60 not in kept[3] and 12 in kept[3]
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed == set(kept[3])


def test_no_documents_give_no_sequences(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
