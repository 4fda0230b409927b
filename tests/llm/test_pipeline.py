"""The whole pipeline over the stored documents, and over odd rows."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_their_promises(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    out = corpus_pipeline.run(spark, data)
    assert out.columns[: len(docs.columns)] == docs.columns
    ids = [r["doc_id"] for r in out.collect()]
    assert len(ids) == len(set(ids)) and 0.4 * docs.count() < len(ids) < docs.count()


def test_odd_rows_pass_every_stage(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    rows = [(None, None, None, None, None), (1, "", "en", None, 0), (2, "a b", "en", "s", 3), (2, "a b", "en", "s", 3), (3, "z " * 5000, None, "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, data)
        assert 4 <= kept.count() <= 5, name
        assert stage(spark, docs.filter("false"), data).collect() == []
