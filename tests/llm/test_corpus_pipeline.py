"""Every stage returns whole documents, and each is applied to what the last one kept."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from odd_documents import SCHEMA, odd_documents


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_narrow_the_documents(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    docs = start = spark.read.parquet(f"{root}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, root).toPandas(), start.schema)
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == start.columns and kept <= ids and len(kept) > 0.5 * len(ids)
        ids = kept
    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids


def test_stages_take_odd_and_empty_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for docs in (odd_documents(spark), spark.createDataFrame([], SCHEMA)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, root).count() <= max(docs.count(), 1) * 100
