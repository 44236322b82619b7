"""The pipeline's stages, each on what the one before kept."""

from __future__ import annotations

import corpus_pipeline
from touchline.llm.common import stored


def test_stages_keep_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet").where("quality = 1")
    columns, before = docs.columns, docs.count()
    good = docs.join(labels, "doc_id", "left_semi").where("size(split(trim(text), '\\\\s+')) >= 60").count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd_dir), "test-stage")
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
        if name == "quality rules":
            assert docs.join(labels, "doc_id", "left_semi").count() >= 0.97 * good
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
