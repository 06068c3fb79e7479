"""The corpus pipeline goes on where a named run stopped."""

from __future__ import annotations

import uuid

import pytest

import corpus_pipeline


def test_named_run_goes_on_after_its_last_finished_stage(spark, scratch, monkeypatch):
    root, name, begun = f"{scratch}/pipeline/{uuid.uuid4().hex}", uuid.uuid4().hex, []
    spark.range(10).toDF("doc_id").write.parquet(f"{root}/documents.parquet")
    healthy = False

    def stage(number):
        def run(spark, docs, sf_dir):
            begun.append(number)
            if number == 3 and not healthy:
                raise RuntimeError("made-up failure")
            return docs.where(f"doc_id % 7 <> {number}")
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(f"stage {n}", stage(n)) for n in (1, 2, 3, 4)])
    with pytest.raises(RuntimeError, match="made-up failure"):
        corpus_pipeline.run(spark, root, name)
    healthy = True
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, root, name).collect()) == [0, 5, 6, 7]
    assert begun == [1, 2, 3, 3, 4]


def test_stages_keep_the_columns_of_documents(spark, root_small):
    docs = spark.read.parquet(f"{root_small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, root_small)
        assert kept.columns == docs.columns and 0 < kept.count(), name
