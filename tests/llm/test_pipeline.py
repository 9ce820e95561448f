"""Stages of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline


def test_documents_that_share_four_fifths_are_near_copies(spark):
    words = [f"word{i}" for i in range(120)]
    copy = ["changed" if i in (40, 80) else w for i, w in enumerate(words)]  # 106 of 126 shingles are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))], "doc_id bigint, text string")
    assert [r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()] == [1]
