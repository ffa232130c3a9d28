"""The corpus pipeline over the smallest stored tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_columns_of_documents(spark, sf0001):
    docs = source = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.dtypes == source.dtypes
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] == counts[3] > 0 and counts[4] > 0
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    written = {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).collect()}
    assert written == kept
