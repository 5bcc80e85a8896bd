"""The corpus pipeline over odd and over real tables."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

import corpus_pipeline


def test_every_stage_takes_odd_and_empty_tables(spark, odd_docs, no_docs, scratch):
    for k, docs in enumerate((odd_docs, no_docs)):
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs, scratch).write.parquet(f"{scratch}/{k}-{i}")
            found = spark.read.parquet(f"{scratch}/{k}-{i}")
            if i < len(corpus_pipeline.STAGES) - 1:
                assert found.columns == docs.columns
                docs = found


def test_pipeline_packs_what_it_keeps(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small)
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0
    assert packed.select("doc_id").distinct().count() > 50


def test_mixed_documents_lie_in_training_order(spark, scratch):
    rows = [(i, "a b c d e", "small" if i < 400 else "big") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    corpus_pipeline.mix(spark, docs, scratch).write.parquet(f"{scratch}/mixed")
    repeats = 0
    for part in glob.glob(f"{scratch}/mixed/*.parquet"):
        found = pq.read_table(part).to_pydict()
        ids, sources = found["doc_id"], found["source"]
        repeats += sum(a == b for a, b in zip(ids, ids[1:]))
        assert len(ids) < 200 or len(set(sources)) == 2
    assert repeats == 0
