import os

import corpus_pipeline


def test_every_stage_takes_effect(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(step(spark, docs, sf_small), "test")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] > sizes[3] > 0
    out = corpus_pipeline.tokenize(spark, docs, sf_small).collect()
    assert len(out) == sizes[-1] and all(r.decoded == r.text for r in out)


def test_runs_over_an_empty_table(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).limit(0)
    for _, step in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(step(spark, docs, sf_small), "test")
    assert docs.count() == 0
