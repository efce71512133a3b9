"""The corpus pipeline over a small stored table."""

import corpus_pipeline


def test_pipeline_applies_every_stage(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        assert after.count() <= before
        docs, before = after, after.count()
    tokens = corpus_pipeline.run(spark, folder)
    assert 0 < tokens.count() == before
    assert set(tokens.columns) >= {"doc_id", "ids"}
