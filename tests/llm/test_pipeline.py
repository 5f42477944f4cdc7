"""The corpus pipeline over the sample tables."""

import corpus_pipeline
from conftest import data_dir


def test_stages_keep_columns_and_pack_what_is_left(spark):
    folder = f"{data_dir()}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        assert 0.5 * left < docs.count() <= left, name
        left = docs.count()
    assert docs.where("text rlike '[a-z0-9]@mail'").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == left
