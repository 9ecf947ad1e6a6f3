"""The corpus pipeline over a small set of documents."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_end_in_sequences(spark):
    folder = data_dir("sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, folder)
    assert kept.schema == documents.schema and 0 < kept.count() < documents.count()
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
    assert 0 < pieces.select("doc_id").distinct().count() < documents.count()
