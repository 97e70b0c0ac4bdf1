"""The corpus pipeline end to end."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids, total = docs, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        ids = stage(spark, ids, folder)
        assert ids.dtypes == docs.dtypes
    kept = {r.doc_id for r in ids.select("doc_id").collect()}
    assert 0.4 * total < len(kept) < total
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "token_ids"]
    assert {r.doc_id for r in tokens.select("doc_id").collect()} == kept
