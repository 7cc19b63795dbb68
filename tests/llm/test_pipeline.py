"""The whole pipeline over the smallest sample, stage by stage."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_texts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = {r.doc_id: r.text for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    left = docs.collect()
    assert 0.5 * len(before) < len(left) < len(before)
    assert sum(r.text == before[r.doc_id] for r in left) > 0.5 * len(left)
    assert all(r.n_chars == len(r.text) for r in left)
    packed = corpus_pipeline.packed(spark, docs, sf0001).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in left}
