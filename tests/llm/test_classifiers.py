"""Quality and language models: accuracy on documents they never learnt from, and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm import language, quality


def test_quality_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = quality.quality_scores(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    area = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    assert len(rows) > 80 and area > 0.9 and np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "   "), (4, "x" * 100000)], "doc_id long, text string").withColumn("score", F.lit("old"))
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    for table in (labels, labels.limit(0)):
        assert all(0 <= r.score <= 1 for r in quality.scored(docs, quality.learn(docs, table)).collect())


def test_language_on_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf001).where("held_out and lang_pred != 'und'").join(truth, "doc_id").where("lang is not null").collect()
    assert len(rows) > 200 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_language_gradients_match_differences():
    rng = np.random.default_rng(0)
    x, y = rng.integers(0, 256, (5, 3)), np.array([0, 1, 1])
    network = language.Network(["a", "b"])
    network.weights = [w.astype(np.float64) for w in network.weights]
    loss = lambda: -np.log(network.positions(x)[0][:, np.arange(3), y]).sum()
    error, (_, trace, _, _) = network.positions(x, keep=True)
    error[:, np.arange(3), y] -= 1
    _, grad = language._backward(x, network.weights[1], trace, error @ network.weights[4][: language.HIDDEN].T)
    before = loss()
    network.weights[1][2, 5] += 1e-2
    assert abs((loss() - before) / 1e-2 - grad[2, 5]) < 0.02 + 0.05 * abs(grad[2, 5])


def test_odd_texts_have_no_language(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (None, "12 !", None), (4, "word " * 50, "en"), (5, "½ ² ① _ ٣", "en")], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.identified(docs, None).collect()} == {"und"}
    network = language.Network(["en", "fr"])
    assert {r.doc_id: r.lang_pred == "und" for r in language.identified(docs, network).collect()} == {1: True, 2: True, None: True, 4: False, 5: True}
