"""Fingerprints and top-k search against plain Python over small inputs made here."""

import hashlib
import math
import random

import numpy as np

from pyspark.sql import functions as F

from fleetlens.llm import fingerprints, topk
from fleetlens.llm.fingerprints import PrefixHashes, fingerprint, likeness


def test_extensions_match_character_comparison():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ("".join(rng.choice("ab𝄞") for _ in range(rng.randint(0, 12))) for _ in "ab")
        i, j = rng.randint(0, len(a)), rng.randint(0, len(b))
        common = next((k for k in range(min(len(a) - i, len(b) - j)) if a[i + k] != b[j + k]), min(len(a) - i, len(b) - j))
        assert PrefixHashes(a).extension(i, PrefixHashes(b), j) == common


def test_likeness():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    text, other = (" ".join(word() for _ in range(400)) for _ in range(2))
    same = fingerprint(text)
    assert likeness(same, fingerprint(text)) == 1 and likeness(same, fingerprint(other)) < 0.1
    assert 0.4 < likeness(same, fingerprint(text[: len(text) // 2] + other[: len(text) // 2])) < 0.65
    assert 0.3 < likeness(same, fingerprint(other[:1000] + text[1000:])) < 0.85
    assert likeness(same, fingerprint("x" + text)) > 0.9
    assert likeness(fingerprint(None), fingerprint("")) == 1 and likeness(fingerprint(""), fingerprint("a")) == 0


def test_each_text_meets_the_next(spark):
    rng = random.Random(1)
    texts = {i: None if i % 7 == 0 else "é𝄞x" * rng.randint(0, 50) + str(i) for i in rng.sample(range(10**6), 60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    ids = sorted(texts, reverse=True)
    want = {(i, texts[i] or "", texts[j] or "") for i, j in zip(ids, ids[1:] + ids[:1])}
    assert {tuple(r) for r in fingerprints.with_next(docs).collect()} == want
    assert [tuple(r) for r in fingerprints.with_next(docs.where(f"doc_id = {ids[0]}")).collect()] == [(ids[0], texts[ids[0]] or "", texts[ids[0]] or "")]
    assert fingerprints.with_next(docs.limit(0)).count() == 0
    assert fingerprints.with_fingerprints(docs).where("fingerprint is null").count() == 0


def test_edited_text(spark, sf0001):
    rows = fingerprints.fingerprints_after_edit(spark, sf0001).orderBy(F.desc("doc_id")).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    ids = sorted(texts, reverse=True)
    assert [r.doc_id for r in rows] == ids
    for r, after in zip(rows, ids[1:] + ids[:1]):
        half = len(texts[r.doc_id]) // 2
        edited = texts[r.doc_id][: len(texts[r.doc_id]) - half] + texts[after][:half]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and r.edited_fingerprint == fingerprint(edited)


def test_nearest_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 50)
    monkeypatch.setattr(topk, "QUERIES", 7)
    rng = np.random.default_rng(2)
    table = [(int(i), [float(x) for x in rng.normal(size=40) * rng.choice([0.01, 1])]) for i in range(230)]
    table += [(300 + i, table[i][1]) for i in range(12)]
    table += [(350 + i, [-1e-19 if j % 2 else x for j, x in enumerate(table[i][1])]) for i in range(12)]
    odd = [(400, None), (401, [None] * 40), (402, [math.nan] * 40), (403, [math.inf] * 40), (None, [1.0] * 40), (410, [2.0]), (420, [1e30] * 2), (421, [-1e30] * 2)]
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = {}
    for r in topk.nearest(frame, F.col("vec_id") % 10 == 0, 9).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in table}
    for q in (i for i in whole if i % 10 == 0):
        want = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:9]
        assert sorted(got.pop(q)) == [(r + 1, i, -s) for r, (s, i) in enumerate(want)]
    assert got == {420: [(1, 421, -(1 << 63))]}
    assert topk.nearest(frame.limit(0), F.lit(True)).count() == 0
