"""Exact copies: against plain grouping, with odd rows, and with hot groups."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from fleetlens.llm import copies

LONG = "a long start that many texts share, " * 20


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep))
    return sorted(out, key=repr)


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = copies.with_copies(docs).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)


def test_same_as_plain_grouping(spark):
    texts = ["", None, " ", "a", "b", "A", "ab", "é", "é", LONG + "1", LONG + "2", LONG + "1", "x" * 300_000, "x" * 300_000]
    check(spark, [(i, t) for i, t in enumerate(texts * 3)] + [(1000, "only here"), (1001, LONG + "only here")])


def test_a_third_of_all_rows_are_one_text(spark):
    check(spark, [(i, LONG if i % 3 == 0 else f"text {i % 40}") for i in range(600)])


def test_more_groups_than_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(copies, "LARGEST", 2)
    check(spark, [(i, f"text {i % 40}") for i in range(200)] + [(i, "most frequent") for i in range(200, 260)])


def test_shared_bits_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(copies, "BITS", 1 << 3)
    check(spark, [(i, f"text {i % 90}" * (i % 7)) for i in range(150)])


def test_missing_and_repeated_ids(spark):
    check(spark, [(None, "a"), (None, "a"), (5, "a"), (None, "b"), (None, "b"), (7, "c"), (7, "c"), (3, "c"), (None, "d")])


def test_no_rows_and_clashing_columns(spark):
    empty = copies.with_copies(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0 and empty.columns == ["doc_id", "text", "keep_id", "group_size", "kept"]
    docs = spark.createDataFrame([(1, "a", 9, "x", 0), (2, "a", 8, "y", 0)], "doc_id long, text string, kept int, `copies digest` string, `a.b` int")
    rows = copies.with_copies(docs).orderBy("doc_id").collect()
    assert [r.asDict() for r in rows] == [
        {"doc_id": i, "text": "a", "copies digest": d, "a.b": 0, "keep_id": 2, "group_size": 2, "kept": i == 2} for i, d in ((1, "x"), (2, "y"))]


def test_query_returns_each_document_with_its_digest(spark, tmp_path):
    rows = [(1, "one"), (2, None), (3, "one"), (4, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in copies.repeated_documents(spark, str(tmp_path)).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert found == {1: (3, 2, False, digest("one")), 3: (3, 2, True, digest("one")), 2: (4, 2, False, digest("")), 4: (4, 2, True, digest(""))}
