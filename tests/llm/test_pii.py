"""Spans of personal data against plain regular expressions. All addresses and numbers are made up for the test."""

import hashlib
import random
import re

import pytest

from fleetlens.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain(text: str) -> list[str]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_spans_match_plain_patterns(spark):
    rng = random.Random(4)
    bits = ["a@b.c", "x.y@mail-1.example.com", "10.0.0.255", "256.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567", "+1", "𝄞é", " ", "\n", "@", ".", "-", "_", "7", "00", "+", "zz"]
    texts = [None, "", "a" * 200000, "1" * 100000, "a@" + "b." * 20000 + "c", *["".join(rng.choices(bits, k=rng.randint(1, 25))) for _ in range(1500)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as personal_data").repartition(8)
    got = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.personal_data if s.kind != "iban"] for r in pii.with_personal_data(docs).collect()}
    assert got == {i: plain(t or "") for i, t in enumerate(texts)}


def test_bank_accounts_context_and_redaction(spark):
    texts = ["iban: DE89 3704 0044 0532 0130 00, ok", "DE88 3704 0044 0532 0130 00", "call +49 30 1234567 or +49 30 1234568", None, "mail a@b.co", "from 4111111111111111@b.co on"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.personal_data for r in pii.with_personal_data(docs).collect()}
    assert [(s.kind, s.start, s.end, s.score) for s in rows[0]] == [("iban", 6, 33, pytest.approx(0.6))]
    assert rows[1] == [] and rows[3] == [] and rows[2][0].score == pytest.approx(0.8)
    clean = {r.doc_id: r.text for r in pii.redacted(docs).collect()}
    assert clean == {0: "iban: <IBAN>, ok", 1: texts[1], 2: "call <PHONE> or <PHONE>", 3: None, 4: "mail <EMAIL>", 5: "from <CARD> on"}
    assert pii.redacted(docs.limit(0)).count() == 0


def test_report_counts_and_lists_spans(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = pii.personal_data(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain(texts[r.doc_id] or "")
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(w.startswith(k + ":") for w in want) for k in PATTERNS)
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("iban")] == want
