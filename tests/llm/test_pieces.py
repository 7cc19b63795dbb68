"""SentencePiece ids against the library's own, and exact round trips."""

import os
import random

from sentencepiece import SentencePieceProcessor

from fleetlens.llm import pieces
from fleetlens.llm.pieces import Transducer, encoded

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def texts(spark, folder: str) -> list[str]:
    rng = random.Random(6)
    bits = ["the", "ing", " ", " ", "  ", "\n", "é", "𝄞", "\t", "<s>", "<0x0A>", "1234", "tion", "th", "...", "\u0000", "Übel"]
    return ["", " ", "a ", *["".join(rng.choices(bits, k=rng.randint(1, 15))) for _ in range(2000)], *[r.text for r in spark.read.parquet(f"{folder}/documents.parquet").limit(60).collect()]]


def test_ids_and_round_trip(spark, sf0001):
    model, library = Transducer.load(FILE), SentencePieceProcessor(model_file=FILE)
    for text in texts(spark, sf0001):
        ids = model.encode(text)
        assert ids.tolist() == library.encode(text), repr(text[:200])
        assert model.decode(ids) == text


def test_least_path_of_a_unigram_model():
    scores = {"▁": -2.5, "a": -2.5, "b": -2.5, "ab": -3.5, "▁a": -3.5, "bb": -9.5}
    model = Transducer({p: i for i, p in enumerate(scores)}, scores, list(range(10, 266)))
    assert model.encode("abb").tolist() == [0, 3, 2] and model.encode("b").tolist() == [0, 2]
    assert model.decode(model.encode("aéb")) == "aéb"


def test_words_are_composed_once(monkeypatch):
    model, composed = Transducer.load(FILE), []
    plain = model._compose
    monkeypatch.setattr(model, "_compose", lambda words: composed.extend(words) or plain(words))
    texts = ["the cat", "a cat and the dog", "the cat"]
    first = [model.encode(t).tolist() for t in texts]
    assert sorted(composed) == ["▁a", "▁and", "▁cat", "▁dog", "▁the"]
    monkeypatch.setattr(pieces, "KNOWN", 1)  # nothing is kept
    assert [model.encode(t).tolist() for t in texts] == first == [SentencePieceProcessor(model_file=FILE).encode(t) for t in texts]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, "a ▁"), (3, "x" * 50000)], "doc_id long, text string").selectExpr("*", "0 as ids")
    got = {r.doc_id: (r.n_ids > 0, r.lossless) for r in encoded(docs, Transducer.load(FILE)).collect()}
    assert got == {1: (False, True), None: (True, False), 3: (True, True)}


def test_pairs_of_pieces_are_judged_once(monkeypatch):
    monkeypatch.setattr(pieces, "KNOWN", 1)  # words are composed again each time
    model, judged = Transducer.load(FILE), []
    plain = model._merged
    monkeypatch.setattr(model, "_merged", lambda pairs: judged.extend(pairs.tolist()) or plain(pairs))
    first, known = model.encode("the cat and another dog").tolist(), len(judged)
    assert model.encode("the cat and another dog").tolist() == first and 0 < known == len(judged) == len(set(judged))


def test_answers_that_share_a_slot(monkeypatch):
    monkeypatch.setattr(pieces, "SLOTS", 3)
    model, library = Transducer.load(FILE), SentencePieceProcessor(model_file=FILE)
    for text in ("the cat and another dog", "another cation, then the others", "the cat and another dog"):
        assert model.encode(text).tolist() == library.encode(text)
