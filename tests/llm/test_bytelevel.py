"""Byte-level tokenizing gives the tokenizers library's ids, whatever the text."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlens.llm import bytelevel

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DEFINITION = open(FILE, encoding="utf-8").read()


@pytest.fixture(scope="module")
def sides():
    out = []
    for special in (False, True):
        library = Tokenizer.from_file(FILE)
        library.encode_special_tokens = not special
        out.append((bytelevel.ByteLevel(DEFINITION, special), library))
    return out


def check(sides, text):
    for own, library in sides:
        ids = own.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert b"".join(own.pieces[i] for i in ids) == text.encode()


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t'asdft1é漢 "), st.characters(exclude_categories=["Cs"]))))
def test_any_text(sides, text):
    check(sides, text)


@pytest.mark.parametrize("text", ["", "a<|endoftext|> b", " " * 50_000 + "x", "word " * 70_000, "x" * 300_000, "a \n b" * 30_000])
def test_long_and_special_texts(sides, text):
    check(sides, text)


def test_parts_join_to_the_text(monkeypatch):
    monkeypatch.setattr(bytelevel, "PART", 5)
    text = "one two  three\nfour five, six seven"
    cut = list(bytelevel.parts(text))
    assert "".join(cut) == text and len(cut) > 2 and all(p.startswith(" ") for p in cut[1:])
