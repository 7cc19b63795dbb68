"""Packing: tokens as the tokenizer gives them, every piece in place, few sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import packing
from fleetlens.llm.bytelevel import ByteLevel

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_encoder_gives_the_tokenizers_ids():
    with open(FILE, encoding="utf-8") as file:
        encoder = ByteLevel(file.read(), special=True)
    rng, tokenizer = random.Random(2), Tokenizer.from_file(FILE)
    bits = ["the", "é𝄞", " ", " ", " ", "\n", "\t", "'s", "'", "12", "!?", " ", "　", "<|endoftext|>", "Thing"]
    for text in ["", " ", "a ", " a", "a b", *["".join(rng.choices(bits, k=rng.randint(1, 14))) for _ in range(4000)]]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_piece_and_few_sequences(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1024, rng.randint(1, 1024), rng.randint(1, 1024), int(rng.paretovariate(1)) % 1024 + 1]) for _ in range(rng.choice([1, 7, 500, 30000]))]
    used, sequences = Counter(), 0
    for s in packing.plan(dict(Counter(lengths)), 1024):
        assert s.count > 0 and sum(s.lengths) <= 1024
        sequences += s.count
        for n in s.lengths:
            used[n] += s.count
    assert used == Counter(lengths)
    assert sequences <= -(-sum(lengths) // 1024) * 1.01 + 2 or sequences <= sum(n > 512 for n in lengths) * 1.01 + 2


def test_pieces_fill_their_sequences(spark):
    rng = random.Random(9)
    texts = [None, "", "word", *[" ".join(rng.choices(["alpha", "beta", "gam\nma", "x"], k=rng.choice([5, 300, 2500]))) for _ in range(60)]]
    docs = spark.createDataFrame([*enumerate(texts), (None, "x"), (5, texts[5])], "doc_id long, text string").selectExpr("*", "1 as length")
    rows = packing.pack(docs, FILE).collect()
    tokenizer, places, ids = Tokenizer.from_file(FILE), defaultdict(list), {}
    for i, text in [*enumerate(texts), (None, "x")]:
        ids[i] = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert len(piece) == r.length and zlib.crc32(np.array(piece, "<u4").tobytes()) == r.ids_crc32
        assert r.length == 1024 or r.piece == 0
    for held in places.values():
        held.sort()
        assert held[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(held, held[1:])) and sum(held[-1]) <= 1024
    assert sum(r.length for r in rows) == sum(map(len, ids.values())) + len(ids[5])
    assert packing.pack(docs.limit(0), FILE).count() == 0
