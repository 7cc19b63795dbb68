"""Alignment of two tokenizers: products of sparse matrices, and whole documents against plain loops."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle

from fleetlens.llm import alignment
from fleetlens.llm.alignment import Sparse

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def test_product_of_sparse_matrices():
    draw = np.random.default_rng(1)
    for shape in ((5, 7, 3), (1, 1, 1), (40, 30, 20), (4, 0, 4)):
        a, b = (draw.integers(0, 4, s) * draw.integers(0, 2, s) for s in (shape[:2], shape[1:]))
        made = [Sparse.of(*np.nonzero(m), m[np.nonzero(m)], len(m)) for m in (a, b)]
        found, dense = made[0] @ made[1], np.zeros((shape[0], shape[2]), int)
        dense[found.rows(), found.columns] = found.values
        assert (dense == a @ b).all()


def test_groups_end_where_both_sides_end():
    a, b = alignment.groups(np.array([1, 2, 3, 1, 1]), np.array([3, 1, 1, 3]))
    assert a.tolist() == [0, 0, 1, 1, 1][:5] and b.tolist() == [0, 1, 1, 1]


def expected(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    known = alignment.ByteLevel(open(FILES[0], encoding="utf-8").read()).pieces
    out, holding, links_of = [], Counter(), []
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [known[i] for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            a, b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b = np.cumsum(list(map(len, bytes_a))).astype(int).tolist(), np.cumsum(list(map(len, bytes_b))).astype(int).tolist()
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [([x for x, e in zip(a, ends_a) if s < e <= c], [x for x, e in zip(b, ends_b) if s < e <= c]) for s, c in zip([0, *cuts], cuts)]
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        holding.update(set(links))
        links_of.append(links)
        digest = hashlib.sha256(";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups).encode()).hexdigest() if groups else ""
        out.append([doc_id, len(a), len(b), len(groups), sum(links.values()), digest])
    top = Counter()
    for (x, _), n in holding.items():
        top[x] = max(top[x], n)
    rows = [(*row, sum(n for p, n in links.items() if holding[p] == top[p[0]]), sum(n * holding[p] for p, n in links.items())) for row, links in zip(out, links_of)]
    return sorted(rows, key=repr), sorted((x, y, n) for (x, y), n in holding.items())


TEXTS = ["The cat sat on the mat.", "the unbelievable cat", None, "", " ", "  two  blanks ", "Ünïcödé 漢字 🙂🙂 naïve", "a\tb\r\nc\x00d", "▁ isn't given back",
         "<|endoftext|> and </s> are plain text", "=" * 700, "abcdefghij" * 90, "x" * 500 + " " * 60 + "y", "don't can't 12345 67.89", "The cat sat on the mat."]


@pytest.mark.parametrize("small", [False, True])
def test_same_as_plain_loops(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(alignment, "BLOCK", 300)
        monkeypatch.setattr(alignment, "RUN", 9)
        monkeypatch.setattr(alignment, "AT_ONCE", 5)
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "a shared id"), (None, "no id"), (99, "many words in one long text, " * 40)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, block int").coalesce(2)
    if small:  # in this process, where the sizes above hold
        of = alignment._blocks(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read())
        import pandas as pd

        frames = list(of([pd.DataFrame({"id": [i or -1 for i, _ in rows], "text": [t for _, t in rows]})]))
        got = pd.concat([f[f["groups_sha256"].notna()] for f in frames])
        assert len(frames) > 2
        assert [tuple(r) for r in got[["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]].itertuples(index=False)] == [
            tuple(r[1:6]) for i, t in rows for r in expected([(i, t)])[0]]
        return
    found, pairs = alignment.aligned(docs, *FILES)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    want, counts = expected(rows)
    assert sorted(map(tuple, found.collect()), key=repr) == want
    assert sorted(map(tuple, pairs.collect())) == counts


def test_no_documents(spark):
    found, pairs = alignment.aligned(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert found.count() == pairs.count() == 0


def test_a_block_holds_half_a_million_characters():
    import pandas as pd

    of = alignment._blocks(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read())
    rows = pd.DataFrame({"id": range(20), "text": ["the cat sat " * 8000] * 20})
    sizes = [len(f) - 1 for f in of([rows])]  # besides the row for the block's pairs
    assert len(sizes) == 4 and max(sizes) == 6 and sum(sizes) == 20


def test_tokenizers_are_loaded_once_for_all_tasks_of_a_process(monkeypatch):
    loaded, plain = [], alignment.ByteLevel.__init__
    monkeypatch.setattr(alignment.ByteLevel, "__init__", lambda self, *a: loaded.append(self) or plain(self, *a))
    with open(FILES[0], encoding="utf-8") as first, open(FILES[1], "rb") as second:
        sent = cloudpickle.dumps(alignment._blocks(first.read(), second.read()))
    for _ in range(3):  # each task gets a copy of its function
        assert len(list(cloudpickle.loads(sent)(iter([pd.DataFrame({"id": ["1"], "text": ["a cat"]})])))) == 1
    assert len(loaded) <= 1
