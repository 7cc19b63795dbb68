"""Which tokens of two tokenizers stand for the same text, and which ids go together in a corpus.

A text's tokens are rows of a sparse matrix over its bytes. The product of one tokenizer's matrix with
the other's transposed links tokens that overlap; where two linked tokens end at the same byte, a group
ends. The product of both tokenizers' matrices over groups then links every pair of ids that share a
group. Products are formed row by row (Gustavson's method) over plain arrays.

No token of either side reaches over the left side of a blank, so a text is the sum of its words, each
with the blank before it. Each distinct word of a block of documents is tokenized and aligned once, and
one more product, of documents over words with words over pairs of ids, gives each document's pairs.

How many documents hold a pair is known only after all texts are read. So documents are written down in
blocks of bounded size, each with the pairs that occur in it; the pairs are counted over all blocks, and
each block gets back the counts of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.bytelevel import ByteLevel
from fleetlens.llm.symbols import pack, unpack
from fleetlens.llm.words import Index, split
from fleetlens.settings import run_dir

#: Characters of a block of documents, and of the words that are tokenized and aligned at a time, about.
BLOCK, RUN = 1 << 19, 1 << 16
#: Links that are formed at a time.
AT_ONCE = 1 << 21


@dataclass
class Sparse:
    """A matrix in compressed rows: row ``i`` has ``values`` at ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int) -> Sparse:
        """From entries in the order of their rows; those in one place are added up."""
        width = int(columns.max()) + 1 if len(columns) else 1
        place = rows * width + columns
        if np.any(place[1:] < place[:-1]):
            order = np.argsort(place, kind="stable")
            place, values = place[order], values[order]
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1]))) if len(place) else np.zeros(0, np.int64)
        values = np.add.reduceat(values, first) if len(place) else values
        rows, columns = np.divmod(place[first], width)
        return cls(np.searchsorted(rows, np.arange(height + 1)), columns, values)

    def __matmul__(self, other: Sparse) -> Sparse:
        """Row by row: the sum of ``other``'s rows that the row names, each times its value."""
        lengths = np.diff(other.starts)[self.columns]
        first = np.repeat(other.starts[self.columns] - np.cumsum(lengths) + lengths, lengths)
        at = first + np.arange(len(first))
        return Sparse.of(np.repeat(self.rows(), lengths), other.columns[at], np.repeat(self.values, lengths) * other.values[at], len(self.starts) - 1)


def overlaps(a: np.ndarray, b: np.ndarray) -> Sparse:
    """Tokens that overlap, and in how many bytes, from the tokens' lengths in bytes; both cover the same text."""
    size = int(a.sum())
    one = np.ones(size, np.int64)
    tokens_by_bytes = Sparse(np.concatenate(([0], np.cumsum(a))), np.arange(size), one)
    bytes_by_tokens = Sparse(np.arange(size + 1), np.repeat(np.arange(len(b)), b), one)
    return tokens_by_bytes @ bytes_by_tokens


def groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of either side its group: a group ends where tokens of both sides end."""
    links = overlaps(a, b)
    i, j = links.rows(), links.columns
    closing = np.cumsum(a)[i] == np.cumsum(b)[j]
    return (np.searchsorted(i[closing], np.arange(len(a))), np.searchsorted(j[closing], np.arange(len(b))))


def linked_ids(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(group, id of a, id of b, links) for ids of both sides that share a group, about AT_ONCE at a time."""
    height = int(group_a[-1]) + 1
    left = Sparse.of(group_a, a, np.ones(len(a), np.int64), height)
    right = Sparse.of(group_b, b, np.ones(len(b), np.int64), height)
    group, size, start = left.rows(), np.cumsum(np.diff(right.starts)[left.rows()]), 0
    while start < len(group):
        end = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + AT_ONCE, "right")))
        found = Sparse(np.arange(end - start + 1), group[start:end], left.values[start:end]) @ right
        entry = start + found.rows()
        yield group[entry], left.columns[entry], found.columns, found.values
        start = end


class Pieces:
    """A SentencePiece model, and the bytes of each of its ids."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("\u2581", " ").encode() for i, n in enumerate(names)]

        #: Whether words can be encoded each for itself: no piece holds a blank behind another character.
        self.by_word = not any(re.search("[^\u2581]\u2581", n) for n in names)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text that begins with a blank, which the model itself puts before a text."""
        return np.array(self.model.encode(text[1:]), np.uint32)


def tokenized(words: list[str], side: ByteLevel | Pieces) -> tuple[np.ndarray, np.ndarray] | None:
    """The ids of words, each with a blank before it, and how many each has; None if they don't give back the words."""
    text = " " + " ".join(words)
    ids = side.encode(text)
    pieces = list(map(side.pieces.__getitem__, ids.tolist()))
    if b"".join(pieces) != text.encode("utf-8", "surrogatepass"):
        return None
    ends = np.cumsum([len(w.encode("utf-8", "surrogatepass")) + 1 for w in words])
    return ids.astype(np.int64), np.diff(np.searchsorted(np.cumsum(list(map(len, pieces))), ends, "right"), prepend=0)


@cache
def _written(size: int, signs: str) -> list[str]:
    """Each id below ``size`` in digits behind the first sign, then each behind the second."""
    return [f"{sign}{i}" for sign in signs for i in range(size)]


class Words:
    """Distinct words with what their alignment gives: figures, the text of their groups, and pairs of ids."""

    def __init__(self, words: list[str], first: ByteLevel, second: Pieces) -> None:
        self.width = len(second.pieces)
        self.good = np.zeros(len(words), bool)
        self.figures = np.zeros((4, len(words)), np.int64)  # tokens of both sides, groups, links
        self.texts = [""] * len(words)
        self.found: list[tuple[np.ndarray, ...]] = []
        self.lengths = [np.array([len(p) for p in side.pieces], np.int64) for side in (first, second)]
        self.signs = _written(len(first.pieces), ",;"), _written(len(second.pieces), ",|")
        start, size = 0, np.cumsum([len(w) + 1 for w in words])
        while start < len(words):
            end = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + RUN, "right")))
            last = [i for i in range(start, end) if words[i][-1].isspace()]  # only at the end of a text
            self._add([i for i in range(start, end) if not words[i][-1].isspace()], words, first, second)
            for i in last:
                self._add([i], words, first, second)
            start = end
        none = np.zeros(0, np.int64)
        word, pair, links = map(np.concatenate, zip(*self.found)) if self.found else (none, none, none)
        self.pairs, pair = np.unique(pair, return_inverse=True)
        order = np.argsort(word, kind="stable")
        self.by_pairs = Sparse.of(word[order], pair[order], links[order], len(words))

    def _add(self, run: list[int], words: list[str], first: ByteLevel, second: Pieces) -> None:
        """Tokenize and align a run of words in one go; if one of them isn't given back, each for itself."""
        sides = [tokenized([words[i] for i in run], side) for side in (first, second)] if run else [None]
        if any(side is None for side in sides):
            for i in run if len(run) > 1 else ():
                self._add([i], words, first, second)
            return
        (a, count_a), (b, count_b) = sides
        places_of, ends = np.array(run), (np.cumsum(count_a), np.cumsum(count_b))
        self.good[places_of] = True
        in_a, in_b = groups(self.lengths[0][a], self.lengths[1][b])
        of_group = places_of[np.searchsorted(in_a[ends[0] - 1], np.arange(in_a[-1] + 1))]  # a word's end is a group's end
        for row, of in zip(self.figures, (of_group[in_a], of_group[in_b], of_group)):
            row += np.bincount(of, minlength=len(row))
        for group, x, y, links in linked_ids(a, b, in_a, in_b):
            np.add.at(self.figures[3], of_group[group], links)
            self.found.append((of_group[group], x * self.width + y, links))
        text = np.empty(len(a) + len(b), object)
        places = (np.arange(len(a)) + np.searchsorted(in_b, in_a), np.arange(len(b)) + np.searchsorted(in_a, in_b, "right"))
        for place, ids, group, signs, lengths in zip(places, (a, b), (in_a, in_b), self.signs, self.lengths):
            opens = np.concatenate(([True], group[1:] != group[:-1]))
            text[place] = list(map(signs.__getitem__, (ids + opens * len(lengths)).tolist()))
        text, cuts = text.tolist(), [0, *(ends[0] + ends[1]).tolist()]
        for word, start, end in zip(run, cuts, cuts[1:]):
            self.texts[word] = "".join(text[start:end])


def _block(ids: np.ndarray, texts: list[str | None], first: ByteLevel, second: Pieces) -> pd.DataFrame:
    """A row for each document, with its pairs' places in the block's list, and one more row for this list."""
    index, at = Index(), []
    for text in texts:
        words = [] if not text else split(text) if second.by_word else [text]
        at.append(np.fromiter(map(index.__getitem__, words), np.int64, len(words)))
    words = Words(list(index), first, second)
    at = [x if words.good[x].all() else x[:0] for x in at]
    cuts = np.concatenate(([0], np.cumsum([len(x) for x in at])))
    word, doc = np.concatenate(at), np.repeat(np.arange(len(at)), np.diff(cuts))
    figures = [np.bincount(doc, row[word], len(at)).astype(np.int64) for row in words.figures]
    digests = []
    for x in at:
        digest, sign = hashlib.sha256(), 1  # the first group has no sign before it
        for start in range(0, len(x), RUN):
            digest.update("".join(map(words.texts.__getitem__, x[start : start + RUN].tolist()))[sign:].encode())
            sign = 0
        digests.append(digest.hexdigest() if len(x) else "")
    found = Sparse.of(doc, word, np.ones(len(word), np.int64), len(at)) @ words.by_pairs
    times = np.bincount(found.columns, minlength=len(words.pairs))
    order = np.argsort(-times, kind="stable")[: np.count_nonzero(times)]  # frequent pairs first: small numbers
    place = np.zeros(len(times), np.int64)
    place[order] = np.arange(len(order))
    found = Sparse.of(found.rows(), place[found.columns], found.values, len(at))
    gaps = np.diff(found.columns, prepend=0)
    filled = found.starts[:-1][np.diff(found.starts) > 0]
    gaps[filled] = found.columns[filled]
    spans = list(zip(found.starts, found.starts[1:]))
    rows = pd.DataFrame({
        "block": uuid.uuid4().hex, "id": ids, **dict(zip(("n_a", "n_b", "n_groups", "n_links"), figures)), "groups_sha256": digests,
        "pairs": [pack(gaps[s:e].astype(np.int32)) for s, e in spans], "times": [pack(found.values[s:e].astype(np.int32)) for s, e in spans]})
    return pd.concat([rows, pd.DataFrame({"block": rows["block"][:1], "pairs": [pack(words.pairs[order])], "times": [pack(times[order].astype(np.int32))]})])


_WRITTEN = "block string, id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


@lru_cache(maxsize=1)
def _sides(definition: str, model: bytes) -> tuple[ByteLevel, Pieces]:
    """Both tokenizers, loaded once in a process.

    A task's function gets copies of the module's variables, so what is to outlive a task is kept behind a function.
    """
    return ByteLevel(definition), Pieces(model)


def _blocks(definition: str, model: bytes):
    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = _sides(definition, model)
        for frame in frames:
            size = frame["text"].str.len().fillna(0).cumsum().to_numpy(np.int64) // BLOCK
            for _, rows in frame.groupby(size):
                yield _block(rows["id"].to_numpy(), rows["text"].tolist(), first, second)

    return of


def _pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for block, pairs, times in zip(frame["block"], frame["pairs"], frame["times"], strict=True):
            pairs = unpack(pairs, np.int64)
            yield pd.DataFrame({"block": block, "place": np.arange(len(pairs), dtype=np.int32), "pair": pairs, "n": unpack(times, np.int32)})


def _counted(docs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    n, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    n[counts["place"]], best[counts["place"]] = counts["documents"], counts["best"]
    at = [np.cumsum(unpack(p, np.int32)) for p in docs["pairs"]]
    times = [unpack(t, np.int32).astype(np.int64) for t in docs["times"]]
    out = docs.drop(columns=["block", "pairs", "times"])
    return out.assign(n_best=[int(t @ best[i]) for i, t in zip(at, times)], count_sum=[int(t @ n[i]) for i, t in zip(at, times)])


def aligned(docs: DataFrame, tokenizer: str, model: str, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """How the tokens of two tokenizers go together: ``(documents, pairs)``.

    ``tokenizer`` is the file of a byte-level tokenizer (a) and ``model`` that of a SentencePiece model
    (b); both encode the text with a blank before it. Byte offsets at which tokens of both end cut the
    tokens into groups, and every a and b token of a group are linked.

    ``pairs`` has (a, b, documents): in how many documents the two ids are linked. ``documents`` has for
    each row its id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` (of the ids by group, as
    ``a1,a2|b1;a3|b2``), ``n_best`` (links whose pair is the a id's most frequent one, ties included) and
    ``count_sum`` (the pairs' documents, summed over links). Null and empty texts, and texts that either
    side doesn't give back byte by byte, have no tokens: zeros and an empty digest. Rows may share an id
    or lack one; each counts as a document. Other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    folder = run_dir(spark, "alignment")
    with open(tokenizer, encoding="utf-8") as first, open(model, "rb") as second:
        of = _blocks(first.read(), data := second.read())
    width = len(Pieces(data).pieces)
    texts = docs.select(F.col(f"`{doc_id}`").cast("string").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    texts.mapInPandas(of, _WRITTEN).write.parquet(folder)
    written = spark.read.schema(_WRITTEN).parquet(folder)
    in_blocks = written.where("groups_sha256 is null").select("block", "pairs", "times").mapInPandas(_pairs, "block string, place int, pair long, n long")
    pairs = in_blocks.groupBy("pair").agg(F.sum("n").alias("documents")).withColumn("a", F.expr(f"pair div {width}"))
    top = pairs.groupBy("a").agg(F.max("documents").alias("top"))  # at most one row for each id
    known = pairs.join(top, "a").select("pair", "documents", (F.col("documents") == F.col("top")).cast("long").alias("best"))
    counts = in_blocks.join(known, "pair").select("block", "place", "documents", "best")
    figures = "id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    found = written.where("groups_sha256 is not null").groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(_counted, figures)
    return found.select(F.col("id").cast("long").alias(doc_id), *found.columns[1:]), pairs.select("a", (F.col("pair") % width).alias("b"), "documents")


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document's byte-level and SentencePiece tokens go together."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return aligned(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[0]
