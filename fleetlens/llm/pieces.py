"""SentencePiece encoding and decoding by a weighted finite-state transducer.

A model's pieces are compiled into one automaton, held in number arrays: its arcs read characters, and
a state at which a piece ends writes the piece's id. Characters without a piece are written byte by
byte. Composed with an input, the automaton gives a lattice of pieces over the input's characters, and
the encoding is the lattice's shortest path in the tropical semiring: weights add up along a path, and
the least sum wins.

For a unigram model a piece weighs what its score says. For a merge (BPE) model the weight belongs to
two pieces in a row: 0 if merging their characters in the model's order never joins the two sides, and
infinite otherwise. Exactly one path then has a finite weight, the one the merges lead to.

Texts are normalised and cut into words, and many distinct words walk through the arrays together. Most
words of a text occur in others, so the ids of words are kept while texts are read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.words import Index, split

SPACE = "▁"
#: Characters of texts whose distinct words are kept together, and of words that are composed at a time, about.
BLOCK, RUN = 1 << 22, 1 << 18
#: Characters of words whose ids are kept from one block to the next; with more, all are forgotten.
KNOWN = 1 << 23
#: Slots for answers about pairs of pieces, a prime number.
SLOTS = 1048573
_compiled: dict[int, "Transducer"] = {}  # the last model


def _merges(text: str, scores: dict[str, float]) -> Iterator[tuple[float, str, str]]:
    """The merges of a text's characters: (score, first part, last part) after each; of equal scores the left one goes first."""
    parts = list(text)
    while len(parts) > 1:
        score, at = max((scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if score == -np.inf:
            return
        parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        yield score, parts[0], parts[-1]


@dataclass
class Transducer:
    """A compiled model: ids and scores of its pieces by text, the ids of single bytes, and the model file if it changes texts."""

    ids: dict[str, int]
    scores: dict[str, float]
    single: list[int]
    normaliser: bytes | None = None

    def __post_init__(self) -> None:
        self.by_merges = all(s <= 0 and s == int(s) for s in self.scores.values())  # merge models number their pieces
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)  # no piece reaches over a blank
        self.bytes = {i: p.encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(self.single)}
        #: What can stand in a path: pieces, and characters that only occur in longer ones.
        self.symbols = [*self.ids, *sorted({c for p in self.ids for c in p} - set(self.ids))]
        self._number = {s: i for i, s in enumerate(self.symbols)}
        unknown = min(self.scores.values(), default=0) - 10
        self.weights = np.array([-self.scores.get(s, unknown) for s in self.symbols], np.float64)
        self.known = np.array([self.ids.get(s, -1) for s in self.symbols], np.int32)
        self._compile_arcs()
        if self.by_merges:
            self._compile_merges()

    def _compile_arcs(self) -> None:
        arcs, ends = {}, {}
        for number, symbol in enumerate(self.symbols):
            state = 0
            for c in symbol:
                state = arcs.setdefault(state << 21 | ord(c), len(arcs) + 1)
            ends[state] = number
        self.arcs = np.array(sorted(arcs), np.int64)
        self.targets = np.array([arcs[k] for k in self.arcs.tolist()], np.int64)
        self.ends = np.full(len(arcs) + 1, -1, np.int64)
        self.ends[list(ends)] = list(ends.values())

    def _compile_merges(self) -> None:
        """For each symbol the parts at its edges while it is merged, and between which scores each is there."""
        edges: tuple[list, list] = ([], [])
        for symbol in self.symbols:
            level, now = np.inf, [(symbol[0], np.inf), (symbol[-1], np.inf)]
            found: tuple[list, list] = ([], [])
            for score, *parts in _merges(symbol, self.scores):
                level = min(level, score)
                for side, part in enumerate(parts):
                    if part != now[side][0]:
                        found[side].append((*now[side], level))
                        now[side] = part, level
            for side in range(2):  # a piece that its own merges don't lead to never stands in a path
                edges[side].append([*found[side], (*now[side], -np.inf)] if now[0][0] == symbol else None)
        self.possible = np.array([e is not None for e in edges[0]])
        self.edges = []
        for side in edges:
            depth = max((len(e) for e in side if e), default=1)
            part, above, below = np.full((depth, len(side)), -1, np.int64), np.zeros((depth, len(side))), np.zeros((depth, len(side)))
            for i, steps in enumerate(side):
                for k, (text, high, low) in enumerate(steps or ()):
                    part[k, i], above[k, i], below[k, i] = self._number.get(text, -1), high, low
            self.edges.append((part, above, below))
        joined = {self._number[p[:i]] * len(self.symbols) + self._number[p[i:]]: s for p, s in self.scores.items() for i in range(1, len(p))
                  if p[:i] in self._number and p[i:] in self._number}
        self.joints = np.array(sorted(joined), np.int64)
        self.joint_scores = np.array([joined[k] for k in self.joints.tolist()], np.float64)
        self._answers = np.full(SLOTS, -1, np.int64)

    @classmethod
    def load(cls, path: str) -> Transducer:
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            data = file.read()
        model = SentencePieceProcessor(model_proto=data)
        usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        pieces = {model.id_to_piece(i): i for i in usable}
        probe = "  ﬁ Å  ① \t x "  # changed by every normalisation but the exchange of blanks
        same = model.normalize(probe) == SPACE + probe.replace(" ", SPACE)
        return cls(pieces, {p: model.get_score(i) for p, i in pieces.items()}, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], None if same else data)

    def words(self, text: str) -> list[str]:
        """The text in parts that are encoded each for itself, after the model's own normalisation if it has one."""
        if not text:
            return []
        if self.normaliser is None:  # blanks are exchanged later, once for each distinct word
            return split(text) if self.by_word else [text]
        if not hasattr(self, "_model"):
            from sentencepiece import SentencePieceProcessor

            self._model = SentencePieceProcessor(model_proto=self.normaliser)
        normal = self._model.normalize(text)
        return re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", normal) if self.by_word else [normal] if normal else []

    def _joined(self, pairs: np.ndarray) -> np.ndarray:
        """For pairs of symbols in a row whether merging would join parts of both; answers are kept, one to a slot."""
        slot = pairs % SLOTS
        kept = self._answers[slot]
        out, new = kept & 1 == 1, np.flatnonzero(kept >> 1 != pairs)
        if len(new):
            asked, place = np.unique(pairs[new], return_inverse=True)
            found = self._merged(asked)
            self._answers[asked % SLOTS] = asked << 1 | found
            out[new] = found[place]
        return out

    def _merged(self, pairs: np.ndarray) -> np.ndarray:
        """As ``_joined``, from the merges themselves."""
        left, right = np.divmod(pairs, len(self.symbols))
        out = np.zeros(len(pairs), bool)
        (lasts, last_above, last_below), (firsts, first_above, first_below) = self.edges[1], self.edges[0]
        for i in range(int((lasts[:, left] >= 0).sum(axis=0).max(initial=0))):
            for j in range(int((firsts[:, right] >= 0).sum(axis=0).max(initial=0))):
                at = np.flatnonzero(~out & (lasts[i, left] >= 0) & (firsts[j, right] >= 0))
                key = lasts[i, left[at]] * len(self.symbols) + firsts[j, right[at]]
                place = np.minimum(np.searchsorted(self.joints, key), len(self.joints) - 1)
                hit = self.joints[place] == key if len(self.joints) else np.zeros(len(key), bool)
                at, score = at[hit], self.joint_scores[place[hit]]
                x, y = left[at], right[at]
                # Of merges with one score the left one goes first: those of the left symbol, then this one.
                out[at] |= (last_above[i, x] >= score) & (last_below[i, x] < score) & (first_above[j, y] > score) & (first_below[j, y] <= score)
        return out

    def _lattice(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, symbol) of every symbol in the input; -1 for characters without one. ``ends`` has each place's word end."""
        start, state, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        length = 0
        while len(start):
            key = state << 21 | codes[start + length]
            place = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            hit = self.arcs[place] == key
            if not length:
                found.append((start[~hit], start[~hit] + 1, np.full(np.count_nonzero(~hit), -1)))
            start, state, length = start[hit], self.targets[place[hit]], length + 1
            symbol = self.ends[state]
            ok = symbol >= 0
            if self.by_merges:
                ok &= self.possible[symbol]
            found.append((start[ok], start[ok] + length, symbol[ok]))
            more = start + length < ends[start]
            start, state = start[more], state[more]
        return tuple(map(np.concatenate, zip(*found)))

    def _compose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words one after the other, and how many each has, by the shortest paths through their lattices."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.array([len(w) for w in words])
        first = np.cumsum(sizes) - sizes
        start, end, symbol = self._lattice(codes, np.repeat(first + sizes, sizes))
        of = np.repeat(first, sizes)[start]
        order = np.lexsort((start, (end - of) * (len(codes) + 1) + end))  # by the distance from the word's start; longer ones first
        start, end, symbol, step = start[order], end[order], symbol[order], (end - of)[order]
        # Nodes lie between characters; each word has one more of them than characters.
        word = np.repeat(np.arange(len(words)), sizes)[start]
        start, end = start + word, end + word
        nodes = len(codes) + len(words)
        least, last, back = np.full(nodes, np.inf), np.full(nodes, -2), np.zeros(nodes, np.int64)  # -2: a word's start
        least[first + np.arange(len(words))] = 0
        cuts = np.flatnonzero(np.concatenate(([True], step[1:] != step[:-1], [True]))) if len(step) else np.zeros(1, np.int64)
        for a, b in zip(cuts, cuts[1:]):
            s, e, x = start[a:b], end[a:b], symbol[a:b]
            total = least[s]
            if self.by_merges:
                both = np.flatnonzero((last[s] >= 0) & (x >= 0))
                total[both[self._joined(last[s[both]] * len(self.symbols) + x[both])]] = np.inf
            else:
                total = total + np.where(x >= 0, self.weights[x], self.weights.max() + 10)
            node = np.flatnonzero(np.concatenate(([True], e[1:] != e[:-1])))
            best = np.flatnonzero(total == np.repeat(np.minimum.reduceat(total, node), np.diff(node, append=b - a)))
            best = best[np.concatenate(([True], e[best[1:]] != e[best[:-1]]))]  # of equal ones the longest
            least[e[best]], last[e[best]], back[e[best]] = total[best], x[best], s[best]
        at, owner, path = first + sizes + np.arange(len(words)), np.arange(len(words)), []
        while len(at):
            path.append((owner, back[at], last[at]))
            at, owner = back[at], owner[last[back[at]] != -2]
            at = at[last[at] != -2]
        owner, node, symbol = map(np.concatenate, zip(*path))
        order = np.argsort(node, kind="stable")
        owner, node, symbol = owner[order], node[order], symbol[order]
        ids = np.where(symbol >= 0, self.known[symbol], np.int32(-1))
        byte_wise = np.flatnonzero(ids < 0)
        if len(byte_wise):
            spelled = [[self.single[b] for b in chr(c).encode("utf-8", "surrogatepass")] for c in codes[node[byte_wise] - owner[byte_wise]].tolist()]
            times = np.ones(len(ids), np.int64)
            times[byte_wise] = list(map(len, spelled))
            ids, owner = np.repeat(ids, times), np.repeat(owner, times)
            ids[ids < 0] = np.concatenate(spelled)
        return ids, np.bincount(owner, minlength=len(words))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; new words are composed in runs of about the same length, and kept for the next texts."""
        none = np.zeros(0, np.int64)
        # Taken away meanwhile, so that a call that fails leaves no words without ids.
        index, size, ids, first, counts = self.__dict__.pop("_known", None) or (Index(), 0, none.astype(np.int32), none, none)
        known = len(index)
        at = [np.fromiter(map(index.__getitem__, words), np.int64, len(words)) for words in map(self.words, texts)]
        words = [w if self.normaliser else SPACE + w.replace(" ", SPACE) for w in islice(index, known, None)]
        if words:
            order = np.argsort([len(w) for w in words], kind="stable")
            words, found = [words[i] for i in order], []
            start, sizes = 0, np.cumsum([len(w) for w in words])
            while start < len(words):
                end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + RUN, "right")))
                found.append(self._compose(words[start:end]))
                start = end
            new, times = map(np.concatenate, zip(*found))
            first, counts = (np.concatenate((x, np.empty(len(words), np.int64))) for x in (first, counts))
            first[known + order], counts[known + order] = len(ids) + np.cumsum(times) - times, times
            ids, size = np.concatenate((ids, new)), size + int(sizes[-1])
        if size < KNOWN:
            self._known = index, size, ids, first, counts
        out = []
        for x in at:
            times = counts[x]
            out.append(ids[np.repeat(first[x] - np.cumsum(times) + times, times) + np.arange(times.sum())])
        return out

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; a blank is put before it, if the model was trained so."""
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that form no character become replacement characters."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.replace(SPACE, " ")[1:]


def _transducer(name: int, parts: tuple) -> Transducer:
    """The model of these parts, compiled once in a process.

    A task's function gets copies of the module's variables, so what is to outlive a task is kept behind a function.
    """
    if name not in _compiled:
        _compiled.clear()
        _compiled[name] = Transducer(*parts)
    return _compiled[name]


def encoded(docs: DataFrame, model: Transducer, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_ids, ids, lossless) for each row; ``lossless`` tells whether decoding gives back the text.

    Null texts count as empty and have no ids. A text that itself holds the model's sign for a blank
    comes back with blanks, so it isn't lossless. Rows may share an id or lack one; other columns are
    ignored. A word is composed as a whole, so memory grows with the longest run without a blank.
    """
    parts = (model.ids, model.scores, model.single, model.normaliser)
    name = hash((tuple(model.ids.items()), tuple(model.scores.items()), model.normaliser))

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = _transducer(name, parts)
        for frame in frames:
            for _, rows in frame.groupby(frame["text"].str.len().cumsum().to_numpy(np.int64) // BLOCK):
                ids = own.encode_all(rows["text"].tolist())
                same = [own.decode(x) == t for x, t in zip(ids, rows["text"], strict=True)]
                yield pd.DataFrame({"id": rows["id"].to_numpy(), "n_ids": [len(x) for x in ids], "ids": ids, "lossless": same})

    rows = docs.select(F.col(f"`{doc_id}`").cast("string").alias("id"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    return rows.mapInPandas(of, "id string, n_ids long, ids array<int>, lossless boolean").select(F.col("id").cast("long").alias(doc_id), "n_ids", "ids", "lossless")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to the same text."""
    return encoded(spark.read.parquet(f"{sf_dir}/documents.parquet"), Transducer.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
