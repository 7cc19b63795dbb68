"""Find every window of consecutive symbols that also starts earlier in the corpus.

Windows are found level by level, as paths of a suffix tree that is cut below the window's length:

1. *Prefix groups.* In each window one short gram is chosen by content alone (the one of the
   smallest hash), so equal windows choose the same gram. Neighbouring windows mostly choose the
   same one; such a *run* of windows is one row. Runs are dealt out by their gram, and a gram
   that leads to one run only is a leaf: nothing below it repeats.
2. *Equal runs.* Equal runs under a gram are settled at once: all but the earliest repeat.
3. *Open runs.* Where one gram leads to different runs, the earliest of each is opened: its
   windows are dealt out by their full content, and the earliest of equal ones is found.

Texts are dealt to blocks by their id. A block sends each distinct run or window once, whatever
the number of its copies, so a passage that a third of all documents hold arrives as one row per
block. Answers go back to the blocks, never to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.symbols import U64, Spans, pack, slices, unpack_all
from fleetlens.llm.tables import blocks, order_id, rest

#: (texts) -> symbols of all of them, and the offsets at which each text begins.
Symbols = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
#: Bytes of text in a block, at most. A task holds one block's windows in memory, up to 20 bytes for each byte of text.
BLOCK_BYTES = 1 << 24
_SENT = "part int, block int, kind int, gram binary, hash binary, doc binary, start binary"


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat: the window's length in symbols, the gram's, and whether one document can repeat itself.

    ``block_bytes`` are the bytes of text that a task holds at a time, if less than BLOCK_BYTES.
    """

    symbols: Symbols
    length: int
    gram: int
    within: bool
    block_bytes: int = BLOCK_BYTES


@dataclass
class Runs:
    """Runs of neighbouring windows in a slice of texts that share their chosen gram."""

    spans: Spans
    offsets: np.ndarray
    text: np.ndarray
    first: np.ndarray
    count: np.ndarray
    gram: np.ndarray
    hash: np.ndarray

    @property
    def start(self) -> np.ndarray:
        """Where each run starts in its text."""
        return self.first - self.offsets[self.text]


def blocks_for(docs: DataFrame, text: str, most: int | None = None) -> int:
    """Into how many blocks the texts are dealt: more for more text, so that a block stays small."""
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`").cast("string")))).first()[0] or 0
    return max(blocks(docs.sparkSession), -(-size // (most or BLOCK_BYTES)))


def runs(texts: list[bytes], how: Windows) -> Runs:
    symbols, offsets = how.symbols(texts)
    spans = Spans(symbols)
    grams = spans.each(how.gram)
    width = how.length - how.gram + 1
    windows = len(symbols) - how.length + 1
    none = np.zeros(0, np.int64)
    if windows <= 0:
        return Runs(spans, offsets, none, none, none, none.astype(U64), none.astype(U64))
    best = (grams & U64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=U64)  # of equal hashes, the first
    span = 1
    while span < width:
        step = min(span, width - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    last = np.repeat(offsets[1:] - how.length, np.diff(offsets))[:windows]  # the last window of the text that holds it
    inside = np.arange(windows) <= last
    fresh = np.ones(windows, bool)
    fresh[1:] = best[1:] != best[:-1]
    fresh[offsets[:-1][offsets[:-1] < windows]] = True
    fresh |= np.concatenate(([False], ~inside[:-1]))
    first = np.flatnonzero(fresh & inside)
    ends = np.flatnonzero(np.concatenate((fresh[1:] | ~inside[1:], [True])) & inside) + 1
    chosen = grams[(best[first] & U64(0xFFFFFFFF)).astype(np.int64)]
    text = np.searchsorted(offsets, first, side="right") - 1
    return Runs(spans, offsets, text, first, ends - first, chosen, spans.of(first, ends + how.length - 1))


def _earliest(key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each distinct key, the row of its earliest place, in order of the keys."""
    order = np.lexsort((start, doc, key))
    keys = key[order]
    return order[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(key) else order


def _ends(key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The rows of each key's earliest and latest places, so that a key that a block holds twice arrives twice."""
    order = np.lexsort((start, doc, key))
    new = np.concatenate(([True], key[order][1:] != key[order][:-1], [True])) if len(key) else np.zeros(1, bool)
    return np.sort(order[new[:-1] | new[1:]])  # in the order of the texts, in which places compress best


def _sent(kind: int, block: int, parts: int, by: np.ndarray, gram: np.ndarray, key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> pd.DataFrame:
    """One row for each part that gets something, with packed arrays."""
    part = (by % U64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    rows = [
        (int(part[x[0]]), block, kind, pack(gram[x]), pack(key[x]), pack(doc[x]), pack(start[x]))
        for x in np.split(order, cuts)
        if len(x)
    ]
    return pd.DataFrame(rows, columns=["part", "block", "kind", "gram", "hash", "doc", "start"])


def _arrays(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return (
        unpack_all(frame["gram"], np.uint32), unpack_all(frame["hash"], np.uint64),
        unpack_all(frame["doc"], np.int64), unpack_all(frame["start"], np.uint32),
    )


def _earlier(how: Windows, doc: np.ndarray, start: np.ndarray, than_doc: np.ndarray, than_start: np.ndarray) -> np.ndarray:
    return (doc < than_doc) | ((doc == than_doc) & (start < than_start) if how.within else False)


class _Answers:
    """What a block has been told of its runs or windows, looked up by hash."""

    def __init__(self, told: pd.DataFrame) -> None:
        gram, key, doc, start = _arrays(told)
        order = np.argsort(key)
        self.key, self.doc, self.start, self.open = key[order], doc[order], start[order], gram[order] > 0

    def find(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key has an answer, and its place."""
        at = np.searchsorted(self.key, key)
        at[at == len(self.key)] = 0
        return (self.key[at] == key if len(self.key) else np.zeros(len(key), bool)), at


def _opened(found: Runs, which: np.ndarray, how: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(run, first symbol, hash) of every window of the chosen runs."""
    count = found.count[which]
    run = np.repeat(which, count)
    at = found.first[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    return run, at, found.spans.of(at, at + how.length)


def repeated(docs: DataFrame, doc_id: str, text: str, how: Windows, finish: Callable[[list[bytes], list[np.ndarray]], pd.DataFrame], schema: str) -> DataFrame:
    """Mark each symbol that lies in a window which also starts earlier, and let ``finish`` make the result.

    ``finish`` gets UTF-8 texts and, for each, which of its symbols are marked; it returns a row
    per text in the columns of ``schema``. The result also has ``rest``, the other columns as
    JSON. A window is earlier in a document with a smaller id or, with ``within``, further left in
    the same one. Rows that share an id count as one document; null ids come last.
    """
    most = min(how.block_bytes, BLOCK_BYTES)
    texts_in = blocks_for(docs, text, most)
    parts = max(blocks(docs.sparkSession), -(-texts_in * most // BLOCK_BYTES))  # windows are smaller than their texts
    key = order_id(doc_id)
    dealt = docs.select(
        F.pmod(F.xxhash64(key), F.lit(texts_in)).cast("int").alias("block"), key.alias("doc"), F.col(f"`{text}`").cast("string").alias("text"),
        rest(docs, text).alias("rest"),
    ).repartition(texts_in, "block")

    def send_runs(frame: pd.DataFrame) -> pd.DataFrame:
        ids, out = frame["doc"].to_numpy(np.int64), []
        for first, texts in slices(frame["text"]):
            found = runs(texts, how)
            out.append((found.gram, found.hash, ids[first + found.text], found.start.astype(np.uint32)))
        gram, key, doc, start = (np.concatenate(x) for x in zip(*out, strict=True))
        one = _ends(key, doc, start)
        return _sent(0, int(frame["block"].iloc[0]), parts, gram[one], (gram[one] >> U64(32)).astype(np.uint32), key[one], doc[one], start[one])

    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        """Tell each block the earliest place of every run or window it sent that isn't alone under its gram."""
        gram, key, doc, start = _arrays(frame)
        block = np.repeat(frame["block"].to_numpy(), [len(x) // 8 for x in frame["hash"]])
        first = _earliest(key, doc, start)
        kind = int(frame["kind"].iloc[0])
        same = np.searchsorted(key[first], key)
        alike = np.bincount(same, minlength=len(first))
        if kind == 0:
            _, under = np.unique(gram[first], return_inverse=True)
            opened = np.bincount(under)[under] > 1
        else:
            opened = np.zeros(len(first), bool)
        tell = (alike > 1) | opened
        out = []
        for b in np.unique(block):
            mine = np.unique(same[block == b])
            mine = mine[tell[mine]]
            mine = mine[np.lexsort((start[first[mine]], doc[first[mine]]))]
            x = first[mine]
            if len(x):
                flags = opened[mine].astype(np.uint32)
                out.append((int(frame["part"].iloc[0]), int(b), kind, pack(flags), pack(key[x]), pack(doc[x]), pack(start[x])))
        return pd.DataFrame(out, columns=["part", "block", "kind", "gram", "hash", "doc", "start"])

    def send_windows(frame: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        answers, out = _Answers(told), []
        ids = frame["doc"].to_numpy(np.int64)
        if not len(answers.key) or not len(frame):
            return pd.DataFrame(columns=["part", "block", "kind", "gram", "hash", "doc", "start"])
        for first, texts in slices(frame["text"]):
            found = runs(texts, how)
            known, at = answers.find(found.hash)
            doc, start = ids[first + found.text], found.start
            mine = known & answers.open[at] & (answers.doc[at] == doc) & (answers.start[at] == start)
            run, symbol, key = _opened(found, np.flatnonzero(mine), how)
            out.append((key, doc[run], (symbol - found.offsets[found.text[run]]).astype(np.uint32)))
        key, doc, start = (np.concatenate(x) for x in zip(*out, strict=True))
        one = _ends(key, doc, start)
        return _sent(1, int(frame["block"].iloc[0]), parts, key[one], np.zeros(len(one), np.uint32), key[one], doc[one], start[one])

    def mark(frame: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        ids, out = frame["doc"].to_numpy(np.int64), []
        of_runs, of_windows = _Answers(told[told["kind"] == 0]), _Answers(told[told["kind"] == 1])
        for first, texts in slices(frame["text"]):
            found = runs(texts, how)
            doc = ids[first + found.text]
            covers = np.zeros(len(found.spans.total) + 1, np.int64)  # where marked stretches begin and end
            if len(of_runs.key):
                known, at = of_runs.find(found.hash)
                gone = known & _earlier(how, of_runs.doc[at], of_runs.start[at], doc, found.start)
                np.add.at(covers, found.first[gone], 1)
                np.add.at(covers, found.first[gone] + found.count[gone] + how.length - 1, -1)
                if len(of_windows.key):
                    run, symbol, key = _opened(found, np.flatnonzero(known & of_runs.open[at] & ~gone), how)
                    known, at = of_windows.find(key)
                    start = symbol - found.offsets[found.text[run]]
                    symbol = symbol[known & _earlier(how, of_windows.doc[at], of_windows.start[at], doc[run], start)]
                    np.add.at(covers, symbol, 1)
                    np.add.at(covers, symbol + how.length, -1)
            marked = np.cumsum(covers) > 0
            out.append(finish(texts, [marked[a:b] for a, b in zip(found.offsets[:-1], found.offsets[1:], strict=True)]))
        result = pd.concat(out, ignore_index=True)
        result["rest"] = frame["rest"].to_numpy()
        return result

    def some(frames: Callable[..., pd.DataFrame], columns: str) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
        """A block without texts gives nothing."""
        names = [x.split()[0] for x in columns.split(", ")]
        return lambda left, right: frames(left, right) if len(left) else pd.DataFrame(columns=names)

    by_block = dealt.groupBy("block")
    about_runs = by_block.applyInPandas(send_runs, _SENT).repartition(parts, "part").groupBy("part").applyInPandas(answer, _SENT)
    about_windows = (
        by_block.cogroup(about_runs.groupBy("block")).applyInPandas(some(send_windows, _SENT), _SENT)
        .repartition(parts, "part").groupBy("part").applyInPandas(answer, _SENT)
    )
    told = about_runs.unionByName(about_windows)
    schema = f"{schema}, rest string"
    return by_block.cogroup(told.groupBy("block")).applyInPandas(some(mark, schema), schema)


