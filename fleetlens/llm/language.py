"""Language identification by a bidirectional gated recurrent network over bytes.

Two recurrent layers read a window of bytes, one from each end; together they label every position
with language probabilities, and a document's are the mean over all its positions. The network is
trained by backpropagation through time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.quality import held_out
from fleetlens.llm.symbols import slices

#: Bytes per window, hidden units per direction, passages to learn from for each language, training steps and their batch.
WINDOW, HIDDEN, PASSAGES, STEPS, BATCH = 48, 12, 1000, 350, 192
_WORDLIKE = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; number signs such as ½ are none."""
    return text is not None and any(m.group().isalpha() for m in _WORDLIKE.finditer(text))


def _forward(x: np.ndarray, table: np.ndarray, inner: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States of one direction for windows ``x`` (time, batch): a gate mixes the old state with a candidate.

    ``table`` has the input's share of gate and candidate for each byte, ``inner`` the old state's.
    """
    h = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, trace = np.empty((len(x), *h.shape), np.float32), []
    for t, column in enumerate(x):
        both = table[column]
        both += h @ inner
        both[:, :HIDDEN] *= 0.5  # the logistic function is tanh(x / 2) / 2 + 1 / 2
        np.tanh(both, out=both)
        gate, new = both[:, :HIDDEN] * 0.5 + 0.5, both[:, HIDDEN:]
        if keep:
            trace.append((h, gate, new))
        h = h + gate * (new - h)
        states[t] = h
    return states, trace


def _backward(x: np.ndarray, inner: np.ndarray, trace: list, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``table`` and ``inner`` for the errors of all states."""
    table_error, inner_error, back = np.zeros((256, 2 * HIDDEN), np.float32), np.zeros_like(inner), np.zeros_like(error[0])
    for t in range(len(x) - 1, -1, -1):
        h, gate, new = trace[t]
        back = back + error[t]
        both = np.concatenate((back * (new - h) * gate * (1 - gate), back * gate * (1 - new * new)), axis=1)
        np.add.at(table_error, x[t], both)
        inner_error += h.T @ both
        back = back * (1 - gate) + both @ inner.T
    return table_error, inner_error


class Network:
    """Weights: a byte table and an inner matrix for each direction, and the output layer."""

    def __init__(self, languages: list[str], seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
        self.languages = languages
        self.weights = [normal(256, 2 * HIDDEN), normal(HIDDEN, 2 * HIDDEN), normal(256, 2 * HIDDEN), normal(HIDDEN, 2 * HIDDEN), normal(2 * HIDDEN, len(languages)), np.zeros(len(languages), np.float32)]

    def positions(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Language probabilities for each position of the windows ``x`` (time, batch)."""
        a, b, c, d, out, bias = self.weights
        left, trace = _forward(x, a, b, keep)
        right, other = _forward(x[::-1], c, d, keep)
        logits = left @ out[:HIDDEN] + right[::-1] @ out[HIDDEN:] + bias
        np.exp(logits - logits.max(axis=2, keepdims=True), out=logits)
        logits /= logits.sum(axis=2, keepdims=True)
        return logits, (left, trace, right, other)

    def train(self, x: np.ndarray, y: np.ndarray, seed: int = 2) -> None:
        """Fit to windows ``x`` (count, time) with language numbers ``y``, by Adam."""
        rng = np.random.default_rng(seed)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            pick = rng.integers(0, len(y), BATCH)
            batch = np.ascontiguousarray(x[pick].T)
            error, (left, trace, right, other) = self.positions(batch, keep=True)
            error[:, np.arange(BATCH), y[pick]] -= 1
            error /= error.shape[0] * BATCH
            out = self.weights[4]
            grads = [*_backward(batch, self.weights[1], trace, error @ out[:HIDDEN].T), *_backward(batch[::-1], self.weights[3], other, (error @ out[HIDDEN:].T)[::-1])]
            grads += [np.concatenate([np.einsum("tbh,tbl->hl", s, error) for s in (left, right[::-1])]), error.sum(axis=(0, 1))]
            for w, g, m, v in zip(self.weights, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.02 * (1 - step / (STEPS + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all bytes of each text; zeros for an empty one."""
        sizes = np.array([len(t) for t in texts])
        windows = -(-sizes // WINDOW)
        data = np.zeros(int(windows.sum()) * WINDOW, np.uint8)
        starts = np.concatenate(([0], np.cumsum(windows)))
        for text, at in zip(texts, starts, strict=False):
            data[at * WINDOW : at * WINDOW + len(text)] = np.frombuffer(text, np.uint8)
        total = np.zeros((len(data) // WINDOW + 1, len(self.languages)))
        inside = np.arange(WINDOW)[:, None] < np.minimum(WINDOW, np.repeat(sizes, windows) - WINDOW * (np.arange(len(data) // WINDOW) - np.repeat(starts[:-1], windows)))
        found, _ = self.positions(np.ascontiguousarray(data.reshape(-1, WINDOW).T)) if len(data) else (np.zeros((WINDOW, 0, len(self.languages))), None)
        total[1:] = np.cumsum(np.einsum("tbl,tb->bl", found, inside.astype(np.float32)), axis=0)
        return (total[starts[1:]] - total[starts[:-1]]) / np.maximum(sizes, 1)[:, None]


def learn(docs: DataFrame, passages: int = PASSAGES) -> Network | None:
    """Train on one passage of at most ``passages`` documents of each language, drawn by a hash of their ids.

    Held-out rows and rows without a language or a text aren't used. None if nothing is left.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out())
    at = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - 4 * WINDOW, F.lit(1))) + 1
    cut = usable.select("lang", F.xxhash64("doc_id").alias("draw"), F.substring("text", at.cast("int"), F.lit(4 * WINDOW)).alias("text"))
    drawn = cut.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))).where(F.col("n") <= passages).toPandas()
    if drawn.empty:
        return None
    languages, x, y = sorted(drawn["lang"].unique()), [], []
    for lang, text in zip(drawn["lang"], drawn["text"], strict=True):
        data = text.encode("utf-8", "surrogatepass")
        for i in range(0, max(1, len(data) - WINDOW + 1), WINDOW):
            x.append(np.frombuffer(data[i : i + WINDOW].ljust(WINDOW), np.uint8))
            y.append(languages.index(lang))
    network = Network(languages)
    x, y = np.stack(x), np.array(y)
    even = np.concatenate([np.resize(np.flatnonzero(y == i), np.bincount(y).max()) for i in range(len(languages))])  # rare languages as often as others
    network.train(x[even], y[even])
    return network


def identified(docs: DataFrame, network: Network | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for each row: the likeliest language and its mean probability.

    ``und`` with score 0 for null texts, texts without letters, or without a network. Other columns are ignored.
    """

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            names, scores = [], []
            for first, run in slices(frame["text"]):
                found = network.documents(run) if network else np.zeros((len(run), 1))
                for i, chances in enumerate(found, first):
                    known = network and has_letter(frame["text"].iat[i])
                    names.append(network.languages[int(chances.argmax())] if known else "und")
                    scores.append(min(1.0, float(chances.max())) if known else 0.0)
            yield pd.DataFrame({"doc_id": frame["id"], "lang_pred": names, "score": scores})

    rows = docs.select(F.col(f"`{doc_id}`").cast("string").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    return rows.mapInPandas(of, "doc_id string, lang_pred string, score double").select(F.col("doc_id").cast("long").alias(doc_id), "lang_pred", "score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, by a network trained on the labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identified(docs, learn(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
