"""Quality classifier: a sparse ensemble of rules over text statistics.

Small trees, each grown on its own draw of the labelled rows, suggest conjunctive rules (the paths to
their nodes). A logistic regression with a lasso penalty picks few of them. The result is compiled
into one column expression, so scoring runs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled rows to learn from, at most.
SAMPLE = 10_000
TREES, DEPTH, PENALTY = 24, 3, 0.002


def statistics(text: Column) -> dict[str, Column]:
    """What the rules look at; a null is an empty text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = F.split(F.trim(text), r"\s+")
    without = lambda pattern: 1 - F.length(F.regexp_replace(text, pattern, "")) / size
    return {
        "characters": F.length(text).cast("double"),
        "word_length": size / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "capitals": without(r"\p{Lu}+"),
        "digits": without("[0-9]+"),
        "signs": without(r"[^\p{L}\p{N}\s]+"),
    }


@dataclass(frozen=True)
class Model:
    """Rules as conjunctions of (statistic, whether above, threshold), each with its weight."""

    rules: tuple[tuple[tuple[str, bool, float], ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, stats: dict[str, Column]) -> Column:
        """The probability of a good text as a column expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            holds = reduce(and_, [stats[name] > cut if above else stats[name] <= cut for name, above, cut in rule])
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _paths(x: np.ndarray, y: np.ndarray, names: list[str], depth: int, path: tuple = ()) -> list[tuple]:
    """The rules that lead to the nodes of a tree, split where the labels' variance falls most."""
    best = (1e-6 * len(y), -1, 0.0)
    for i in range(x.shape[1]) if depth and len(y) >= 20 else ():
        order = np.argsort(x[:, i], kind="stable")
        values, sums = x[order, i], np.cumsum(y[order])
        left = np.arange(1, len(y))
        gain = sums[:-1] ** 2 / left + (sums[-1] - sums[:-1]) ** 2 / (len(y) - left) - sums[-1] ** 2 / len(y)
        gain[(values[1:] == values[:-1]) | (left < 5) | (len(y) - left < 5)] = 0
        at = int(gain.argmax())
        if gain[at] > best[0]:
            best = (gain[at], i, float((values[at] + values[at + 1]) / 2))
    if best[1] < 0:
        return [path] if path else []
    above, out = x[:, best[1]] > best[2], [path] if path else []
    for side in (True, False):
        rows = above == side
        out += _paths(x[rows], y[rows], names, depth - 1, (*path, (names[best[1]], side, best[2])))
    return out


def fit(x: np.ndarray, y: np.ndarray, names: list[str], seed: int = 7) -> Model:
    """Learn from a row of statistics and a 0/1 label for each text; without both labels the score is constant."""
    if not len(y) or y.min() == y.max():
        return Model((), (), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    rng, rules = np.random.default_rng(seed), {}
    for _ in range(TREES):
        draw = rng.integers(0, len(y), min(len(y), 2000))
        columns = rng.permutation(len(names))[: max(2, len(names) * 2 // 3)]
        rules.update(dict.fromkeys(_paths(x[np.ix_(draw, columns)], y[draw], [names[c] for c in columns], DEPTH)))
    rules = list(rules)
    holds = np.ones((len(y), len(rules)))
    for j, rule in enumerate(rules):
        for name, above, cut in rule:
            holds[:, j] *= (x[:, names.index(name)] > cut) == above
    # Proximal gradient steps with momentum; the intercept isn't penalised.
    table = np.column_stack((np.ones(len(y)), holds))
    step = 4 / np.linalg.norm(table.T @ table / len(y), 2)
    w, ahead, t = np.zeros(table.shape[1]), np.zeros(table.shape[1]), 1.0
    for _ in range(1000):
        new = ahead - step * table.T @ (1 / (1 + np.exp(-table @ ahead)) - y) / len(y)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - step * PENALTY, 0)
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead, w = new + (last - 1) / t * (new - w), new
    some = np.flatnonzero(np.abs(w[1:]) > 1e-4)
    return Model(tuple(rules[j] for j in some), tuple(float(w[j + 1]) for j in some), float(w[0]))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the ids, never learnt from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` labelled rows, drawn by a hash of their ids, none of them held out."""
    drawn = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "quality")
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "quality").limit(sample)
    stats = statistics(F.col("text"))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("quality", *[c.cast("double").alias(n) for n, c in stats.items()]).toPandas()
    return fit(rows[list(stats)].to_numpy(float), rows["quality"].to_numpy(float), list(stats))


def scored(docs: DataFrame, model: Model, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good; null and empty texts get a score too. A column of that name is replaced."""
    kept, stats = [F.col(f"`{c}`") for c in docs.columns if c != column], statistics(F.col(f"`{text}`"))
    # As a generated row, each statistic is computed once; as a plain column, once for every rule that looks at it.
    found = docs.select(*kept, F.explode(F.array(F.struct(*[c.cast("double").alias(n) for n, c in stats.items()]))).alias(column))
    return found.withColumn(column, model.score({n: F.col(column)[n] for n in stats}))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality score and verdict, by rules learnt from the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = scored(docs, learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
