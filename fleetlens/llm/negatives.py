"""Hard negatives for contrastive training, by exact whole-number similarity.

Anchors meet candidates in tiles of bounded size, and a tile's inner products are one matrix product
by Strassen's recursion. Each tile returns small heaps: an anchor's most similar rows of its own
label first, and then, for each of these positives, the best rows of other labels that come close to
it but not above. Heaps of different tiles merge by keeping the first of their union.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Matrices up to this size are multiplied directly.
LEAF = 32
#: Candidates and anchors of a tile, about, and anchors whose scores are held at a time.
CANDIDATES, ANCHORS, AT_ONCE = 16384, 8192, 256


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for 64-bit whole numbers, by Strassen's recursion; exact, modulo 2**64.

    Odd sizes are padded with zeros. Small blocks are multiplied in floating point if no sum can
    reach 2**53, where that is exact too, and as whole numbers otherwise.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        if a.size and b.size and float(np.abs(a.astype(np.float64)).max()) * float(np.abs(b.astype(np.float64)).max()) * inner < 2**53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1, m2, m3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    m4, m5 = product(a22, b21 - b11), product(a11 + a12, b22)
    m6, m7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties to smaller ids, in this order."""
    at = np.arange(len(scores))
    if len(scores) > n:
        at = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
    order = np.lexsort((ids[at], ~scores[at]))  # ~x is -x - 1, which can't overflow
    return at[order[:n]]


def _tile(heaps):
    """A function of a tile's candidates and anchors; ``heaps`` gives the rows of one anchor from its scores."""

    def of(candidates: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(anchors):
            ids, labels = candidates["id"].to_numpy(np.int64), candidates["label"].to_numpy()
            table = np.ascontiguousarray(np.stack(candidates["vector"].to_numpy()).T)
            for start in range(0, len(anchors), AT_ONCE):
                part = anchors.iloc[start : start + AT_ONCE]
                for anchor, scores in zip(part.itertuples(), product(np.stack(part["vector"].to_numpy()), table), strict=True):
                    out += heaps(anchor, scores, ids, labels)
        return pd.DataFrame(out, columns=["anchor_id", "positive", "other_id", "score"]).astype("int64")

    return of


def _positives(n: int):
    def heaps(anchor, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        same = np.flatnonzero((labels == anchor.label) & (ids != anchor.id))
        best = same[first(scores[same], ids[same], n)]
        return [(anchor.id, 0, i, s) for i, s in zip(ids[best].tolist(), scores[best].tolist())]

    return heaps


def _negatives(n: int, share: tuple[int, int]):
    part, whole = share

    def heaps(anchor, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        out, other = [], np.flatnonzero(labels != anchor.label)
        for place, top in enumerate(anchor.positives):
            low = -(-part * int(top) // whole)  # Python's whole numbers don't overflow
            if low > top:
                continue  # a share of a negative score lies above it
            near = other[(scores[other] >= low) & (scores[other] <= top)]
            best = near[first(scores[near], ids[near], n)]
            out += [(anchor.id, place, i, s) for i, s in zip(ids[best].tolist(), scores[best].tolist())]
        return out

    return heaps


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (80, 100), scale: int = 256,
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor's positives.

    Components become floor(scale * x), and a score is their inner product with the anchor; it must fit
    64 bits. An anchor's positives are the ``positives`` other rows of its label with the highest
    scores. A positive's negatives are the ``negatives`` highest rows of other labels whose score is
    at most the positive's and at least ``share`` of it. Ties go to smaller ids, and where fewer rows
    qualify, all are returned. Rows without an id, a label or a vector, and vectors that hold a null,
    NaN or infinity, take no part; vectors only meet those of the same dimension. Of rows that share
    an id, the one with the greatest label and vector counts. Other columns are ignored.
    """
    own, x = F.col(f"`{vec_id}`").cast("long"), F.col(f"`{vector}`")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    rows = (
        vectors.where(own.isNotNull() & F.col(f"`{label}`").isNotNull() & x.isNotNull() & usable)
        .groupBy(own.alias("id")).agg(F.max(F.struct(F.col(f"`{label}`").cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("asks"))).alias("row"))
        .select("id", "row.*").withColumn("dimension", F.size("vector"))
    )
    size = rows.agg(F.count("*"), F.count_if("asks")).first()
    across, down = -(-max(1, size[0]) // CANDIDATES), -(-max(1, size[1]) // ANCHORS)
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def heaps(anchors: DataFrame, by: list[str], of) -> DataFrame:
        tiles = rows.select("id", "label", "vector", "dimension", dealt(across).alias("i"), each(down).alias("j")).groupBy(*by, "i", "j")
        asking = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], each(across).alias("i"), dealt(down).alias("j")).groupBy(*by, "i", "j")
        found = tiles.cogroup(asking).applyInPandas(_tile(of), "anchor_id long, positive int, other_id long, score long")
        order = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "other_id")
        return found.withColumn("rank", F.row_number().over(order))

    anchors = rows.where("asks").drop("asks")
    alike = heaps(anchors, ["dimension", "label"], _positives(positives)).where(F.col("rank") <= positives)
    wanted = alike.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "other_id", "score"))).alias("found"))
    asking = anchors.join(wanted, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", "dimension", F.col("found.score").alias("positives"))
    close = heaps(asking, ["dimension"], _negatives(negatives, share)).where(F.col("rank") <= negatives)
    return close.join(wanted, "anchor_id").select(
        "anchor_id", F.get("found", F.col("positive"))["other_id"].alias("positive_id"), "rank", F.col("other_id").alias("negative_id"),
        F.get("found", F.col("positive"))["score"].alias("positive_score"), F.col("score").alias("negative_score"))
