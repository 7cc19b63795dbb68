"""Exact top-k search by inner product: columnar branch and bound.

Vectors lie dimension by dimension. A query's scores grow block of dimensions by block; what the
remaining dimensions can still add is bounded by the product of both vectors' remaining lengths
(Cauchy-Schwarz). Candidates that can't reach the k-th best any more are dropped, and the rest is
compacted before the next block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Dimensions added at a time, and how many candidates and queries one task compares at most, about.
STEP, CANDIDATES, QUERIES = 16, 16384, 4096


def best(query: np.ndarray, vectors: np.ndarray, rest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(columns, scores) of all vectors that may be among the ``k`` with the highest inner products, ties included.

    ``vectors`` has a row for each dimension; ``rest[i]`` holds the lengths of what they have from
    dimension ``i * STEP`` on.
    """
    alive, score = np.arange(vectors.shape[1]), np.zeros(vectors.shape[1])
    for i, start in enumerate(range(0, len(query), STEP)):
        block = vectors[start : start + STEP]
        score = score + query[start : start + STEP] @ (block if len(alive) == block.shape[1] else block[:, alive])
        if len(alive) > k:
            left = np.linalg.norm(query[start + STEP :]) * rest[i + 1][alive] * (1 + 1e-9)
            keep = score + left >= np.partition(score - left, -k)[-k]
            alive, score = alive[keep], score[keep]
    return alive, score


def _exact(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Scores too large for floating point, by whole numbers; beyond 64 bits they stay at the limit."""
    whole = [sum(int(a) * int(b) for a, b in zip(query, column, strict=True)) for column in vectors.T]
    return np.array([max(-(1 << 63), min((1 << 63) - 1, x)) for x in whole], np.int64)


def _cell(k: int):
    def of(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(vectors) and len(queries):
            ids, table = vectors["id"].to_numpy(np.int64), np.ascontiguousarray(np.stack(vectors["vector"].to_numpy()).T).astype(np.float64)
            square = np.cumsum((table**2)[::-1], axis=0)[::-1] if len(table) else table
            rest = [np.sqrt(square[i]) if i < len(square) else np.zeros(len(ids)) for i in range(0, len(table) + STEP, STEP)]
            rest.append(np.zeros(len(ids)))
            longest = rest[0].max()
            for query_id, query in zip(queries["id"], queries["vector"], strict=True):
                query = np.asarray(query, np.float64)
                if np.linalg.norm(query) * longest < 2**52:
                    at, score = best(query, table, rest, k + 1)  # the query's own row may be among them
                    score = score.astype(np.int64)
                else:
                    at, score = np.arange(len(ids)), _exact(query, table)
                other = ids[at] != query_id
                at, score = at[other], score[other]
                first = np.lexsort((ids[at], -score.astype(np.float64) if len(score) and abs(int(score.min())) >= 2**53 else -score))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at[first]], "score": score[first]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return of


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` other rows of highest inner product, ties to smaller ids.

    Components become floor(scale * x). Rows without an id or a vector, and vectors that hold a null,
    NaN or infinity, take no part; vectors are compared with those of the same dimension. Rows with
    the query's id are its own. Fewer than ``k`` candidates are all returned. The queries meet all
    rows in cells of bounded size, and each cell returns its ``k`` best.
    """
    x = F.col(f"`{vector}`")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: v.cast("double") * scale)
    whole = F.transform(scaled, lambda v: F.when(F.abs(v) < 2**53, F.floor(v).cast("double")).otherwise(v))  # larger ones are whole
    rows = vectors.where(F.col(f"`{vec_id}`").isNotNull() & x.isNotNull() & usable).select(
        F.col(f"`{vec_id}`").cast("long").alias("id"), whole.alias("vector"), is_query.alias("asks"))
    size = rows.agg(F.count("*"), F.count_if("asks")).first()
    across, down = -(-max(1, size[0]) // CANDIDATES), -(-max(1, size[1]) // QUERIES)
    dimension = F.size("vector").alias("dimension")
    place = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n))
    candidates = rows.select("id", "vector", dimension, place(across).alias("i"), F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("j"))
    queries = rows.where("asks").select("id", "vector", dimension, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(across - 1).cast("long"))).alias("i"), place(down).cast("int").alias("j"))
    cell = ["dimension", "i", "j"]
    found = candidates.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInPandas(_cell(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others of highest inner product."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
