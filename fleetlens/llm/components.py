"""Connected components of a large graph, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.settings import shared_dir


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node that ``links`` names, root being the smallest node it is connected with.

    Each step hangs a node's neighbours on the smallest of them, first the larger neighbours, then
    the smaller ones; the paths shrink to stars in about log(n) steps. A step is a grouped minimum
    and a join, so a node with very many links is summed up before the shuffle. Links with a null
    end are left out.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"{a} is not null and {b} is not null").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(low.select("u", "m")).where("u > v").distinct()
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = edges.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(low.select("u", "m")).where("u > v").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    alone = links.select(F.explode(F.array(a, b)).alias("node")).where("node is not null").distinct()
    return alone.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
