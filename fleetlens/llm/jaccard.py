"""N-gram Jaccard join: find near copies exactly, by vertical partitioning of the n-gram order.

A document is the set of its word shingles. All shingles have one global order, the rare ones
first; two sets as alike as asked must share a shingle among the first few of each. The order is
cut into fragments. Fragments of the start of each set give candidate pairs; the overlap of a pair
is counted in each fragment separately and summed.

Sets that are equal are one node from the start. Under a shingle with many sets, each set is first
compared with its neighbours in size and with the one that has the fewest rare shingles only, mostly
the text that the others were copied from. What that links becomes one component, and afterwards
every remaining pair across components is considered, so no link between components is lost, and a
group of copies does not turn into all of its pairs.

Before any overlap is counted, a pair must pass a bound: each set has a bit map in which a bit tells
whether an odd number of its shingles fall there. Two maps differ in no more bits than the sets
differ in shingles, so the bound rejects only pairs that aren't alike. A map of fixed size tells
nothing about large sets, which fill it; these have a second one that is as large as the set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fleetlens.llm.components import components
from fleetlens.llm.symbols import U64, Spans, mix, pack, slices, unpack, unpack_all, word_symbols
from fleetlens.llm.tables import blocks
from fleetlens.settings import shared_dir

#: So many of the most frequent shingles are known to every task: 8 bytes each.
FREQUENT = 1 << 17
#: Into so many fragments a pair's overlap is divided, as a power of two.
FRAGMENT_BITS = 3
#: Bits of the map that tells which sets are asked for: half a megabyte.
SLOTS = 1 << 22
#: 64-bit words of a set's bit map.
WORDS = 16
#: Up to so many sets under one shingle are compared each with each at once.
FEW = 4


def shingles(texts: list[bytes], n: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes; a text of fewer words is one shingle."""
    codes, offsets = word_symbols(texts, lower=True)
    spans = Spans(codes)
    every = spans.each(n)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        out.append(np.unique(every[a : b - n + 1]) if b - a >= n else spans.of(np.array([a]), np.array([b])) if b > a else every[:0])
    return out


def _signature(found: np.ndarray) -> int:
    return int((mix(found).sum(dtype=U64) + U64(len(found))).view(np.int64)) if len(found) else 0


def _parity(found: np.ndarray, bits: int = 64 * WORDS) -> np.ndarray:
    """The set's bit map: of each bit, whether an odd number of shingles fall on it. ``bits`` is a power of two."""
    odd = np.bincount((found & U64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8))


def _large_map(found: np.ndarray) -> bytes | None:
    """For a set that fills the map of fixed size, one with at least a bit for each shingle."""
    return _parity(found, 1 << (len(found) - 1).bit_length()).tobytes() if len(found) > 64 * WORDS else None


@F.pandas_udf(LongType())
def _differing(a: pd.Series, b: pd.Series) -> pd.Series:
    """In how many bits two maps differ, the larger one folded to the size of the other; 0 if one is missing."""
    out = []
    for x, y in zip(a, b, strict=True):
        if x is None or y is None:
            out.append(0)
            continue
        size = min(len(x), len(y))
        x, y = (np.bitwise_xor.reduce(np.frombuffer(z, np.uint8).reshape(-1, size), axis=0) for z in (x, y))
        out.append(int(np.bitwise_count(x ^ y).sum()))
    return pd.Series(out, dtype="int64")


def _summaries(n: int, id_column: str):
    """Each document's signature, set size and bit map, and the shingles that several sets of a batch share."""

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, rows, seen, sets = frame[id_column].tolist(), [], set(), []
            for first, texts in slices(frame["text"]):
                for i, found in enumerate(shingles(texts, n), first):
                    signature = _signature(found)
                    rows.append((ids[i], signature, len(found), _parity(found).view(np.int64), _large_map(found)))
                    if signature not in seen:
                        seen.add(signature)
                        sets.append(found)
            every = np.sort(np.concatenate(sets)) if sets else np.zeros(0, U64)
            at = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1]))) if len(every) else np.zeros(0, int)
            count = np.diff(np.concatenate((at, [len(every)])))
            often = count >= 3
            docs = pd.DataFrame(rows, columns=["id", "signature", "n", "bits", "map"])
            yield pd.concat([docs.assign(shingle=None), pd.DataFrame({"id": None, "signature": None, "n": count[often], "bits": None, "map": None, "shingle": every[at[often]].view(np.int64)})]).astype(
                {"id": "string", "signature": "Int64", "n": "Int64", "shingle": "Int64"})

    return of


def _least_shared(size: np.ndarray, percent: int) -> np.ndarray:
    return -(-size * percent // 100)


def _starts(n: int, percent: int, parts: int, frequent: np.ndarray):
    """The first shingles of each set, dealt to fragments: enough of them that any near copy shares one."""

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys, owners, sizes, rare, seen = [], [], [], [], set()
            for _, texts in slices(frame["text"]):
                for found in shingles(texts, n):
                    signature = _signature(found)
                    if not len(found) or signature in seen:
                        continue
                    seen.add(signature)
                    order, size = found >> U64(1), len(found)
                    often = np.zeros(size, bool)
                    if len(frequent):
                        at = np.searchsorted(frequent["shingle"], found)
                        at[at == len(frequent)] = 0
                        often = frequent["shingle"][at] == found
                        order[often] = U64(1 << 63) | frequent["rank"][at[often]]
                    first = size - int(_least_shared(np.int64(size), percent)) + 1
                    keys.append(np.partition(order, first - 1)[:first] if first < size else order)
                    owners.append(np.full(len(keys[-1]), signature, np.int64))
                    sizes.append(np.full(len(keys[-1]), size, np.uint32))
                    rare.append(np.full(len(keys[-1]), size - often.sum(), np.uint32))
            if not keys:
                continue
            key, owner, size, few = (np.concatenate(x) for x in (keys, owners, sizes, rare))
            part = (mix(key) % U64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            yield pd.DataFrame(
                [(int(part[x[0]]), pack(key[x]), pack(owner[x]), pack(size[x]), pack(few[x])) for x in np.split(order, cuts)],
                columns=["part", "shingle", "signature", "n", "rare"])

    return of


def _candidates(percent: int):
    """Pairs to compare at once, and the members of shingles with many sets."""

    def of(frame: pd.DataFrame) -> pd.DataFrame:
        key, owner, size = unpack_all(frame["shingle"], np.uint64), unpack_all(frame["signature"], np.int64), unpack_all(frame["n"], np.uint32).astype(np.int64)
        rare = unpack_all(frame["rare"], np.uint32)
        order = np.lexsort((owner, size, key))
        key, owner, size, rare = key[order], owner[order], size[order], rare[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
        key, owner, size, rare = key[new], owner[new], size[new], rare[new]
        at = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        count = np.diff(np.concatenate((at, [len(key)])))
        group = np.repeat(np.arange(len(at)), count)
        pairs = []
        for step in range(1, FEW):  # with the next few in order of size: all pairs, if there are no more
            x = np.flatnonzero(group[step:] == group[:-step]) if len(group) > step else np.zeros(0, int)
            x = x[(count[group[x]] <= FEW) | (step == 1)]
            pairs.append((x, x + step))
        many = np.flatnonzero(count[group] > FEW)
        centre = np.lexsort((owner, rare, group))[at]
        pairs.append((many, centre[group[many]]))
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
        fit = (owner[a] != owner[b]) & (np.minimum(size[a], size[b]) >= _least_shared(np.maximum(size[a], size[b]), percent))
        a, b = owner[a[fit]], owner[b[fit]]
        both = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b)), axis=1), axis=0)
        return pd.concat([
            pd.DataFrame({"a": both[:, 0], "b": both[:, 1], "shingle": None, "n": None}),
            pd.DataFrame({"a": owner[many], "b": None, "shingle": key[many].view(np.int64), "n": size[many]}),
        ]).astype({"a": "Int64", "b": "Int64", "shingle": "Int64", "n": "Int64"})

    return of


def _fragments(n: int, asked: np.ndarray):
    """The sets that the bit map of signatures asks for, cut into fragments of the shingle order."""

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows, seen = [], set()
            for _, texts in slices(frame["text"]):
                for found in shingles(texts, n):
                    signature = _signature(found)
                    if not len(found) or not asked[signature % SLOTS] or signature in seen:
                        continue
                    seen.add(signature)
                    cuts = np.searchsorted(found, np.arange(1, 1 << FRAGMENT_BITS, dtype=U64) << U64(64 - FRAGMENT_BITS))
                    rows += [(signature, len(found), i, pack(x)) for i, x in enumerate(np.split(found, cuts)) if len(x)]
            yield pd.DataFrame(rows, columns=["signature", "n", "fragment", "shingles"])

    return of


@F.pandas_udf(LongType())
def _shared(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(unpack(x, np.uint64), unpack(y, np.uint64), assume_unique=True)) for x, y in zip(a, b, strict=True)], dtype="int64")


def _links(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs that are alike enough: partial overlaps by fragment, summed.

    Both joins use the keys by which the fragments are dealt out, so these are shuffled once.
    """
    left = fragments.select(F.col("signature").alias("a"), F.col("n").alias("n_a"), F.col("fragment").alias("fragment"), F.col("shingles").alias("of_a"))
    right = fragments.select(F.col("signature").alias("b"), F.col("n").alias("n_b"), F.col("fragment").alias("fragment"), F.col("shingles").alias("of_b"))
    each = pairs.select("a", "b", F.explode(F.sequence(F.lit(0), F.lit((1 << FRAGMENT_BITS) - 1))).alias("fragment"))
    partial = each.join(left, ["a", "fragment"]).join(right, ["b", "fragment"]).select("a", "b", "n_a", "n_b", _shared("of_a", "of_b").alias("shared"))
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return total.where(F.col("shared") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("shared")) * percent).select("a", "b")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and bit maps leave room for enough in common."""
    n_a, n_b = F.col(f"{a}n"), F.col(f"{b}n")
    differ = reduce(add, [F.bit_count(F.col(f"{a}w{i}").bitwiseXOR(F.col(f"{b}w{i}"))) for i in range(WORDS)])
    return (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent) & (differ * (100 + percent) <= (n_a + n_b) * (100 - percent))


def _maps_allow(pairs: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """The pairs for which the maps of large sets leave room for enough in common."""
    left = maps.select(F.col("signature").alias("a"), F.col("n").alias("n_a"), F.col("map").alias("map_a"))
    right = maps.select(F.col("signature").alias("b"), F.col("n").alias("n_b"), F.col("map").alias("map_b"))
    both = pairs.join(left, "a", "left").join(right, "b", "left").withColumn("differ", _differing("map_a", "map_b"))
    return both.where((F.col("differ") == 0) | (F.col("differ") * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))).select("a", "b")


def _sets_of(texts: DataFrame, pairs: DataFrame, n: int) -> DataFrame:
    """The whole sets that the pairs ask for, in fragments.

    Tasks know what is asked for by a bit map of fixed size; the few sets that share a bit with one
    asked for fall out when pairs are joined. So whole texts need not be shuffled.
    """
    maps = pairs.select(F.explode(F.array("a", "b")).alias("slot")).select(F.pmod("slot", F.lit(SLOTS)).alias("slot"))
    maps = maps.groupBy(F.floor(F.col("slot") / 32768).alias("at")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits")).toPandas()
    asked = np.zeros((SLOTS // 32768, 32768), bool)
    for at, bits in zip(maps["at"], maps["bits"], strict=True):
        asked[int(at)] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    found = texts.select("text").mapInPandas(_fragments(n, asked.ravel()), "signature long, n long, fragment int, shingles binary")
    return found.dropDuplicates(["signature", "fragment"])


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row: the size of its shingle set and the smallest id it is linked with.

    Two documents link if their sets of ``n``-word shingles (A-Z lower-cased) have a Jaccard
    similarity of at least ``percent`` hundredths; links reach on through other documents. A text
    of fewer than ``n`` words is one shingle. Null texts and texts without words have an empty set
    and link with nothing. A row without an id gets its group's smallest id, or null. Other columns
    are ignored.
    """
    spark: SparkSession = docs.sparkSession
    shared_dir(spark)
    parts = blocks(spark)
    texts = docs.select(F.col(f"`{doc_id}`").cast("string").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    summary = texts.mapInPandas(_summaries(n, "id"), "id string, signature long, n long, bits array<long>, map binary, shingle long").checkpoint()
    rows = summary.where("shingle is null").select(F.col("id").cast("long").alias("id"), "signature", "n")
    counts = summary.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT)
    often = counts.toPandas()
    frequent = np.zeros(len(often), [("shingle", U64), ("rank", U64)])
    frequent["shingle"], frequent["rank"] = often["shingle"].to_numpy(np.int64).view(U64), np.arange(len(often), 0, -1)
    frequent.sort(order="shingle")

    found = (
        texts.select("text").mapInPandas(_starts(n, percent, parts, frequent), "part int, shingle binary, signature binary, n binary, rare binary")
        .repartition(parts, "part").groupBy("part").applyInPandas(_candidates(percent), "a long, b long, shingle long, n long").checkpoint()
    )
    sets = summary.where("shingle is null and n > 0").select("signature", "n", *[F.col("bits")[i].alias(f"w{i}") for i in range(WORDS)]).dropDuplicates(["signature"]).checkpoint()
    maps = summary.where("map is not null").select("signature", "n", "map").dropDuplicates(["signature"]).checkpoint()
    pairs = found.where("b is not null").select("a", "b").distinct()
    left, right = (sets.select([F.col(c).alias(f"{x}_{c}") for c in sets.columns]) for x in "ab")
    near = (
        pairs.join(left, F.col("a") == F.col("a_signature")).join(right, F.col("b") == F.col("b_signature"))
        .where(_may_link("a_", "b_", percent)).select("a", "b")
    )
    near = _maps_allow(near, maps, percent).checkpoint()
    links = _links(near, _sets_of(texts, near, n), percent).checkpoint()
    roots = components(links)
    # Whatever shares a shingle with another component, and may be alike.
    members = found.where("b is null").select(F.col("a").alias("signature"), "shingle")
    placed = members.join(roots, members["signature"] == roots["node"], "left").select("shingle", "signature", F.coalesce("root", "signature").alias("root"))
    mixed = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("shingle")
    placed = placed.join(mixed, "shingle", "left_semi").join(sets, "signature")
    one, two = (placed.select([F.col(c).alias(f"{x}_{c}") for c in placed.columns]) for x in "ab")
    across = (
        one.join(two, (F.col("a_shingle") == F.col("b_shingle")) & (F.col("a_root") < F.col("b_root")) & _may_link("a_", "b_", percent))
        .select(F.least("a_signature", "b_signature").alias("a"), F.greatest("a_signature", "b_signature").alias("b")).distinct()
        .join(near, ["a", "b"], "left_anti")
    )
    across = _maps_allow(across, maps, percent).checkpoint()
    if not across.isEmpty():
        roots = components(links.union(_links(across, _sets_of(texts, across, n), percent)).checkpoint())
    placed = rows.join(roots.withColumnRenamed("node", "signature"), "signature", "left").withColumn(
        "group", F.when(F.col("n") > 0, F.coalesce("root", "signature")))
    least = placed.where("n > 0").groupBy("group").agg(F.min("id").alias("component_id"))
    return placed.join(least, "group", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near copies: 80 % of their five-word shingles in common."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
