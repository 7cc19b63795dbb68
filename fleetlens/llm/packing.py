"""Best-fit packing of documents into token sequences, by linear grouping.

Packing needs only how many pieces there are of each length, a table of at most ``capacity`` rows.
From it a plan is made: large lengths are sorted into groups of equal cardinality and rounded up to
the group's longest; configurations of these few sizes that fill a sequence best are used as often
as the groups last; the actual lengths then take the places of the rounded ones, and small pieces go
to the fullest sequence that still has room. A piece finds its place from its length and its rank
among the pieces of that length, so the pieces themselves never meet in one task.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.bytelevel import ByteLevel
from fleetlens.llm.tables import blocks, order_id
from fleetlens.settings import shared_dir

#: Pieces up to this share of a sequence are small, and the others form at most so many groups.
SMALL, GROUPS = 1 / 16, 1024
_encoders: dict[int, ByteLevel] = {}


def _pieces(definition: str, capacity: int, end: int):
    last = np.array([end], "<u4").tobytes()

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = hash(definition)
        encoder = _encoders.get(key) or _encoders.setdefault(key, ByteLevel(definition, special=True))
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["id"], frame["text"], strict=True):
                ids = encoder.encode(text).astype("<u4").tobytes() + last
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    return of


@dataclass
class Sequences:
    """``count`` sequences that hold pieces of the same lengths in the same order."""

    count: int
    lengths: tuple[int, ...]


def _groups(counts: dict[int, int], groups: int) -> list[tuple[int, list[list[int]]]]:
    """(rounded length, [[length, count], ...]) of each group, the longest first; all have about as many pieces."""
    each, out = -(-sum(counts.values()) // groups), []
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        if left >= each or not room:  # a length with many pieces needs no rounding
            out.append((length, []))
            room = max(0, each - left) if left < each else 0
        else:
            room = max(0, room - left)
        out[-1][1].append([length, left])
    return out


def _fill(sizes: list[int], capacity: int) -> list[int]:
    """The sizes, the first at least once, that fill a sequence best; each as often as wanted."""
    reach, via = np.zeros(capacity - sizes[0] + 1, bool), np.zeros(capacity - sizes[0] + 1, np.int64)
    reach[0] = True
    for size in sizes:
        for _ in range((len(reach) - 1) // size):  # one more of this size each time
            fresh = np.zeros_like(reach)
            fresh[size:] = reach[:-size] & ~reach[size:]
            if not fresh.any():
                break
            reach |= fresh
            via[fresh] = size
        if reach[-1]:
            break
    at, out = int(np.flatnonzero(reach)[-1]), [sizes[0]]
    while at:
        out.append(int(via[at]))
        at -= int(via[at])
    return out


def plan(counts: dict[int, int], capacity: int) -> list[Sequences]:
    """Which lengths go together, for ``counts`` pieces of each length."""
    small = {n: c for n, c in counts.items() if n <= capacity * SMALL}
    groups = _groups({n: c for n, c in counts.items() if n not in small}, GROUPS)
    members = dict(groups)
    left = {size: sum(c for _, c in m) for size, m in groups}
    gaps: dict[int, list[Sequences]] = defaultdict(list)

    def put(count: int, lengths: tuple[int, ...]) -> None:
        gaps[capacity - sum(lengths)].append(Sequences(count, lengths))

    while left:
        sizes = sorted(left, reverse=True)
        use = Counter(_fill(sizes, capacity))
        while any(left[s] < n for s, n in use.items()):  # too few of a size: fewer of it
            use = Counter({s: min(n, left[s]) for s, n in use.items()})
        times = min(left[s] // n for s, n in use.items())
        for size, n in use.items():
            left[size] -= n * times
            if not left[size]:
                del left[size]
        places = [size for size, n in use.items() for _ in range(n)]
        while times:  # actual lengths in place of the rounded ones, in runs of like sequences
            now = {size: members[size][0] for size in use}
            run = min([times, *(now[size][1] // n for size, n in use.items())])
            if run:
                put(run, tuple(now[size][0] for size in places))
                for size, n in use.items():
                    now[size][1] -= n * run
            else:  # a length runs out within one sequence
                lengths, run = [], 1
                for size in places:
                    while not members[size][0][1]:
                        members[size].pop(0)
                    members[size][0][1] -= 1
                    lengths.append(members[size][0][0])
                put(1, tuple(lengths))
            for size in use:
                while members[size] and not members[size][0][1]:
                    members[size].pop(0)
            times -= run
    open_gaps = sorted(gaps)
    for length in sorted(small, reverse=True):
        count = small[length]
        while count:
            i = bisect.bisect_left(open_gaps, length)
            if i == len(open_gaps):
                put(-(-count // (capacity // length)), ())
                bisect.insort(open_gaps, capacity)
                continue
            gap = open_gaps[i]
            room = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], open_gaps[i]
            each = min(gap // length, max(1, count // room.count))
            run = min(room.count, count // each)
            for number, lengths in ((run, (*room.lengths, *[length] * each)), (room.count - run, room.lengths)):
                if number:
                    free = capacity - sum(lengths)
                    if free not in gaps:
                        bisect.insort(open_gaps, free)
                    put(number, lengths)
            count -= run * each
    return [s for free in sorted(gaps) for s in gaps[free] if s.lengths]


def _places(sequences: list[Sequences]) -> pd.DataFrame:
    """For each length, from which rank on pieces go to which sequences, and where in them."""
    rank: Counter = Counter()
    rows, first = [], 0
    for s in sequences:
        offset = 0
        for length in s.lengths:
            rows.append((length, rank[length], first, offset))
            rank[length] += s.count
            offset += length
        first += s.count
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"], ignore_index=True)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset): where each document's tokens go.

    A document is its text's ids by the ``tokenizer`` file and the id ``end``. One of more than
    ``capacity`` ids is cut into pieces of that many, the first of what is left over. Null and empty
    texts are the end alone. A null id stays null; rows that share an id are packed each for itself.
    ``start`` counts the document's ids before the piece, ``ids_crc32`` is of its ids as little-endian
    unsigned 32-bit numbers. Other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    shared_dir(spark)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select(order_id(doc_id).alias("id"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    pieces = texts.mapInPandas(_pieces(definition, capacity, end), "id long, piece int, start long, length long, ids_crc32 long").checkpoint()
    # Ranks within a length: each length is spread over blocks, which then count on from one another.
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(blocks(spark))))
    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = counts.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n")).drop("n")
    ranked = (
        pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "block").orderBy("id", "piece", "ids_crc32")) - 1)
        .join(before, ["length", "block"]).withColumn("rank", F.col("rank") + F.col("before"))
    )
    lengths = counts.groupBy("length").agg(F.sum("n").alias("n")).toPandas()  # at most ``capacity`` rows
    places = _places(plan(dict(zip(lengths["length"].tolist(), lengths["n"].tolist(), strict=True)), capacity))
    keys = places["length"].to_numpy(np.int64) << 50 | places["rank"].to_numpy(np.int64)
    ranks, sequence, offset = (places[c].to_numpy(np.int64) for c in ("rank", "sequence", "offset"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rank = frame.pop("rank").to_numpy(np.int64)
            at = np.searchsorted(keys, frame["length"].to_numpy(np.int64) << 50 | rank, side="right") - 1
            yield frame.assign(sequence_id=sequence[at] + rank - ranks[at], offset=offset[at])

    found = ranked.select("id", "piece", "start", "length", "ids_crc32", "rank").mapInPandas(
        place, "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    return found.select(F.when(F.col("id") != (1 << 63) - 1, F.col("id")).alias(doc_id), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
