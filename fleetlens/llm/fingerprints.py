"""Document fingerprints from prefix polynomial hashes.

A text's *prefix array* holds the polynomial hash of each of its prefixes modulo two primes. It
answers whether any two spans are equal in constant time, and a binary search over it finds how far
two texts agree. A fingerprint keeps of that array what is needed to compare texts without them:

* the text's length and hash;
* the hashes of prefixes whose lengths grow by a fourth root of two, in which the same binary search
  finds how long two texts agree from the start;
* for 64 classes of hashes, the smallest hash of a span of 24 characters. Texts that share spans,
  wherever they stand, agree in as large a share of the classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from fleetlens.llm.tables import blocks, order_id

U64 = np.uint64
#: (prime, base) pairs; products of two residues fit in 64 bits.
MODULI = ((2147483647, 911382323), (2147483629, 972663749))
SPAN = 24
CLASSES = 64
GRID = np.unique(np.round(16 * 2 ** (np.arange(4 * 27) / 4)).astype(np.int64))
_powers: dict[tuple[int, int], np.ndarray] = {}


def _power(prime: int, base: int, n: int) -> np.ndarray:
    have = _powers.get((prime, base), np.ones(1, U64))
    while len(have) < n:
        have = np.concatenate((have, have * U64(pow(base, len(have), prime)) % U64(prime)))
    if len(have) <= 1 << 22:
        _powers[prime, base] = have
    return have[:n]


class PrefixHashes:
    """The hash of every prefix of a text, by code points."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(U64) + U64(1)
        self.n = len(codes)
        self.sums = []
        for prime, base in MODULI:
            total = np.zeros(self.n + 1, U64)
            np.cumsum(codes * _power(prime, base, self.n) % U64(prime), out=total[1:])
            self.sums.append(total % U64(prime))

    def _span(self, which: int, start: int, end: int) -> int:
        return int(self.sums[which][end]) - int(self.sums[which][start])

    def equal(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether ``length`` characters from ``start`` equal those of the other text from ``other_start``."""
        shift = other_start - start
        for i, (prime, base) in enumerate(MODULI):
            a, b = self._span(i, start, start + length), other._span(i, other_start, other_start + length)
            a, b = (a * pow(base, shift, prime), b) if shift >= 0 else (a, b * pow(base, -shift, prime))
            if (a - b) % prime:
                return False
        return True

    def extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters the two texts have in common from the two places on."""
        low, high = 0, min(self.n - start, other.n - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.equal(start, other, other_start, middle) else (low, middle - 1)
        return low


def fingerprint(text: str | None) -> str:
    """A text's fingerprint; a null is an empty text. Equal texts have equal fingerprints."""
    hashes = PrefixHashes(text or "")
    n = hashes.n
    whole = "".join(f"{int(total[n]):08x}" for total in hashes.sums)
    prefixes = hashes.sums[0][GRID[GRID <= n]].astype(">u4").tobytes().hex()
    spans = _placed(hashes)
    key = np.sort((spans & U64(CLASSES - 1)) << U64(56) | (spans >> U64(8)) & U64((1 << 56) - 1))
    at = np.searchsorted(key, np.arange(CLASSES, dtype=U64) << U64(56))
    least = np.full(CLASSES, 0xFFFF, np.uint16)
    some = at < len(key)
    some[some] = key[at[some]] >> U64(56) == np.flatnonzero(some).astype(U64)
    least[some] = (key[at[some]] * U64(0x9E3779B97F4A7C15) >> U64(48)) % U64(0xFFFF)
    return f"{n:x}.{whole}.{prefixes}.{least.astype('>u2').tobytes().hex()}"


def _placed(hashes: PrefixHashes) -> np.ndarray:
    """The hashes of all spans of ``SPAN`` characters, or of the whole text if it is shorter, without their places."""
    length = min(SPAN, hashes.n)
    if not length:
        return np.zeros(0, U64)
    out = np.zeros(hashes.n - length + 1, U64)
    for (prime, base), total in zip(MODULI, hashes.sums, strict=True):
        span = (total[length:] + U64(prime) - total[:-length]) % U64(prime)
        out = (out << U64(31)) ^ (span * _power(prime, pow(base, -1, prime), len(span)) % U64(prime))
    out ^= out >> U64(29)
    out *= U64(0xBF58476D1CE4E5B9)
    return out ^ (out >> U64(32))


def likeness(one: str, two: str) -> float:
    """From 0 to 1, how much of two texts agrees, by their fingerprints alone; 1 for equal texts."""
    if one == two:
        return 1.0
    (n_a, _, grid_a, spans_a), (n_b, _, grid_b, spans_b) = one.split("."), two.split(".")
    low, high = 0, min(len(grid_a), len(grid_b)) // 8
    while low < high:  # prefixes agree up to some length, and no longer ones do
        middle = (low + high + 1) // 2
        same = grid_a[8 * middle - 8 : 8 * middle] == grid_b[8 * middle - 8 : 8 * middle]
        low, high = (middle, high) if same else (low, middle - 1)
    common = int(GRID[low - 1]) / max(int(n_a, 16), int(n_b, 16)) if low else 0.0
    a, b = (np.frombuffer(bytes.fromhex(x), ">u2") for x in (spans_a, spans_b))
    filled = (a != 0xFFFF) | (b != 0xFFFF)
    alike = float(((a == b) & filled).sum() / max(1, filled.sum()))
    return min(1.0, max(common, 2 * alike / (1 + alike)))  # of Jaccard similarity, the share in common


def with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, text, next_text): each text and that of the next smaller id; after the smallest comes the largest.

    Ids are cut into as many ranges as shuffles have partitions, by quantiles. The largest of each
    range is also sent to the range above it, so each text moves once and ranges need no order
    among machines. A null id is the largest; rows that share an id follow each other by their texts.
    """
    spark: SparkSession = docs.sparkSession
    parts = blocks(spark)
    rows = docs.select(order_id(doc_id).alias("id"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    cuts = rows.select(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    bounds = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf(IntegerType())
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64), side="left").astype(np.int32))

    tops = rows.select("id").groupBy(block_of("id").alias("block")).agg(F.max("id").alias("id")).orderBy("block").toPandas()
    top, filled = tops["id"].to_numpy(np.int64), tops["block"].to_numpy(np.int32)

    @F.pandas_udf(ArrayType(IntegerType()))
    def targets(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(top, ids.to_numpy(np.int64), side="left")
        return pd.Series([[int(filled[i]), int(filled[(i + 1) % len(filled)])] if x == top[i] else [int(filled[i])] for i, x in zip(own, ids, strict=True)])

    dealt = rows.select(F.posexplode(targets("id")).alias("guest", "block"), "id", "text")
    ordered = dealt.repartition(parts, "block").sortWithinPartitions("block", "guest", F.desc("id"), "text")

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for frame in frames:
            frame = frame if last is None else pd.concat([last, frame], ignore_index=True)
            last = frame.iloc[-1:]
            here = (frame["guest"].to_numpy()[:-1] == 0) & (frame["block"].to_numpy()[:-1] == frame["block"].to_numpy()[1:])
            yield pd.DataFrame({"id": frame["id"].to_numpy()[:-1][here], "text": frame["text"].to_numpy()[:-1][here], "next_text": frame["text"].to_numpy()[1:][here]})

    return ordered.select("guest", "block", "id", "text").mapInPandas(pairs, "id long, text string, next_text string")


def _compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known: tuple[str, str] | None = None  # the next document is mostly the next row
    for frame in frames:
        out = []
        for doc_id, text, after in zip(frame["id"], frame["text"], frame["next_text"], strict=True):
            own = known[1] if known and known[0] == text else fingerprint(text)
            known = (after, fingerprint(after))
            half = len(text) // 2
            edited = text[: len(text) - half] + after[:half]
            new = fingerprint(edited)
            digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
            out.append((doc_id, len(text), digest, own, new, likeness(own, new), likeness(own, known[1])))
        yield pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def with_fingerprints(docs: DataFrame, text: str = "text", column: str = "fingerprint") -> DataFrame:
    """``docs`` with each text's fingerprint; a column of that name is replaced. Null texts count as empty."""
    of = F.pandas_udf(lambda texts: texts.map(fingerprint), "string")
    return docs.withColumn(column, of(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))))


def fingerprints_after_edit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint, and how near it stays when the text's second half is replaced by the start of another."""
    return with_next(spark.read.parquet(f"{sf_dir}/documents.parquet")).mapInPandas(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
