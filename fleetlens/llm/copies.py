"""Exact copies of documents, found by progressive refinement.

Texts can only be equal if they are equally long, and then only if they start alike. So lengths are
compared first, then a hash of the first characters of texts whose length repeats, and only texts
that still have a partner are hashed as a whole. What repeats is passed from step to step as a bit
map of fixed size: two keys may share a bit, which costs a hash but changes no result. Texts
themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that the second step hashes, and bits of a map: 2**27 take 16 MB.
PREFIX, BITS = 256, 1 << 27
#: The largest groups are broadcast, so that their copies needn't meet in one task.
LARGEST = 1000


def _slot(key: list[Column]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BITS))


def _repeated(rows: DataFrame, key: list[Column]) -> DataFrame:
    """(bucket, bits): the bit map of keys that more than one row has; at most BITS / 32768 rows."""
    many = rows.groupBy(_slot(key).alias("slot")).agg(F.count("*").alias("n")).where("n > 1")
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    return many.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(bits)


def _marked(rows: DataFrame, key: list[Column], repeated: DataFrame, mark: str) -> DataFrame:
    """``rows`` with the column ``mark``: whether the key's bit is set."""
    known = repeated.select(F.col("bucket").alias(f"{mark} bucket"), F.col("bits").alias(f"{mark} bits"))
    at = F.bitmap_bit_position(_slot(key))
    byte = F.conv(F.hex(F.substring(F.col(f"{mark} bits"), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(known), F.bitmap_bucket_number(_slot(key)) == F.col(f"{mark} bucket"), "left")
    return found.withColumn(mark, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop(*known.columns)


def with_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept``: of equal texts the row with the largest id stays.

    Texts are equal when they are identical, code point by code point; a null text counts as empty.
    Rows without an id stay only if no row of their group has one. Rows that share both text and id
    stay or go together, and each counts in ``group_size``. Columns of ``docs`` with these three
    names are replaced.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    own, body = F.col(f"`{doc_id}`"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    prefix = "copies"  # of the working columns; longer than the name of any column of the documents
    while any(c.startswith(prefix) for c in docs.columns):
        prefix += "_"
    length, start = [F.octet_length(body)], [F.octet_length(body), F.left(body, F.lit(PREFIX))]
    same_length, same_start, digest = f"{prefix} length", f"{prefix} start", f"{prefix} digest"

    lengths = _repeated(docs, length)
    starts = _repeated(_marked(docs, length, lengths, same_length).where(F.col(f"`{same_length}`")), start)
    marked = _marked(docs, start, starts, same_start)
    hashed = marked.withColumn(digest, F.when(F.col(f"`{same_start}`"), F.sha2(body, 256))).drop(same_start)

    groups = (
        hashed.where(F.col(f"`{digest}`").isNotNull()).groupBy(F.col(f"`{digest}`").alias("digest"))
        .agg(F.max(own).alias("largest"), F.count("*").alias("size")).where("size > 1")
    )
    top = groups.orderBy(F.desc("size")).limit(LARGEST).select(*[F.col(c).alias(f"{prefix} top {c}") for c in groups.columns])
    rest = groups.select(*[F.col(c).alias(f"{prefix} {c} of rest") for c in groups.columns])
    col = lambda name: F.col(f"`{prefix} {name}`")
    # Rows that need no partner any more are spread by a key of their own.
    alone = F.concat_ws(" ", F.lit("alone"), own.cast("string"), F.xxhash64(F.left(body, F.lit(PREFIX))).cast("string"))
    key = F.when(col("top size").isNull() & col("digest").isNotNull(), col("digest")).otherwise(F.col(f"`{prefix} alone`"))
    found = (
        hashed.withColumn(f"{prefix} alone", alone)
        .join(F.broadcast(top), col("digest") == col("top digest"), "left").withColumn(f"{prefix} key", key)
        .join(rest, col("key") == col("digest of rest"), "left")
    )
    size = F.coalesce(col("top size"), col("size of rest"), F.lit(1).cast("long"))
    keep = F.when(size > 1, F.coalesce(col("top largest"), col("largest of rest"))).otherwise(own)
    return found.select(
        *[F.col(f"`{c}`") for c in docs.columns], keep.alias("keep_id"), size.alias("group_size"), own.eqNullSafe(keep).alias("kept"))


def repeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, and the text's SHA-256."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", digest)
    return with_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
