"""What the operators on documents share: unique column names, and columns that travel along unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for a null id: after all others.
LAST_ID = (1 << 63) - 1


def blocks(spark: SparkSession) -> int:
    """Into how many parts documents are dealt: as many as the session's shuffles have."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def order_id(doc_id: str) -> Column:
    """The id by which documents are ordered; a null one comes last."""
    return F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(LAST_ID))


def rest(docs: DataFrame, text: str) -> Column:
    """Every column but the text as one JSON string, so that Python code can pass on any type unharmed."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]))


def restored(frame: DataFrame, docs: DataFrame, text: str, new: dict[str, Column], rest: str = "rest") -> DataFrame:
    """The columns of ``docs`` in their order, taken from what ``rest`` packed, with those of ``new`` put in or added.

    The text stays only if ``new`` has it.
    """
    kept = T.StructType([f for f in docs.schema.fields if f.name != text])
    row = frame.withColumn(rest, F.from_json(rest, kept))
    names = [*[c for c in docs.columns if c != text or c in new], *[c for c in new if c not in docs.columns]]
    return row.select(*[new[c].alias(c) if c in new else F.col(rest)[c].alias(c) for c in names])
