"""Suffix dedup: remove bytes of long strings that already start earlier in the corpus."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.repeats import Windows, repeated
from fleetlens.llm.symbols import byte_symbols
from fleetlens.llm.tables import restored


def _finish(texts: list[bytes], marked: list[np.ndarray]) -> pd.DataFrame:
    rows = []
    for text, gone in zip(texts, marked, strict=True):
        removed = int(gone.sum())
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if removed else text
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0]) if removed else 0
        rows.append((kept, len(gone), removed, spans))
    return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes that are left, in place of each text, and ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a document
    with a smaller id, or further left in the same one. Overlaps count. Null and empty texts give
    no bytes and zeros; rows that share an id and a text don't remove each other's bytes; a null id
    comes after all others. Columns of ``docs`` named like the new ones are replaced.
    """
    gram = max(1, min(20, length // 4))
    found = repeated(docs, doc_id, text, Windows(byte_symbols, length, gram, within=True), _finish, "kept binary, n_bytes long, n_removed long, n_spans long")
    return restored(found, docs, text, {c: F.col(c) for c in ("kept", "n_bytes", "n_removed", "n_spans")})


def repeated_strings(spark, sf_dir: str) -> DataFrame:
    """For each document, how many bytes stand in strings of 100 bytes that start earlier in the corpus, and what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
