"""Substring dedup: remove word passages that an earlier document already holds.

The suffixes of all word sequences are split by prefixes of two lengths, a short gram and the
whole window, as ``repeats`` describes. An inner node of the suffix tree at the window's depth
is a repeated passage; all documents under it but that of the smallest id lose its words.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.repeats import Windows, repeated
from fleetlens.llm.symbols import word_symbols
from fleetlens.llm.tables import restored

#: Bytes of text that a task holds at a time, with what is left of them.
BLOCK_BYTES = 1 << 22
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _finish(spacing: bool):
    def of(texts: list[bytes], marked: list[np.ndarray]) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, marked, strict=True):
            removed = int(gone.sum())
            if removed == len(gone) > 0:
                text = b""
            elif removed:
                text = b" ".join(w for w, g in zip(_WORD.findall(text), gone.tolist(), strict=True) if not g)
            elif not spacing:
                text = b" ".join(_WORD.findall(text))
            rows.append((text.decode("utf-8", "surrogatepass"), len(gone), removed))
        return pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])

    return of


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13, spacing: bool = False) -> DataFrame:
    """``docs`` with the words that are left of each text, joined by blanks, and the columns ``n_words`` and ``n_removed``.

    A word goes if it lies in ``window`` consecutive words that also occur in a document with a
    smaller id. Texts are judged as they came, not by what is left of them. With ``spacing``, texts
    that lose nothing keep their white space. Null and empty texts
    give an empty text and zeros; rows that share an id don't remove each other's words; a null id
    comes after all others. Columns of ``docs`` named like the new ones are replaced.
    """
    gram = max(1, min(5, window // 2))
    found = repeated(docs, doc_id, text, Windows(word_symbols, window, gram, False, BLOCK_BYTES), _finish(spacing), "kept string, n_words long, n_removed long")
    return restored(found, docs, text, {text: F.col("kept"), "n_words": F.col("n_words"), "n_removed": F.col("n_removed")})


def repeated_passages(spark, sf_dir: str) -> DataFrame:
    """For each document, how many words stand in passages of 13 words that an earlier document holds, and what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
