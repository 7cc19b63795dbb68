"""Texts as number arrays: word and byte codes, and the hash of any span of them, by numpy.

The operators that look for repeated passages work on *symbols*: the bytes of a text, or one
64-bit code per word. Texts are handled a slice at a time, so that the arrays of a slice stay
small whatever the size of a Spark batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

U64 = np.uint64
#: Odd multiplier of the span hashes and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_TABLE = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=U64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; up to four million entries are kept for reuse."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(1 << 16, 1 << max(0, n - 1).bit_length())
        have = np.full(size, base, U64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if size <= 1 << 22:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(29))


class Spans:
    """Prefix sums of symbols times powers of ``BASE``: the hash of any span in constant time.

    Modulo 2**64 equal hashes of different spans can be constructed for spans of thousands of
    symbols; use this for shorter ones only.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.total = np.zeros(len(symbols) + 1, U64)
        np.cumsum(symbols * powers(BASE, len(symbols)), out=self.total[1:])
        self.inverse = powers(INVERSE, len(symbols) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.inverse[starts] + (ends - starts).astype(U64))

    def each(self, n: int) -> np.ndarray:
        """The hash of every ``n`` consecutive symbols."""
        if len(self.total) <= n:
            return np.zeros(0, U64)
        return mix((self.total[n:] - self.total[:-n]) * self.inverse[: len(self.total) - n] + U64(n))


def encoded(text: object) -> bytes:
    """A text's UTF-8 bytes; a null is an empty text."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def slices(texts: pd.Series, size: int = 1 << 18) -> Iterator[tuple[int, list[bytes]]]:
    """The UTF-8 texts in runs of about ``size`` bytes, each with the index of its first text."""
    first, run, total = 0, [], 0
    for i, text in enumerate(texts):
        run.append(encoded(text))
        total += len(run[-1])
        if total >= size:
            yield first, run
            first, run, total = i + 1, [], 0
    if run:
        yield first, run


def byte_symbols(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit code for each byte of the joined texts; the offsets at which texts begin, and the end."""
    data = np.frombuffer(b"".join(run), np.uint8)
    return _TABLE[data], np.concatenate(([0], np.cumsum([len(x) for x in run]))).astype(np.int64)


def word_symbols(run: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each word of the joined texts; the word offsets at which texts begin, and the end.

    A word is a longest run without blanks, tabs, line feeds, vertical tabs, form feeds and
    carriage returns; ``lower`` lower-cases A-Z first.
    """
    data = np.frombuffer(b" ".join(run) + b" ", np.uint8)
    if lower:
        data = _LOWER[data]
    space = np.concatenate(([True], _SPACE[data]))
    edge = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edge[0::2], edge[1::2]
    codes = Spans(_TABLE[data]).of(starts, ends)
    return codes, np.searchsorted(starts, np.concatenate(([0], np.cumsum([len(x) + 1 for x in run]))))


def pack(values: np.ndarray) -> bytes:
    """An array's bytes, all first bytes before all second ones, so that shuffle files compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def unpack_all(blobs: pd.Series, kind: type) -> np.ndarray:
    return np.concatenate([unpack(x, kind) for x in blobs]) if len(blobs) else np.zeros(0, kind)
