"""Byte-level merge (BPE) tokenizers from their JSON definition, encoded by tiktoken.

tiktoken gives the same ids as the tokenizers library in a fifth of the time. That holds for
definitions whose merges are numbered in the order in which they apply and that split text by the
usual byte-level pattern; :class:`ByteLevel` checks both and falls back to the tokenizers library
where they don't hold, for texts with special tokens, and for runs of white space beyond tiktoken's
reach.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np

#: How byte-level tokenizers split text into words before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A blank between two words: no token reaches over its left side.
_BETWEEN = re.compile(r"(?<=\w) (?=\w)")
#: Characters after which a long text is cut at the next such blank.
PART = 1 << 18


def parts(text: str) -> Iterator[str]:
    """The text in parts that can be tokenized each for itself; all but the first begin with a blank."""
    start = 0
    while len(text) - start > PART:
        cut = _BETWEEN.search(text, start + PART)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _bytes_by_sign() -> dict[str, int]:
    """The sign that stands for each byte: itself if it is visible, else the next free one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """``special`` tells whether the definition's special tokens are found in texts, or are ordinary text."""

    def __init__(self, definition: str, special: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        import tiktoken

        self.definition, self.as_special = definition, special
        parsed = json.loads(definition)
        numbers = {t["content"]: t["id"] for t in parsed.get("added_tokens", ())}
        added = set(numbers)
        self.special = re.compile("|".join(map(re.escape, added)) if special and added else "(?!)")
        signs, vocabulary = _bytes_by_sign(), parsed["model"]["vocab"]
        #: The bytes of each id.
        self.pieces = [b""] * (max([*vocabulary.values(), *numbers.values()]) + 1)
        for piece, i in (vocabulary | numbers).items():
            self.pieces[i] = piece.encode() if piece in added else bytes(signs[c] for c in piece)
        merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in parsed["model"]["merges"]]
        ids = [vocabulary[m] for m in merges]
        split = parsed.get("pre_tokenizer") or {}
        plain = parsed.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        self.fast = None
        if plain and ids == sorted(ids) and not parsed["model"].get("ignore_merges"):
            ranks = {self.pieces[i]: i for p, i in vocabulary.items() if p not in added}
            self.fast = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def slow(self):
        """The tokenizers library's own encoder. Few texts need it, and it takes much memory, so it is made at the first of them."""
        from tokenizers import Tokenizer

        slow = Tokenizer.from_str(self.definition)
        slow.encode_special_tokens = not self.as_special
        return slow

    def encode(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit numbers."""
        if self.fast is None or self.special.search(text):
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)
        found = []
        for part in parts(text):
            try:
                found.append(self.fast.encode_to_numpy(part))
            except ValueError:  # a run of white space too long for its pattern
                found.append(np.array(self.slow.encode(part, add_special_tokens=False).ids, np.uint32))
        return np.concatenate(found).astype(np.uint32) if len(found) > 1 else found[0].astype(np.uint32)
