"""Texts as words that tokenizers treat each for itself, and numbers for distinct words."""

from __future__ import annotations

import re

#: Blanks at which texts are cut into words. The pattern begins with the blank itself, which is found faster.
_BLANK = re.compile(r" (?<=\S )(?=\S)")


def split(text: str) -> list[str]:
    """The words of a text; all white space but the blank before a word belongs to them."""
    words = text.split()
    return words if " ".join(words) == text else _BLANK.split(text)


class Index(dict):
    """Numbers for words in the order in which they come."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number
