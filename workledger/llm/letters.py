"""Text as NumPy arrays: code points, letter runs and folded symbols."""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np

# Folded alphabet of 32 symbols: a-z, then these classes.
UPPER, OTHER_LETTER, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(26, 32)
SYMBOL_BITS = 5


def code_points(text: str) -> np.ndarray:
    """The code points of ``text``; lone surrogates are kept as they are."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


@lru_cache(maxsize=None)
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@lru_cache(maxsize=None)
def symbol_table() -> np.ndarray:
    """For every code point, its symbol in the folded alphabet."""

    def fold(c: int) -> int:
        char = chr(c)
        if "a" <= char <= "z":
            return c - ord("a")
        if char.isalpha():
            return UPPER if char.isupper() else OTHER_LETTER
        if char.isdigit():
            return DIGIT
        if char.isspace():
            return SPACE
        return PUNCTUATION if char in ".,;:'\"-?" else SYMBOL

    return np.fromiter(map(fold, range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)


def chunks_of(texts, limit: int = 1_000_000):
    """Split a list of texts into runs of about ``limit`` characters, so that the
    arrays made from one run stay small; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if run and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run
