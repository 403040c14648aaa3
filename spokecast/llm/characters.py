"""Unicode character class lookup tables for vectorized text scanning."""

import sys
from functools import cache

import numpy as np
import regex


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text`` as an array."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def character_classes(*patterns: str) -> np.ndarray:
    """Map each code point to the 1-based index of the last pattern that matches it, or 0 if none does."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), np.uint8)
    for class_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(f"{pattern}+", all_chars):
            table[match.start() : match.end()] = class_id
    return table
