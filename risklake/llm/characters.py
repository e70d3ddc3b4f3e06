"""Texts as arrays of folded characters, with the position of each in the text."""

from __future__ import annotations

from functools import lru_cache

import numpy as np


@lru_cache(maxsize=2)
def folded(digits: bool) -> np.ndarray:
    """For every code point: 16 bits that stand for its lower-case letter (or digit), 0 for all else."""
    table = np.zeros(0x110000, dtype=np.uint16)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha() or digits and char.isalnum():
            table[point] = ord(char.lower()[0]) % 65521 + 1
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)


def fold(text: str, digits: bool = False, before: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The text's letters, with one 0 for each gap between words, and their positions.

    ``before`` is what stood before the text, so that long texts can be folded in blocks.
    """
    marks = folded(digits)[code_points(text)]
    kept = marks != 0
    kept[1:] |= kept[:-1]
    if len(marks):
        kept[0] = kept[0] or before != 0
    at = np.flatnonzero(kept)
    return marks[at], at
