"""Sets of word runs (shingles) of a text as 64-bit hashes, and their MinHash signatures.

Words are runs of bytes other than space, tab and line breaks; A-Z count as a-z.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C13  # odd, so that it has an inverse


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte (one for both cases of a letter), powers of BASE, and their inverses."""
    value = mixed(np.arange(1, 257, dtype=np.uint64))
    value[65:91] = value[97:123]
    value[[32, *range(9, 14)]] = 0

    def powers(base: int) -> np.ndarray:
        return np.append(np.uint64(1), np.full(BLOCK_BYTES, base, dtype=np.uint64)).cumprod(dtype=np.uint64)

    return value, powers(BASE), powers(pow(BASE, -1, 1 << 64))


def word_hashes(data: bytes) -> np.ndarray:
    """The hash of each word: a polynomial over its bytes, taken from running sums over blocks.

    A word that goes on in the next block is carried there, so words may be of any length.
    """
    value, power, inverse = tables()
    parts, carried, length = [], 0, 0
    whole = np.frombuffer(data, dtype=np.uint8)
    for at in range(0, len(whole), BLOCK_BYTES):
        block = value[whole[at:at + BLOCK_BYTES]]
        edge = np.flatnonzero(np.diff((block != 0).view(np.int8), prepend=0, append=0))
        starts, ends = edge[::2], edge[1::2]
        sums = np.append(np.uint64(0), np.cumsum(block * power[:len(block)], dtype=np.uint64))
        found = (sums[ends] - sums[starts]) * inverse[starts]
        if length and block[0]:
            found[0] = (carried + pow(BASE, length, 1 << 64) * int(found[0])) & ((1 << 64) - 1)
        elif length:
            parts.append(np.array([carried], dtype=np.uint64))
        before, length = length if block[0] else 0, 0
        if block[-1] and at + BLOCK_BYTES < len(whole):
            carried, length = int(found[-1]), int(ends[-1] - starts[-1]) + (before if len(found) == 1 else 0)
            found = found[:-1]
        parts.append(found)
    return mixed(np.concatenate(parts)) if parts else np.zeros(0, dtype=np.uint64)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run as a whole."""
    words = word_hashes((text or "").encode("utf-8", "replace"))
    size = min(size, len(words))
    if not size:
        return words
    runs = words[:len(words) - size + 1].copy()
    for n in range(1, size):
        runs = mixed(runs) + words[n:len(words) - size + 1 + n]
    return np.unique(runs)


def signature(runs: np.ndarray, length: int) -> np.ndarray:
    """Circulant MinHash: a first permutation scatters the runs, a second one is shifted by one place
    for each coordinate, and each coordinate is the lowest value that it gives any of the runs."""
    scattered = (mixed(runs) >> np.uint64(32)).astype(np.uint32)
    shift = np.arange(length, dtype=np.uint32)[:, None]
    out = np.full(length, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(scattered), 512):
        x = scattered[at:at + 512] + shift
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        np.minimum(out, x.min(axis=1), out=out)
    return out


def bands(sig: np.ndarray, rows: int) -> np.ndarray:
    """One hash for every ``rows`` coordinates; equal only within the same band."""
    grid = sig.reshape(-1, rows).astype(np.uint64)
    key = np.arange(len(grid), dtype=np.uint64)
    for column in grid.T:
        key = mixed(key + np.uint64(1)) + column
    return mixed(key).view(np.int64)


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
    return 100 * shared >= percent * (len(a) + len(b) - shared)
