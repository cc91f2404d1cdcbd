"""Words, hashes and word windows of a text, as numpy arrays.

A word is a run of characters other than space and the ASCII controls 9 to
13, which is how ``bytes.split`` cuts UTF-8.  All hashes are 64-bit and
depend on nothing but the words, so every task of a job agrees on them.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8; none for a null text."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(32))) * _FACTORS[0]
    x = (x ^ (x >> np.uint64(29))) * _FACTORS[1]
    return x ^ (x >> np.uint64(32))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` neighbouring words, by start; empty
    when there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * _FACTORS[2] + hashes[k : k + n]
    return mix(out)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words at ``starts``."""
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + size, n), -1)
    return np.cumsum(edges[:-1]) > 0
