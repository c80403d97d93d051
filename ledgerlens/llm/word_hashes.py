"""Hashes of all words of a text at once, in time proportional to its bytes."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIXER = np.uint64(0xD6E8FEB86659FD93)
SPACE = 32


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class _Powers:
    """Powers of the base and of its inverse, kept for the longest text so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            cls.up, cls.down = _powers(BASE, size), _powers(INVERSE, size)
        return cls.up, cls.down


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every bit spread over the word."""
    values = (values ^ (values >> np.uint64(32))) * MIXER
    return values ^ (values >> np.uint64(29))


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word of ``data``, whose words are separated by spaces alone."""
    letters = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(letters) + 2, bool)
    np.not_equal(letters, SPACE, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.reach(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(letters * up[: len(letters)], out=sums[1:])
    return starts, ends, mixed((sums[ends] - sums[starts]) * down[starts])


def phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` consecutive words; none if there are fewer."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    phrases = words[:n].copy()
    for i in range(1, length):
        phrases *= MIXER
        phrases += words[i : i + n]
    return mixed(phrases)
