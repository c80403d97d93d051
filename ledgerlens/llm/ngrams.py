"""Character n-grams of whole texts, hashed to a fixed number of buckets."""

from __future__ import annotations

import numpy as np

# An odd multiplier spreads consecutive code points over all 32 bits; the upper
# bits of the product are the best mixed.
MULTIPLIER = np.uint32(0x9E3779B1)


def hashed_ngrams(text: str, length: int, bits: int) -> np.ndarray:
    """The bucket of every run of ``length`` characters; empty for shorter texts."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(points) - length + 1
    if n <= 0:
        return np.empty(0, np.uint32)
    mixed = points[:n] * MULTIPLIER
    for i in range(1, length):
        mixed ^= points[i : i + n]
        mixed *= MULTIPLIER
        mixed ^= mixed >> np.uint32(15)
    mixed *= MULTIPLIER
    return mixed >> np.uint32(32 - bits)
