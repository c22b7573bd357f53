"""A keyed bijection of the numbers below any size, computed number by number."""

from __future__ import annotations

import numpy as np

from lobbylens.llm.textbytes import mixed

ROUNDS = 4


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where each of ``numbers`` (all below ``size``) goes in the order that ``key`` gives.

    A Feistel network permutes the next power of four; a number that lands at ``size`` or beyond is put through it again
    until it comes to lie below, which keeps the map a bijection and takes fewer than four passes on average.
    """
    half = np.uint64(max(1, ((max(size, 1) - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mixed(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(key % (1 << 63)) * np.uint64(ROUNDS))
    out = np.asarray(numbers).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for own in keys:
            left, right = right, left ^ (mixed(right + own) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)
