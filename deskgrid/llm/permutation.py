"""A keyed permutation of 0..n-1 that needs no table and no shuffle."""

from __future__ import annotations

import numpy as np

ROUNDS = 6


def _mix(value: np.ndarray, key: int) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of SplitMix64)."""
    value = value + np.uint64(key)
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where each of ``numbers`` (below ``size``) goes; every place is taken once.

    A Feistel network permutes the smallest range of an even number of bits
    that holds ``size``; a result outside is permuted again until it is inside.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [(key * 0x9E3779B97F4A7C15 + i * 0xD1B54A32D192ED03) % 2**64 for i in range(1, ROUNDS + 1)]
    out = np.asarray(numbers, np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for round_key in keys:
            left, right = right, left ^ (_mix(right, round_key) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)
