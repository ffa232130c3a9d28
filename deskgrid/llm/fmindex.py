"""An FM-index over a sequence of small integers, searched for many phrases at once.

Symbols are stored as their Burrows-Wheeler transform in a wavelet matrix,
which counts any symbol before any row in one step per bit. A phrase is found
by searching it backwards; its places come from sampled suffix positions.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    width, n = 1, len(symbols)
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - width, 0)] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new
        if new[-1] == n - 1:
            return order
        width *= 2


class FMIndex:
    """``symbols`` are 1 or more; the index adds the end mark 0."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0)
        suffixes = suffix_array(symbols)
        self.bwt = symbols[suffixes - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.sampled = suffixes % SAMPLE == 0
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.positions = suffixes[self.sampled]
        self.levels = []
        row = self.bwt
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = row >> bit & 1
            self.levels.append((bit, int(len(row) - ones.sum()), np.concatenate([[0], np.cumsum(ones)])))
            row = np.concatenate([row[ones == 0], row[ones == 1]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands in the transform before its ``row``."""
        low, high = np.zeros_like(row), row
        for bit, zeros, ones in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of rows whose suffixes begin with each phrase.

        ``phrases`` has one row per phrase, filled up on the left with zeros.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.bwt), np.int64)
        known = np.where(phrases < len(self.before) - 1, phrases, 0)
        high[(known != phrases).any(axis=1)] = 0
        for symbol in known.T[::-1]:
            live = np.flatnonzero((symbol > 0) & (low < high))
            s = symbol[live]
            low[live] = self.before[s] + self.rank(s, low[live])
            high[live] = self.before[s] + self.rank(s, high[live])
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each row, by stepping back to the nearest sampled one."""
        out, at, steps = np.empty(len(rows), np.int64), rows.copy(), 0
        todo = np.arange(len(rows))
        while len(todo):
            here = self.sampled[at]
            out[todo[here]] = self.positions[self.sample_rank[at[here]]] + steps
            todo, at = todo[~here], at[~here]
            symbol = self.bwt[at]
            at = self.before[symbol] + self.rank(symbol, at)
            steps += 1
        return out
