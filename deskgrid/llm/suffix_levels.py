"""A family of suffix indexes that grows batch by batch.

Each batch of strings gets an index of its own, which is scanned against all
levels for long matches and then becomes the newest level. While the two
newest levels are of similar size they merge, so there are logarithmically
many and each suffix is merged logarithmically often.

Suffixes are sorted by a hash of their first bytes rather than by these bytes,
as numbers sort many times faster. Wherever hashes are equal, the bytes are
compared.
"""

from __future__ import annotations

import numpy as np

from deskgrid.llm.minimisers import grams, scrambled


class Collision(Exception):
    """Two different windows have the same hash; another seed will tell them apart."""


class Level:
    """Suffixes of ``text``, in the order of the hashes of their windows."""

    def __init__(self, text: np.ndarray, places: np.ndarray, hashes: np.ndarray):
        self.text, self.places, self.hashes = text, places, hashes

    def merged(self, other: Level) -> Level:
        """Both levels' suffixes; a stable sort merges the two ordered runs."""
        hashes = np.concatenate([self.hashes, other.hashes])
        order = np.argsort(hashes, kind="stable")
        places = np.concatenate([self.places, other.places + len(self.text)])[order]
        return Level(np.concatenate([self.text, other.text]), places, hashes[order])


class SuffixLevels:
    def __init__(self, window: int, seed: int = 0):
        self.window, self.seed = window, seed
        self.levels: list[Level] = []
        self.of_byte = scrambled(np.arange(256, dtype=np.uint64) + np.uint64(256 * seed + 1))

    def hashes(self, text: np.ndarray) -> np.ndarray:
        """A hash of the window at each place of ``text``."""
        return grams(self.of_byte[text], self.window)

    def check(self, text: np.ndarray, places: np.ndarray, other: np.ndarray, others: np.ndarray) -> None:
        """Compare windows whose hashes are equal, pair by pair."""
        windows = lambda data, at: np.lib.stride_tricks.sliding_window_view(data, self.window)[at]
        if len(places) and not np.array_equal(windows(text, places), windows(other, others)):
            raise Collision

    def add(self, text: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each suffix of a new batch, whether its first ``window`` bytes came before.

        ``places`` are in the order in which the suffixes count as earlier;
        each has ``window`` bytes in ``text``.
        """
        hashes = self.hashes(text)[places]
        order = np.argsort(hashes, kind="stable")
        hashes, ordered = hashes[order], places[order]
        known = np.concatenate([[False], hashes[1:] == hashes[:-1]])
        again = np.flatnonzero(known)
        self.check(text, ordered[again], text, ordered[again - 1])
        for level in self.levels:
            at = np.minimum(np.searchsorted(level.hashes, hashes), len(level.hashes) - 1)
            met = np.flatnonzero(level.hashes[at] == hashes)
            self.check(text, ordered[met], level.text, level.places[at[met]])
            known[met] = True
        if not known.all():
            self.levels.append(Level(text, ordered[~known], hashes[~known]))
        while len(self.levels) > 1 and len(self.levels[-2].places) < 2 * len(self.levels[-1].places):
            newest = self.levels.pop()
            self.levels.append(self.levels.pop().merged(newest))
        out = np.zeros(len(places), bool)
        out[order] = known
        return out
