"""Suffix arrays by prefix doubling and common-prefix lengths, over integer codes."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """The sorted suffixes of integer codes.

    ``end[i]`` is where the suffix at ``i`` stops, so several texts can be
    sorted at once. Codes must keep the suffixes of different texts apart:
    either no code occurs in two texts, or the texts end in separators that
    occur once.
    """

    def __init__(self, codes: np.ndarray, end: np.ndarray) -> None:
        n = len(codes)
        self.end = end
        # levels[k] ranks the suffixes by their first 2**k codes. Equal ranks are equal
        # codes; a rank is 1 + the place of its first suffix, so ranks of unique suffixes
        # are final and only the others are sorted again.
        active = np.argsort(codes, kind="stable")
        starts = self._first_of_runs(codes[active])
        rank = np.empty(n, np.int64)
        rank[active] = starts + 1
        self.levels = [rank]
        active = active[self._repeated(starts)]
        step = 1
        while active.size:
            after = active + step
            second = np.where(after < end[active], rank[np.minimum(after, n - 1)], 0)
            key = rank[active] * (n + 1) + second
            order = np.argsort(key, kind="stable")
            active, key = active[order], key[order]
            old = rank[active]
            starts = self._first_of_runs(key)
            rank = rank.copy()
            rank[active] = old + starts - self._first_of_runs(old)
            self.levels.append(rank)
            active = active[self._repeated(starts)]
            step *= 2
        self.order = np.empty(n, np.int64)
        self.order[rank - 1] = np.arange(n)

    @staticmethod
    def _first_of_runs(values: np.ndarray) -> np.ndarray:
        """For each entry of a sorted array, the index of the first equal entry."""
        at = np.arange(len(values))
        if len(at):
            at[1:][values[1:] == values[:-1]] = 0
        return np.maximum.accumulate(at)

    @staticmethod
    def _repeated(starts: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros(0, bool)
        return np.bincount(starts, minlength=len(starts))[starts] > 1

    def common_prefixes(self) -> np.ndarray:
        """How many codes each sorted suffix shares with the one before it (0 for the first)."""
        n = len(self.order)
        shared = np.zeros(n, np.int64)
        if n < 2:
            return shared
        at = 1 + np.flatnonzero(self.levels[0][self.order[1:]] == self.levels[0][self.order[:-1]])
        one, other = self.order[at - 1], self.order[at]
        length = np.zeros(len(at), np.int64)
        for k in reversed(range(len(self.levels))):
            a, b = one + length, other + length
            inside = (a < self.end[one]) & (b < self.end[other])
            level = self.levels[k]
            equal = inside & (level[np.minimum(a, n - 1)] == level[np.minimum(b, n - 1)])
            length += equal.astype(np.int64) << k
        shared[at] = length
        return shared

    def longest_repeats(self) -> np.ndarray:
        """For each position, the longest run of codes from it that also starts elsewhere."""
        shared = self.common_prefixes()
        longest = np.empty(len(shared), np.int64)
        longest[self.order] = np.maximum(shared, np.append(shared[1:], 0))
        return longest
