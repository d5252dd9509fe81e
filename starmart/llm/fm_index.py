"""An FM-index over integer codes, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

from starmart.llm.suffixes import SuffixArray


class WaveletTree:
    """Counts how often a code occurs before a position, one bit of the code at a time.

    Each level orders the codes by the bits above it and keeps running counts of
    the next bit.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self.bits = list(range(int(codes.max(initial=0)).bit_length()))[::-1]
        self.ones: list[np.ndarray] = []
        for bit in self.bits:
            is_one = (codes >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(is_one, dtype=np.int32)]))
            codes = np.concatenate([codes[is_one == 0], codes[is_one == 1]])

    def rank(self, codes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How many of the first ``before[i]`` entries equal ``codes[i]``."""
        start, stop = np.zeros(len(codes), np.int64), before
        for bit, ones in zip(self.bits, self.ones, strict=True):
            is_one = ((codes >> bit) & 1).astype(bool)
            zeros = len(ones) - 1 - int(ones[-1])
            start = np.where(is_one, zeros + ones[start], start - ones[start])
            stop = np.where(is_one, zeros + ones[stop], stop - ones[stop])
        return stop - start


class FMIndex:
    """Finds phrases of codes 1, 2, ... in an array whose code 0 separates texts."""

    def __init__(self, codes: np.ndarray, sample: int = 16) -> None:
        codes = np.concatenate([[0], codes])
        gap = codes == 0
        # Separators become different codes below all others, so no suffix runs past one.
        apart = np.where(gap, np.cumsum(gap), codes + int(gap.sum()))
        order = SuffixArray(apart, np.full(len(codes), len(codes))).order
        self.last = codes[order - 1]
        self.tree = WaveletTree(self.last)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        # Suffix positions are kept at regular steps and after separators, where walks end.
        sampled = (order % sample == 0) | (self.last == 0)
        self.sampled = sampled
        self.place = np.cumsum(sampled) - 1
        self.positions = order[sampled] - 1

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range of each row of ``phrases``, read backwards from its last code."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        most = len(self.first) - 2
        for back in range(1, int(lengths.max(initial=0)) + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            code = phrases[live, lengths[live] - back]
            known = code <= most
            high[live[~known]] = low[live[~known]]
            live, code = live[known], code[known]
            low[live] = self.first[code] + self.tree.rank(code, low[live])
            high[live] = self.first[code] + self.tree.rank(code, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of some rows start, by walking back to a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        live = np.flatnonzero(~self.sampled[rows])
        while live.size:
            code = self.last[rows[live]]
            rows[live] = self.first[code] + self.tree.rank(code, rows[live])
            steps[live] += 1
            live = live[~self.sampled[rows[live]]]
        return self.positions[self.place[rows]] + steps
