"""Periodic runs: stretches of words that repeat themselves back to back.

A run of period p holds every block of its first words again p words later. At
each dyadic scale, texts are cut into blocks and every block is compared with all
places of the window that follows it: the sum of squared differences of the word
codes is zero where the block occurs. These sums come from a convolution in
integers modulo the prime 65537, whose number-theoretic transform is exact in
doubles. The distances found are then extended in both directions, word by word
in effect, by comparing hashes of whole stretches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import HashedWords, blocks, covered

#: Shorter runs are left alone, whatever their period.
MIN_RUN = 12
PRIME, GENERATOR = 65537, 3
#: Blocks of larger scales are cut to this many words, so that four of them fit a transform.
LONGEST_BLOCK = 1 << 14
#: Numbers in the arrays of one convolution, which bounds its memory.
AT_ONCE = 1 << 18
#: Modulus and bases of the hashes that compare stretches of words.
HASH_PRIME, BASES = 2147483647, (1103515245, 69069069)


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, as exact integers around zero; changes ``x``."""
    x -= np.rint(x * (1 / PRIME)) * PRIME
    return x


@cache
def _factors(n: int, inverse: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matrices of the two steps of a transform of size ``n``, and the factors between them."""
    rows = n if n <= 32 else 1 << (n.bit_length() // 2)
    root = pow(GENERATOR, (PRIME - 1) // n, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    power = np.array([pow(root, k, PRIME) for k in range(n)], float)

    def grid(a: int, b: int, step: int) -> np.ndarray:
        return _reduced(power[np.outer(np.arange(a), np.arange(b)) * step % n])

    first = grid(rows, rows, n // rows)
    if inverse:
        first = _reduced(first * pow(n, -1, PRIME))
    return first, grid(rows, n // rows, 1)[:, :, None], grid(n // rows, n // rows, rows)


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of every column; their length is a power of two to 65536."""
    first, between, second = _factors(len(x), inverse)
    rows, columns = len(first), len(second)
    x = _reduced(first @ x.reshape(rows, -1))
    if columns == 1:
        return x
    x = _reduced(x.reshape(rows, columns, -1) * between).transpose(1, 0, 2)
    return _reduced(second @ x.reshape(columns, -1)).reshape(rows * columns, -1)


class Stretches:
    """Compares stretches of words by two polynomial hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        value = (hashes % np.uint64(HASH_PRIME)).astype(np.int64)
        self.tables = []
        for base in BASES:
            power = np.ones(1, np.int64)
            while len(power) <= len(value):
                power = np.concatenate([power, power * pow(base, len(power), HASH_PRIME) % HASH_PRIME])
            power = power[:len(value) + 1].astype(np.int32)
            total = np.concatenate([[0], np.cumsum(value * power[:-1] % HASH_PRIME)])
            self.tables.append((power, total))

    def equal(self, one: np.ndarray, distance: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether ``length`` words from ``one`` on occur again ``distance`` words later."""
        same = np.ones(len(one), bool)
        for power, total in self.tables:
            here = (total[one + length] - total[one]) % HASH_PRIME * power[distance]
            there = total[one + distance + length] - total[one + distance]
            same &= (there - here) % HASH_PRIME == 0
        return same

    def extent(self, one: np.ndarray, distance: np.ndarray, most: np.ndarray, sign: int) -> np.ndarray:
        """How many words after (sign 1) or before (-1) ``one`` equal those ``distance`` later."""
        found = np.zeros(len(one), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            try_ = np.flatnonzero(found + (1 << bit) <= most)
            at = one[try_] + sign * found[try_] - (1 << bit if sign < 0 else 0)
            found[try_] += self.equal(at, distance[try_], 1 << bit) << bit
        return found


def _occurrences(codes: np.ndarray, energy: np.ndarray, starts: np.ndarray, size: int, first: int,
                 many: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances from ``first`` on, below ``many`` more, at which coded blocks occur again."""
    def columns(values: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        return np.array(sliding_window_view(values, length)[at].T, float, order="C")

    window = transform(columns(codes, starts + first, 4 * size))
    block = np.zeros(window.shape)
    block[-np.arange(size)] = columns(codes, starts, size)
    products = transform(_reduced(window * transform(block)), inverse=True)[:many]
    difference = columns(energy, starts + first, many)
    difference += energy[starts]
    difference -= 2 * products
    lag, which = np.nonzero(_reduced(difference) == 0)
    return first + lag, which


def _known(found: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The period and the end of the longest known run around each block's first word."""
    period, end = np.ones(len(starts), np.int64), np.zeros(len(starts), np.int64)
    found = found[np.argsort(found[:, 1] - found[:, 0], kind="stable")]
    for a, b, s, e, p in zip(*np.searchsorted(starts, found[:, :2].T), *found.T, strict=True):
        period[a:b], end[a:b] = p, e
    return period, end


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Each stretch (start, end, period) once, with its smallest period, in order."""
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def periodic_runs(words: HashedWords) -> np.ndarray:
    """All runs of all texts as rows (start, end, period), numbered over the words of all texts.

    A run is as long as it can be, holds its smallest period at least twice and
    has ``MIN_RUN`` words or more.
    """
    hashes, n = words.hashes, len(words.hashes)
    longest = int(words.counts.max(initial=0))
    found = np.zeros((0, 3), np.int64)
    if longest < MIN_RUN:
        return found
    stretches, scale, low = Stretches(hashes), 2, 1
    while 2 * low <= longest:
        high, size = min(4 * scale - 2, longest // 2), min(scale, LONGEST_BLOCK)
        most = int((65536 // size) ** 0.5) + 1
        codes = np.zeros(n + high + 5 * size, np.uint8)
        codes[:n] = hashes % np.uint64(most)
        total = np.concatenate([[0], np.cumsum(codes.astype(np.int64) ** 2)])
        energy = (total[size:] - total[:-size]).astype(np.int32)
        starts = np.arange(0, n, scale)
        text = np.searchsorted(words.bounds, starts, "right") - 1
        end = words.bounds[text + 1]
        fits = (starts + low + size <= end) & (words.counts[text] >= max(MIN_RUN, 2 * low))
        starts, begin, end = starts[fits], words.bounds[text[fits]], end[fits]
        period, known = _known(found, starts)
        for first in range(low, high + 1, 3 * size + 1):
            many = min(3 * size + 1, high + 1 - first)
            for k in range(0, len(starts), max(1, AT_ONCE // (4 * size))):
                part = slice(k, k + max(1, AT_ONCE // (4 * size)))
                distance, which = _occurrences(codes, energy, starts[part], size, first, many)
                which += k
                last = starts[which] + distance + size
                inside = (last <= end[which]) & ((last > known[which]) | (distance % period[which] > 0))
                distance, which = distance[inside], which[inside]
                true = stretches.equal(starts[which], distance, size)
                distance, which = distance[true], which[true]
                found = _distinct(np.concatenate([found, _extended(
                    stretches, starts[which], distance, begin[which], end[which], scale)]))
        scale, low = 2 * scale, 4 * scale - 1
    return found


def _extended(stretches: Stretches, one: np.ndarray, distance: np.ndarray, begin: np.ndarray,
              end: np.ndarray, scale: int) -> np.ndarray:
    """The runs around blocks that occur again; blocks that continue the one before are skipped."""
    room = end - one - distance
    whole = np.flatnonzero(room >= scale)
    goes_on = np.zeros(len(one) + 1, bool)
    goes_on[whole + 1] = stretches.equal(one[whole], distance[whole], scale)
    again = goes_on[1:-1] & (np.diff(one) == scale) & (np.diff(distance) == 0)
    keep = np.flatnonzero(~np.concatenate([np.zeros(min(1, len(one)), bool), again]))
    one, distance, begin, room = one[keep], distance[keep], begin[keep], room[keep]
    after = stretches.extent(one, distance, room, 1)
    before = stretches.extent(one, distance, one - begin, -1)
    run = np.stack([one - before, one + distance + after, distance], axis=1)
    return _distinct(run[after + before + distance >= np.maximum(MIN_RUN, 2 * distance)])


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and keep only the first period of each.

    Returns one row for each row of ``docs``: ``doc_id``; ``n_words``; ``runs``,
    an array of ``start`` (a word's number, from 0), ``length`` and ``period``, by
    start and then period; and ``text``, the words that are left, joined by one
    space. Words are parted by spaces, tabs and line ends. NULL, empty and blank
    texts have no words, no runs and an empty text. Other columns are ignored.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames):
            words = HashedWords(block["text"])
            found = periodic_runs(words)
            gone = covered(found[:, 0] + found[:, 2], found[:, 1], len(words.hashes))
            at = np.searchsorted(found[:, 0], words.bounds)
            texts, runs = [], []
            for i, text in enumerate(block["text"]):
                own, left = found[at[i]:at[i + 1]], text.split()
                if len(own):
                    keep = ~gone[words.bounds[i]:words.bounds[i + 1]]
                    left = [w for w, k in zip(left, keep, strict=True) if k]
                texts.append(b" ".join(left))
                runs.append([{"start": s - words.bounds[i], "length": e - s, "period": p}
                             for s, e, p in own])
            yield pd.DataFrame({"doc_id": block["doc_id"].astype("Int64"), "n_words": words.counts,
                                "runs": runs, "text": texts})

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInPandas(
        run, "doc_id long, n_words long, "
             "runs array<struct<start: long, length: long, period: long>>, text binary")
    return found.withColumn("text", F.col("text").cast("string"))
