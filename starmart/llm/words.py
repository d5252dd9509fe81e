"""Splitting batches of texts into words and coding the words as integers.

Texts are handled as UTF-8 bytes: ``bytes.split()`` splits on exactly space,
tab, line feed, vertical tab, form feed and carriage return, and
``bytes.lower()`` changes only A-Z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd

#: Texts are worked on in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 4 << 20


def blocks(frames: Iterable[pd.DataFrame], text: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[pd.DataFrame]:
    """Cut frames into runs of rows whose texts add up to about ``max_bytes``.

    NULL texts become empty. A longer text is a block of its own.
    """
    for frame in frames:
        if not len(frame):
            continue
        frame = frame.reset_index(drop=True)
        frame[text] = [b"" if t is None else t for t in frame[text]]
        size = np.cumsum([len(t) for t in frame[text]])
        for _, part in frame.groupby((size - 1) // max_bytes, sort=False):
            yield part.reset_index(drop=True)


class Words:
    """The words of several texts, end to end: text ``i`` has those from ``bounds[i]`` on."""

    bounds: np.ndarray
    counts: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def end(self) -> np.ndarray:
        """For each word, where the words of its text end."""
        return np.repeat(self.bounds[1:], self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum one value for each word over each text."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


class CodedWords(Words):
    """Words as integer codes; ``vocabulary[code]`` is a word's bytes."""

    def __init__(self, texts: Iterable[bytes],
                 split: Callable[[bytes], list[bytes]] = bytes.split) -> None:
        words: list[bytes] = []
        bounds = [0]
        for text in texts:
            words += split(text)
            bounds.append(len(words))
        self.vocabulary = list(dict.fromkeys(words))
        code = dict(zip(self.vocabulary, range(len(self.vocabulary)), strict=True))
        self.codes = np.fromiter(map(code.__getitem__, words), np.int64, len(words))
        self.bounds = np.array(bounds, np.int64)
        self.counts = np.diff(self.bounds)


_SPACES = np.zeros(256, bool)
_SPACES[list(b" \t\n\v\f\r")] = True


class HashedWords(Words):
    """Words as 64-bit hashes, the same in every task, computed for all bytes at once.

    A word's hash is the sum of its bytes, each times a number that belongs to
    its place in the word.
    """

    def __init__(self, texts: Iterable[bytes]) -> None:
        texts = list(texts)
        raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        inside = np.flatnonzero(~_SPACES[raw])
        new = np.ones(len(inside), bool)
        new[1:] = np.diff(inside) != 1
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(inside)))
        place = inside - np.repeat(inside[first], length)
        factor = mix(np.arange(1, int(length.max(initial=0)) + 1, dtype=np.uint64))
        value = (raw[inside].astype(np.uint64) + np.uint64(1)) * factor[place]
        self.hashes = mix(np.add.reduceat(value, first)) if len(first) else value
        start = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.bounds = np.searchsorted(inside[first], start)
        self.counts = np.diff(self.bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of ``width`` neighbouring word hashes, by doubling.

    The last ``width - 1`` entries, whose runs would leave the array, are cut.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, at, out = mix(hashes), 0, np.zeros(n, np.uint64)
    size = 1
    while size <= width:
        if width & size:
            out = mix(out * np.uint64(3) + power[at:at + n])
            at += size
        if 2 * size <= width:
            power = mix(power[:-size] * np.uint64(5) + power[size:])
        size *= 2
    return out


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in at least one span ``[start, end)``."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change)[:n] > 0
