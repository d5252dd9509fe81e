"""Removal of passages that occur more than once, anywhere in the corpus.

Every text is cut into non-overlapping blocks of 18 words, the anchors. Any
passage of 35 words holds a whole anchor of its own text, wherever it starts. So
all rolling windows of 18 words are probed for the anchors, and an anchor found
nowhere else rules out the passages around it. The passages around the other
anchors are compared as a whole, and neighbouring ones that occur elsewhere
unite to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from starmart.llm.chunks import among, deal, repeated, unpack
from starmart.llm.words import HashedWords, covered, mix, window_hashes

PASSAGE = 35
BLOCK = (PASSAGE + 1) // 2


class Anchors:
    """The rolling windows of a chunk's texts and the anchors among them.

    A window's key is its bucket in the upper half and its fingerprint in the
    lower half of 64 bits.
    """

    def __init__(self, words: HashedWords, buckets: int) -> None:
        self.edges = np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32)
        hashes = window_hashes(words.hashes, BLOCK)
        inside = np.arange(len(hashes)) + BLOCK <= words.end[:len(hashes)]
        self.keys = (hashes % np.uint64(buckets)) << np.uint64(32) | hashes >> np.uint64(32)
        self.windows = self.keys[inside]
        begin = np.repeat(words.bounds[:-1], words.counts)[:len(hashes)]
        self.at = np.flatnonzero(inside & ((np.arange(len(hashes)) - begin) % BLOCK == 0))
        self.begin = begin[self.at]
        self.distinct = np.unique(self.keys[self.at])

    def split(self, keys: np.ndarray) -> list[bytes]:
        """Sorted keys as packed fingerprints for each bucket."""
        at = np.searchsorted(keys, self.edges)
        low = keys.astype(np.uint32)
        return [low[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]


def _send_windows(buckets: int) -> Callable:
    def run(docs: pd.DataFrame) -> pd.DataFrame:
        anchors = Anchors(HashedWords(docs["text"]), buckets)
        keys, count = np.unique(anchors.windows, return_counts=True)
        return pd.DataFrame({
            "chunk": docs["chunk"].iat[0], "bucket": np.arange(buckets),
            "once": anchors.split(keys[count == 1]), "more": anchors.split(keys[count > 1]),
            "anchors": anchors.split(anchors.distinct)})
    return run


def _find_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    """For each anchor, whether its words also start anywhere else."""
    known = repeated(unpack([*rows["once"], *rows["more"], *rows["more"]], np.uint32))
    found = [np.packbits(among(np.frombuffer(a, np.uint32), known)).tobytes()
             for a in rows["anchors"]]
    return pd.DataFrame({"chunk": rows["chunk"], "bucket": rows["bucket"], "found": found})


def _passages(words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the passage from each word on, and whether the text is long enough for it."""
    hashes = window_hashes(words.hashes, PASSAGE)
    return hashes, np.arange(len(hashes)) + PASSAGE <= words.end[:len(hashes)]


def _send_passages(buckets: int) -> Callable:
    def run(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        words = HashedWords(docs["text"])
        anchors = Anchors(words, buckets)
        size = np.diff(np.searchsorted(anchors.distinct, anchors.edges))
        answers = answers.sort_values("bucket")
        bits = [np.unpackbits(np.frombuffer(f, np.uint8), count=int(n)) for f, n in
                zip(answers["found"], size[answers["bucket"]], strict=True)]
        found = anchors.distinct[np.concatenate(bits).astype(bool)]
        hit = among(anchors.keys[anchors.at], found)
        at = anchors.at[hit]
        hashes, whole = _passages(words)
        near = covered(np.maximum(at - BLOCK + 1, anchors.begin[hit]), at + 1, len(words.hashes))
        chosen = np.flatnonzero(near[:len(hashes)] & whole)
        # The bucket comes from a hash of its own, which makes equal hashes of unequal passages rarer.
        other = window_hashes(mix(words.hashes), PASSAGE)[chosen] % np.uint64(buckets)
        order = np.argsort(other, kind="stable")
        edges = np.searchsorted(other[order], np.arange(buckets + 1))
        rows = []
        for bucket in np.flatnonzero(np.diff(edges)):
            part = hashes[chosen[order[edges[bucket]:edges[bucket + 1]]]]
            keys, count = np.unique(part, return_counts=True)
            rows.append((docs["chunk"].iat[0], bucket, keys[count == 1].tobytes(),
                         keys[count > 1].tobytes()))
        return pd.DataFrame(rows, columns=["chunk", "bucket", "once", "more"])
    return run


def _find_passages(rows: pd.DataFrame) -> pd.DataFrame:
    """The passages of each chunk that also start anywhere else."""
    known = repeated(unpack([*rows["once"], *rows["more"], *rows["more"]], np.uint64))
    found = []
    for once, more in zip(rows["once"], rows["more"], strict=True):
        keys = np.frombuffer(once, np.uint64)
        found.append(keys[among(keys, known)].tobytes() + more)
    return pd.DataFrame({"chunk": rows["chunk"], "found": found})


def _cut(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    words = HashedWords(docs["text"])
    hashes, whole = _passages(words)
    at = np.flatnonzero(among(hashes, np.sort(unpack(answers["found"], np.uint64))) & whole)
    gone = covered(at, at + PASSAGE, len(words.hashes))
    kept = np.split(~gone, words.bounds[1:-1])
    text = [b" ".join(compress(t.split(), k.tolist())).decode("utf-8", "replace")
            for t, k in zip(docs["text"], kept, strict=True)]
    return pd.DataFrame({"doc_id": docs["doc_id"].astype("Int64"), "n_words": words.counts,
                         "n_removed": words.per_text(gone), "text": text})


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word inside a passage of 35 words that also starts elsewhere.

    The same text may be that elsewhere, and all copies go; passages are judged
    on the input, not on what is left. Returns one row for each row of ``docs``:
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words
    joined by single spaces. NULL texts have no words. Repeated rows are copies
    of each other.
    """
    dealt, n = deal(docs)
    windows = dealt.groupBy("chunk").applyInPandas(
        _send_windows(n), "chunk long, bucket long, once binary, more binary, anchors binary")
    anchors = windows.groupBy("bucket").applyInPandas(
        _find_anchors, "chunk long, bucket long, found binary")
    passages = dealt.groupBy("chunk").cogroup(anchors.groupBy("chunk")).applyInPandas(
        _send_passages(n), "chunk long, bucket long, once binary, more binary")
    found = passages.groupBy("bucket").applyInPandas(_find_passages, "chunk long, found binary")
    return dealt.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInPandas(
        _cut, "doc_id long, n_words long, n_removed long, text string")
