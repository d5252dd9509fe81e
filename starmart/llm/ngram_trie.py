"""Language-model scores from an n-gram trie in Elias-Fano form.

The trie has a level of words, a level of their successors, and a level of the
successors of word pairs. It is divided into shards by a hash of the context (a
word or a pair) and, so that a very common context's successors don't meet in
one shard, of a few classes of successors. Within a shard, successors are
numbered relative to their context, which makes a whole level one rising
sequence; it is stored in Elias-Fano form with a quantised log frequency for
each entry and searched for the first entry not below a query.

A word's probability after two others mixes its share of that pair's successors
with its probability after the second word alone, and that one mixes its share
of the word's successors with its smoothed share of all tokens. The weight of
the shorter context is the share of successors seen once, which estimates how
often an unseen one follows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from starmart.llm.chunks import deal, unpack
from starmart.llm.samples import fold
from starmart.llm.words import HashedWords, mix

#: The hash of the token that ends every text and stands before its first word.
END = np.uint64(0x5EED0FEED0FE5EED)
#: A successor's key has 32 bits for its context and below them this many for the successor.
LOW = np.uint64(24)


class EliasFano:
    """A rising sequence of integers: low bits in an array, high bits in unary code."""

    def __init__(self, values: np.ndarray) -> None:
        top = int(values[-1]) + 1 if len(values) else 1
        self.low_bits = np.uint64(max(0, (top // max(1, len(values))).bit_length() - 1))
        low = values & np.uint64((1 << int(self.low_bits)) - 1)
        self.low = low.astype(np.min_scalar_type((1 << int(self.low_bits)) - 1))
        high = (values >> self.low_bits).astype(np.int64)
        unary = np.zeros((int(high[-1]) if len(high) else 0) + len(high) + 2, np.uint8)
        unary[high + np.arange(len(high))] = 1
        self.high = np.packbits(unary)
        self.size, self.unary_size = len(values), len(unary)

    def successor(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the first value not below each query, and whether it equals the query.

        The zeros of the unary code bound the values that share a query's high
        bits; a binary search over their low bits finds the place.
        """
        zeros = np.flatnonzero(np.unpackbits(self.high, count=self.unary_size) == 0)
        start = np.concatenate([[0], zeros - np.arange(len(zeros))])
        high = np.minimum(queries >> self.low_bits, np.uint64(len(start) - 2)).astype(np.int64)
        beyond = (queries >> self.low_bits) > np.uint64(len(start) - 2)
        want = queries & np.uint64((1 << int(self.low_bits)) - 1)
        a, b = np.where(beyond, self.size, start[high]), np.where(beyond, self.size, start[high + 1])
        end = b
        while (open_ := a < b).any():
            middle = (a + b) // 2
            less = open_ & (self.low[np.minimum(middle, self.size - 1)] < want)
            a, b = np.where(less, middle + 1, a), np.where(open_ & ~less, middle, b)
        inside = a < end
        equal = inside.copy()
        equal[inside] = self.low[a[inside]] == want[inside]
        return a, equal


class TrieShard:
    """Contexts, their successors and the successors' quantised log frequencies."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """``keys`` are distinct and sorted: a context in the upper bits, a successor in the lower."""
        contexts, place = np.unique(keys >> LOW, return_inverse=True)
        self.contexts = EliasFano(contexts)
        self.successors = EliasFano(self._numbered(place, keys))
        self.codes = quantise(counts)

    @staticmethod
    def _numbered(place: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return place.astype(np.uint64) << LOW | keys & np.uint64((1 << int(LOW)) - 1)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The code of each key, 0 if it wasn't seen."""
        out = np.zeros(len(keys), np.uint8)
        place, known = self.contexts.successor(keys >> LOW)
        at = np.flatnonzero(known)
        place, known = self.successors.successor(self._numbered(place[at], keys[at]))
        out[at[known]] = self.codes[place[known]]
        return out


#: The smallest count of each code: all counts to 16, then eighths of a power of two.
STEPS = np.concatenate([np.arange(17), np.ceil(16 * 2 ** (np.arange(1, 241) / 8))])


def quantise(counts: np.ndarray) -> np.ndarray:
    """Counts in one byte, rounded down to a step."""
    return np.minimum(255, np.searchsorted(STEPS, counts, "right") - 1).astype(np.uint8)


def frequency(codes: np.ndarray) -> np.ndarray:
    """The smallest count that a code stands for."""
    return STEPS[codes]


def most_frequent(codes: np.ndarray) -> np.ndarray:
    """The largest count that a code stands for, so that shares of it never add up to over 1."""
    return STEPS[codes.astype(int) + 1] - 1


def _distinct(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, sorted; where each key is among them; and how often each is ``known``."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    return ordered[first], place, np.add.reduceat(known[order], first, dtype=np.uint32)


def _successors(context: np.ndarray, hashes: np.ndarray, classes: int) -> np.ndarray:
    """Keys of words after their contexts.

    The lower bits depend on the context, too, so contexts whose upper bits are
    equal don't share successors.
    """
    upper = mix(context + mix(hashes) % np.uint64(classes)) >> np.uint64(32)
    return upper << LOW | mix(context * np.uint64(3) + hashes) >> np.uint64(64) - LOW


def _pack(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones: high bytes, mostly 0, compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(blob: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(blob, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class Tokens:
    """The distinct words, pairs and triples of a chunk, in an order that keeps shards together.

    A shard is a range of hashes.
    """

    def __init__(self, docs: pd.DataFrame, shards: int) -> None:
        # The end of a text is a token of its own, so it also stands before the next text's first.
        words = HashedWords(t.lower() for t in docs["text"])
        hashes = np.insert(words.hashes, words.bounds[1:], END)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.counts = np.diff(self.bounds)
        known = np.repeat(~docs["held_out"].to_numpy(bool), self.counts)
        self.words, self.word, self.word_counts = _distinct(hashes, known)
        before = np.roll(hashes, 1)
        self.before = np.roll(self.word, 1)
        classes = math.ceil(shards / 16)
        self.pairs, self.pair, self.pair_counts = _distinct(
            _successors(before, hashes, classes), known)
        # A text's first word has only the end before it; a pair would reach into another text.
        self.first = self.bounds[:-1]
        known[self.first] = False
        context = mix(before + mix(np.roll(hashes, 2)))
        context[self.first] = END
        self.triples, self.triple, self.triple_counts = _distinct(
            _successors(context, hashes, classes), known)
        self.shards = shards

    def per_text(self, values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def rows(self) -> list[tuple]:
        """For each shard, the steps between its sorted keys and their counts, for each level."""
        columns = []
        for keys, counts, bits in ((self.words, self.word_counts, 64),
                                   (self.pairs, self.pair_counts, 32 + int(LOW)),
                                   (self.triples, self.triple_counts, 32 + int(LOW))):
            edges = np.array([-(-(i << bits) // self.shards) for i in range(self.shards)], np.uint64)
            if bits < 64:
                edges = edges >> LOW << LOW
            edges = np.append(np.searchsorted(keys, edges), len(keys))
            spans = list(zip(edges[:-1], edges[1:], strict=True))
            columns.append([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans])
            columns.append([_pack(counts[a:b]) for a, b in spans])
        return list(zip(*columns, strict=True))


ASKED = ["words", "counts", "pairs", "pair_counts", "triples", "triple_counts"]


def _send(shards: int) -> Callable:
    def run(docs: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame(Tokens(docs, shards).rows(), columns=ASKED)
        out.insert(0, "shard", np.arange(shards))
        out.insert(0, "chunk", docs["chunk"].iat[0])
        return out
    return run


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys with a count, sorted, and their total counts."""
    seen = counts > 0
    order = np.argsort(keys[seen], kind="stable")
    keys, counts = keys[seen][order], counts[seen][order].astype(np.int64)
    if not len(keys):
        return keys, counts
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def _asked(keys: pd.Series, counts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys and counts that all chunks sent, end to end, and where each chunk's end."""
    parts = [np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for k in keys]
    return (np.concatenate(parts), np.concatenate([_unpack(c, np.uint32) for c in counts]),
            np.cumsum([len(p) for p in parts]))


def _codes(keys: pd.Series, counts: pd.Series) -> tuple[list[bytes], int]:
    """Build a level of the trie; each chunk's codes, and how many successors were seen once."""
    asked, counts, ends = _asked(keys, counts)
    known, count = _totals(asked, counts)
    codes = TrieShard(known, count).lookup(asked)
    return [c.tobytes() for c in np.split(codes, ends[:-1])], int((count == 1).sum())


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Build a shard from what all chunks know and look up what each of them asks."""
    asked, counts, ends = _asked(rows["words"], rows["counts"])
    words, count = _totals(asked, counts)
    total = np.zeros(len(asked), np.int64)
    if len(words):
        place = np.minimum(np.searchsorted(words, asked), len(words) - 1)
        total = np.where(words[place] == asked, count[place], 0)
    pairs, single = _codes(rows["pairs"], rows["pair_counts"])
    triples, single_triples = _codes(rows["triples"], rows["triple_counts"])
    return pd.DataFrame({
        "chunk": rows["chunk"], "shard": rows["shard"],
        "counts": [_pack(t) for t in np.split(total, ends[:-1])], "pairs": pairs,
        "triples": triples, "distinct": len(words), "tokens": int(count.sum()), "single": single,
        "single_triples": single_triples})


def _score(shards: int) -> Callable:
    def run(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        tokens = Tokens(docs, shards)
        answers = answers.sort_values("shard")
        count = np.concatenate([_unpack(c, np.int64) for c in answers["counts"]])
        pair_codes = unpack(answers["pairs"], np.uint8)[tokens.pair]
        pair = frequency(pair_codes)
        triple = frequency(unpack(answers["triples"], np.uint8))[tokens.triple]
        total, distinct = int(answers["tokens"].sum()), int(answers["distinct"].sum())
        p = alone = (count[tokens.word] + 1) / (total + distinct + 1)
        pair_before = np.roll(most_frequent(pair_codes), 1)
        pair_before[tokens.first] = 0
        for follows, before, single in ((pair, count[tokens.before], "single"),
                                        (triple, pair_before, "single_triples")):
            unseen = max(1, int(answers[single].sum())) / max(1, total)
            after = follows / np.maximum(before, 1)
            p = np.where(before > 0, (1 - unseen) * after + unseen * p, p)
        return pd.DataFrame({
            "doc_id": docs["doc_id"].astype("Int64"), "held_out": docs["held_out"],
            "n_tokens": tokens.counts, "n_known": tokens.per_text(count[tokens.word] > 0),
            "train_tokens": total, "base_score": tokens.per_text(np.log10(alone)),
            "score": tokens.per_text(np.log10(p))})
    return run


def language_scores(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """The log10 probability of every whole text under a model of the other folds' texts.

    Returns one row for each row of ``docs``: ``doc_id``, ``held_out``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (by token frequencies alone, plus one) and
    ``score``. NULL and empty texts consist of their end. Repeated rows count
    repeatedly.
    """
    dealt, n = deal(docs, held_out=fold("doc_id", folds) == held_out)
    asked = dealt.groupBy("chunk").applyInPandas(
        _send(n), "chunk long, shard long, " + ", ".join(f"{c} binary" for c in ASKED))
    answers = asked.groupBy("shard").applyInPandas(
        _answer, "chunk long, shard long, counts binary, pairs binary, triples binary, "
        "distinct long, tokens long, single long, single_triples long")
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        _score(n), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double")
