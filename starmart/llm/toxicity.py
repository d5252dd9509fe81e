"""Toxicity scores from a lexicon that also finds misspelled terms.

A lexicon of abusive words and word stems is learned from labelled documents
and stored as a trie. The trie is intersected with a Levenshtein automaton once,
which gives one small automaton that tells, reading a word letter by letter,
whether it is a lexicon term, within one edit of a longer term, or an inflection
of a stem. A window of words around each find tells quoted speech from abuse,
and a logistic model over the counts gives a document's score.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.samples import fit_logistic, fold, labelled_sample, logistic
from starmart.llm.words import CodedWords, blocks

#: Marks stripped from the ends of words, quotation marks among them.
QUOTES = "\"'`´«»‹›“”„‟‘’‚"
MARKS = QUOTES + ".,;:!?()[]{}<>*#$%&|~_-+=/\\…–—¡¿"
STEM_LENGTHS = (4, 5, 6)
#: Terms of at least this many letters also match words one edit away.
FUZZY_LENGTH = 5
EXACT, FUZZY = 2, 1


def _bare(word: bytes) -> str:
    return word.decode("utf-8", "replace").lower().strip(MARKS)


def _terms(word: str) -> list[str]:
    """A word and its stems, which end in ``*``."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) > n)] if word else []


class TermAutomaton:
    """A lexicon trie intersected with a Levenshtein automaton of distance one.

    A state is a set of (trie node, edits used). Terms that must match exactly
    start with their one edit used up.
    """

    def __init__(self, terms: list[str]) -> None:
        self.length = max((len(t) for t in terms), default=0) + 2
        self.letters = sorted({c for t in terms for c in t.rstrip("*")})
        children: list[dict[str, int]] = [{}, {}]
        ends: dict[int, str] = {}
        for term in terms:
            stem = term.endswith("*")
            node = 1 if stem or len(term) < FUZZY_LENGTH else 0
            exact = node == 1
            for letter in term.rstrip("*"):
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            ends[node] = "stem" if stem else ends.get(node, "exact" if exact else "fuzzy")

        def close(state: set[tuple[int, int]]) -> frozenset:
            """Add the nodes reached by leaving out a letter of a term."""
            skipped = {(child, 1) for node, used in state if not used
                       for child in children[node].values()}
            return frozenset(state | skipped)

        def read(state: frozenset, letter: str) -> frozenset:
            out = set()
            for node, used in state:
                if letter in children[node]:
                    out.add((children[node][letter], used))
                if not used:
                    out.add((node, 1))
                    out |= {(child, 1) for child in children[node].values()}
            return close(out)

        def verdict(state: frozenset) -> int:
            kinds = {(ends[node], used) for node, used in state if node in ends}
            if any(kind != "fuzzy" or not used for kind, used in kinds):
                return EXACT
            return FUZZY if kinds else 0

        # Letters outside the lexicon share column 0. State 0 accepts any inflection of a stem.
        start = close({(0, 0), (1, 1)})
        number = {frozenset(): 1, start: 2}
        waiting, rows, verdicts = [frozenset(), start], [], []
        for state in waiting:
            verdicts.append(verdict(state))
            row = []
            for letter in ["", *self.letters]:
                after = read(state, letter)
                if any(ends.get(node) == "stem" for node, _ in after):
                    row.append(0)
                    continue
                if after not in number:
                    number[after] = len(number) + 1
                    waiting.append(after)
                row.append(number[after])
            rows.append(row)
        self.next = np.array([[0] * (len(self.letters) + 1), *rows], np.int32)
        self.verdict = np.array([EXACT, *verdicts], np.int8)
        self.codes = np.array([ord(c) for c in self.letters], np.uint32)

    def match(self, words: list[str]) -> np.ndarray:
        """EXACT, FUZZY or 0 for each word."""
        if not words or not len(self.codes):
            return np.zeros(len(words), np.int8)
        letters = np.array(words, f"U{self.length}").view(np.uint32).reshape(len(words), -1)
        place = np.minimum(np.searchsorted(self.codes, letters), len(self.codes) - 1)
        column = np.where(self.codes[place] == letters, place + 1, 0)
        state = np.full(len(words), 2)
        for i in range(self.length):
            state = np.where(letters[:, i] != 0, self.next[state, column[:, i]], state)
        return self.verdict[state]


def _quoted(words: list[bytes], at: int, window: int) -> bool:
    """Whether a quotation opens within ``window`` words before a word and closes after it."""
    quote = tuple(q.encode() for q in QUOTES)
    for i in range(at, max(-1, at - window - 1), -1):
        if i < at and words[i].endswith(quote):
            return False
        if words[i].startswith(quote):
            return any(w.rstrip(b".,;:!?").endswith(quote) for w in words[at:at + window + 1])
    return False


def features(texts: list[bytes], automaton: TermAutomaton, window: int = 8) -> np.ndarray:
    """For each text: 1, then log counts of abusive terms, misspelled ones, and quoted ones."""
    words = CodedWords(texts)
    kind = automaton.match([_bare(w) for w in words.vocabulary])
    hits = np.flatnonzero(kind[words.codes]) if len(words.codes) else np.zeros(0, np.int64)
    counts = np.zeros((len(texts), 4))
    owner = np.searchsorted(words.bounds, hits, side="right") - 1
    for at, text in zip(hits.tolist(), owner.tolist(), strict=True):
        low, high = words.bounds[text], words.bounds[text + 1]
        first = max(low, at - window)
        near = [words.vocabulary[c] for c in words.codes[first:min(high, at + window + 1)]]
        found = kind[words.codes[at]]
        counts[text, 3 if _quoted(near, at - first, window) else 1 if found == EXACT else 2] += 1
    out = np.log1p(counts)
    out[:, 0] = 1
    return out


def learn_terms(sample: DataFrame, precision: float = 0.95) -> list[str]:
    """Words and stems that mark toxic documents.

    A term's support is the number of distinct words that stand before it in
    toxic documents, so passages that are copied along with their words don't
    count again and again. Terms with the support of at least one toxic
    document in a hundred (3 at least) are counted in the other documents too.
    Words that a stem covers are kept, as only whole words match misspellings.
    """
    def toxic(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames):
            pairs = {(term, before) for words in map(bytes.split, block["text"])
                     for before, word in zip([b"", *words], words, strict=False)
                     for term in _terms(_bare(word))}
            yield pd.DataFrame(list(pairs), columns=["term", "before"])

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return []
    least = max(3, sizes[1] // 100)
    support = {r["term"]: r["n"] for r in (
        sample.where("label = 1").mapInPandas(toxic, "term string, before binary")
        .groupBy("term").agg(F.count_distinct("before").alias("n"))
        .where(F.col("n") >= least).toLocalIterator())}

    def clean(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count: Counter[str] = Counter()
        for block in blocks(frames):
            for text in block["text"]:
                count.update({t for w in set(text.split()) for t in _terms(_bare(w))
                              if t in support})
        yield pd.DataFrame(list(count.items()), columns=["term", "n"])

    elsewhere = defaultdict(int, {r["term"]: r["n"] for r in (
        sample.where("label = 0").mapInPandas(clean, "term string, n long")
        .groupBy("term").agg(F.sum("n").alias("n")).collect())})
    return sorted(t for t, n in support.items() if n >= precision * (n + elsewhere[t]))


SCHEMA = "doc_id long, score double, predicted int"


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1,
                    threshold: float = 0.7) -> DataFrame:
    """Score every document for toxicity, from 0 to 1.

    The lexicon and the weights come from at most ``MAX_LABELLED`` labelled
    documents outside the held-out fold. Returns one row for each row of
    ``docs``: ``doc_id``, ``held_out``, ``score`` and ``predicted``. NULL and
    empty texts get the score of a text without finds. Without labels of both
    kinds every score is 0.
    """
    sample = labelled_sample(docs, labels, "toxic", folds, held_out)
    automaton = TermAutomaton(learn_terms(sample))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames):
            out = pd.DataFrame(features(list(block["text"]), automaton),
                               columns=["one", "abuse", "misspelled", "quoted"])
            out["label"] = block["label"]
            yield out

    seen = sample.mapInPandas(
        measure, "one double, abuse double, misspelled double, quoted double, label int").toPandas()
    known = seen["label"].nunique() == 2
    weights = fit_logistic(seen.iloc[:, :4].to_numpy(), seen["label"].to_numpy()) if known else None

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames):
            out = pd.DataFrame({"doc_id": block["doc_id"].astype("Int64"), "score": 0.0})
            if weights is not None:
                out["score"] = logistic(features(list(block["text"]), automaton) @ weights)
            out["predicted"] = (out["score"] >= threshold).astype("int32")
            yield out

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInPandas(
        score, SCHEMA)
    return scored.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"),
                         "score", "predicted")
