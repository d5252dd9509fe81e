"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its evidence is a set of simple measures of the line
and of the lines before and after it; a transition table ties neighbouring
labels together. Forward-backward passes give every line's probability of being
good, and a document's quality is their mean weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.samples import fold, labelled_sample, maximise
from starmart.llm.words import blocks

SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"
LETTERS_UP = bytes(range(65, 91))
NOT_LETTERS = bytes(range(65)) + bytes(range(91, 97)) + bytes(range(123, 128))
MEASURES = 12
#: The sample of labelled documents is bounded, and so is the number of tasks that share it.
TRAINING_TASKS = 16


def _measure(line: bytes, seen: set[bytes]) -> tuple[float, ...]:
    """Measures of one line, each between 0 and about 1."""
    n = len(line)
    words = line.split()
    w = len(words)
    letters = max(1, len(line.translate(None, NOT_LETTERS)))
    repeated = line in seen
    seen.add(line)
    return (
        1.0, min(1.0, np.log1p(w) / 6), (n - len(line.translate(None, SYMBOLS))) / n,
        line.count(b"!") / n, (n - len(line.translate(None, DIGITS))) / n,
        (n - len(line.translate(None, LETTERS_UP))) / letters, 1 - letters / n,
        1 - len(set(words)) / w, sum(a == b for a, b in zip(words, words[1:], strict=False)) / w,
        min(1.0, (n - w) / w / 20), float(line.rstrip()[-1:] in (b".", b"!", b"?", b":", b";")),
        float(repeated))


class Lines:
    """The lines with a word of several texts: measures, lengths, bounds."""

    def __init__(self, texts: list[bytes]) -> None:
        rows: list[tuple[float, ...]] = []
        size: list[int] = []
        bounds = [0]
        for text in texts:
            seen: set[bytes] = set()
            for line in text.split(b"\n"):
                if line.strip():
                    rows.append(_measure(line, seen))
                    size.append(len(line))
            bounds.append(len(rows))
        self.own = np.array(rows, np.float32).reshape(-1, MEASURES)
        self.size, self.bounds = np.array(size, float), np.array(bounds)


def with_neighbours(own: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's measures, those of the line before and those of the line after (or zeros)."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    some = np.diff(bounds) > 0
    before[bounds[:-1][some]], after[bounds[1:][some] - 1] = 0, 0
    return np.hstack([own, before, after]).astype(float)


def marginals(evidence: np.ndarray, change: np.ndarray, bounds: np.ndarray,
              weight: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all sequences at once.

    ``evidence`` holds each line's log weight for bad and good, ``change`` the
    2 x 2 log weights of neighbouring labels. Returns each line's label
    probabilities, the expected counts of label pairs, where each line's pair
    counts with its ``weight``, and each sequence's log normaliser.
    """
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    start, length = bounds[:-1][order], length[order]
    most = int(length[0]) if len(length) else 0
    ahead, behind = np.zeros_like(evidence), np.zeros_like(evidence)
    live = np.searchsorted(-length, -np.arange(most), side="left")  # sequences longer than t
    for t in range(most):
        at = start[:live[t]] + t
        ahead[at] = evidence[at]
        if t:
            ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + change, axis=1)
    for t in reversed(range(most - 1)):
        at = start[:live[t + 1]] + t
        after = (evidence[at + 1] + behind[at + 1])[:, None, :] + change
        behind[at] = np.logaddexp.reduce(after, axis=2)
    total = np.zeros(len(length))
    some = length > 0
    total[order[some]] = np.logaddexp.reduce(ahead[(start + length - 1)[some]], axis=1)
    each = np.repeat(total, np.diff(bounds))
    p = np.exp(ahead + behind - each[:, None])
    inner = np.ones(len(evidence), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    i = np.flatnonzero(inner)
    pairs = np.exp(ahead[i - 1][:, :, None] + change + (evidence[i] + behind[i])[:, None, :]
                   - each[i][:, None, None])
    weight = np.broadcast_to(weight, len(evidence))[i]
    return p, np.tensordot(weight, pairs, axes=1), total


class LineField:
    """The conditional random field: weights of the measures and of neighbouring labels."""

    def __init__(self, weights: np.ndarray | None = None) -> None:
        flat = np.zeros(6 * MEASURES + 4) if weights is None else weights
        self.weights, self.change = flat[:-4].reshape(-1, 2), flat[-4:].reshape(2, 2)

    def likelihood(self, own: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """How well the field explains documents whose lines all have the document's label.

        Returns the number of documents with a line, the sum of their log-likelihoods, each
        divided by its number of lines, and the slopes of that sum for all weights.
        """
        counts = np.diff(bounds)
        share = 1 / np.maximum(counts, 1)
        weight, y = np.repeat(share, counts), np.repeat(labels, counts).astype(int)
        x, truth = with_neighbours(own, bounds), np.eye(2)[y]
        evidence = x @ self.weights
        p, expected, total = marginals(evidence, self.change, bounds, weight)
        inner = np.ones(len(y), bool)
        inner[bounds[:-1][counts > 0]] = False
        pairs = np.diag(np.bincount(y[inner], weight[inner], minlength=2))
        value = weight @ (truth * evidence).sum(axis=1) + (pairs * self.change).sum() - share @ total
        return np.concatenate([[(counts > 0).sum(), value],
                               (x.T @ (weight[:, None] * (truth - p))).ravel(),
                               (pairs - expected).ravel()])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Each text's quality: the length-weighted mean of its lines' chances of being good.

        A text without a line that holds a word is of quality 0.
        """
        lines = Lines(texts)
        p, _, _ = marginals(with_neighbours(lines.own, lines.bounds) @ self.weights,
                            self.change, lines.bounds)
        good = np.concatenate([[0], np.cumsum(p[:, 1] * lines.size)])
        size = np.concatenate([[0], np.cumsum(lines.size)])
        part = size[lines.bounds[1:]] - size[lines.bounds[:-1]]
        return np.clip((good[lines.bounds[1:]] - good[lines.bounds[:-1]]) / np.maximum(part, 1),
                       0, 1)


def train_field(sample: DataFrame, ridge: float = 1e-3) -> LineField:
    """The field that explains a sample of documents, ``text`` and ``label``, best.

    The measures of the lines stay on the executors. For each step every task adds up the
    likelihood and slopes of its documents, and only these sums reach the driver.
    """
    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames):
            lines = Lines(list(block["text"]))
            yield pd.DataFrame({"own": [lines.own.tobytes()],
                                "bounds": [lines.bounds.astype(np.int64).tobytes()],
                                "labels": [block["label"].to_numpy(np.int8).tobytes()]})

    measured = sample.mapInPandas(measure, "own binary, bounds binary, labels binary").repartition(
        TRAINING_TASKS).checkpoint()

    def climb(at: np.ndarray) -> tuple[float, np.ndarray]:
        field = LineField(at)

        def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(at) + 2)
            for frame in frames:
                for own, bounds, labels in frame.itertuples(index=False):
                    total += field.likelihood(
                        np.frombuffer(own, np.float32).reshape(-1, MEASURES),
                        np.frombuffer(bounds, np.int64), np.frombuffer(labels, np.int8))
            yield pd.DataFrame({"total": [total]})

        sums = np.sum([r.total for r in measured.mapInPandas(add, "total array<double>").collect()], axis=0)
        mean = sums[1:] / max(1, sums[0])
        return mean[0] - ridge / 2 * at @ at, mean[1:] - ridge * at

    return LineField(maximise(climb, np.zeros(6 * MEASURES + 4)))


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
                   threshold: float = 0.3) -> DataFrame:
    """Score every document for quality, from 0 to 1.

    The field is trained on at most ``MAX_LABELLED`` labelled documents outside
    the held-out fold. Returns one row for each row of ``docs``: ``doc_id``,
    ``held_out``, ``score`` and ``predicted``. Texts without a word score 0, and
    without labels every other text scores 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", folds, held_out)
    field = train_field(sample)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames):
            out = pd.DataFrame({"doc_id": block["doc_id"].astype("Int64"),
                                "score": field.scores(list(block["text"]))})
            out["predicted"] = (out["score"] >= threshold).astype("int32")
            yield out

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInPandas(
        score, "doc_id long, score double, predicted int")
    return scored.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"),
                         "score", "predicted")
