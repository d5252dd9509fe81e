"""Folds of documents and bounded samples of labelled ones."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir

#: A classifier is fitted on at most this many labelled documents.
MAX_LABELLED = 10_000


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds`` (NULL ids: 0)."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return (F.crc32(text.cast("binary")) % folds).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    most: int = MAX_LABELLED) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of labelled documents outside the held-out fold.

    Takes at most ``most`` documents, those whose ids hash lowest. The sample is
    written to the checkpoint folder, so the documents are read once.
    """
    checkpoint_dir(docs.sparkSession)
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()
                           & (fold("doc_id", folds) != held_out))
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return (docs.select("doc_id", F.col("text").cast("binary"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label").checkpoint())


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the first column is 1."""
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(steps):
        p = logistic(x @ weights)
        slope = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 4.0 / max(np.abs(step).max(), 1e-12))
    return weights


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def maximise(climb: Callable[[np.ndarray], tuple[float, np.ndarray]], at: np.ndarray,
             steps: int = 80, memory: int = 10, flat: float = 1e-4) -> np.ndarray:
    """Where a concave function is highest, by limited-memory BFGS.

    ``climb`` gives the function's value and slope at a point. A step that gains too little is
    halved. Ends where no slope is steeper than ``flat``.
    """
    value, slope = climb(at)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        if np.abs(slope).max() < flat:
            break
        way, parts = slope.copy(), []
        for moved, bent in reversed(past):
            parts.append(moved @ way / (moved @ bent))
            way -= parts[-1] * bent
        if past:
            way *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1])
        for (moved, bent), part in zip(past, reversed(parts), strict=True):
            way += moved * (part - bent @ way / (moved @ bent))
        size = 1.0
        while size > 1e-6:
            new_value, new_slope = climb(at + size * way)
            if new_value >= value + 1e-4 * size * (slope @ way):
                break
            size /= 2
        else:
            break
        moved, bent = size * way, slope - new_slope
        if moved @ bent > 0:
            past = [*past[1 - memory:], (moved, bent)]
        at, value, slope = at + moved, new_value, new_slope
    return at
