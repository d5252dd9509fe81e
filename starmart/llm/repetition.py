"""Quality rules: reject texts that mostly repeat themselves.

The words of each text are sorted as a suffix array. Neighbouring suffixes that
share a prefix form the common-prefix intervals, and each interval is a maximal
repeated run of words. The spans of all such runs of at least ``min_run`` words
are united; a text fails if they cover too large a share of its words or if
one run alone is too long. A few plain counts are reported beside the verdict.

One text never leaves its task, and texts are sorted in blocks of bounded
size, so memory doesn't depend on how many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.suffixes import SuffixArray
from starmart.llm.words import CodedWords, blocks, covered

SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 5


@dataclass(frozen=True)
class RepetitionLimits:
    """What a text may repeat. A run counts from ``min_run`` words on."""

    min_words: int = 10
    max_window_percent: int = 20
    min_run: int = 10
    max_covered: float = 0.2
    max_run: int = 100


SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, n_covered_words long, longest_repeat long, base_failed boolean,
    kept boolean"""


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def measure_repetition(texts: list[bytes], limits: RepetitionLimits) -> pd.DataFrame:
    """The counts and the verdict for each of some texts."""
    words = CodedWords(texts)
    n, owner, end = len(words.codes), words.owner, words.end
    # A code of its own for each text and word keeps the texts apart.
    apart = owner * max(1, len(words.vocabulary)) + words.codes
    longest = SuffixArray(apart, end).longest_repeats()
    at = np.flatnonzero(longest >= WINDOW)
    in_window = covered(at, at + WINDOW, n)
    at = np.flatnonzero(longest >= limits.min_run)
    in_run = covered(at, at + longest[at], n)
    longest_run = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_run, owner[at], longest[at])
    chars = np.array([len(w.decode("utf-8", "replace")) for w in words.vocabulary], np.int64)
    out = pd.DataFrame({
        "n_words": words.counts,
        "word_chars": words.per_text(chars[words.codes]),
        "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
        "n_dup_lines": [_repeated_lines(t.decode("utf-8", "replace")) for t in texts],
        "n_repeat_words": words.per_text(in_window),
        "n_covered_words": words.per_text(in_run),
        "longest_repeat": longest_run,
    })
    out["base_failed"] = ((out.n_words < limits.min_words)
                          | (100 * out.n_repeat_words > limits.max_window_percent * out.n_words))
    out["kept"] = (~out.base_failed & (out.longest_repeat <= limits.max_run)
                   & (out.n_covered_words <= limits.max_covered * out.n_words))
    return out


def repetition_report(docs: DataFrame, limits: RepetitionLimits | None = None) -> DataFrame:
    """Judge every document by how much it repeats itself.

    Returns one row for each row of ``docs``. Repeated rows give repeated
    results, and NULL or empty texts have zero counts and fail for having too
    few words. An empty table gives an empty result.
    """
    limits = limits or RepetitionLimits()

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames):
            out = measure_repetition(list(block["text"]), limits)
            out.insert(0, "doc_id", block["doc_id"].astype("Int64"))
            yield out

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInPandas(
        judge, SCHEMA)


def drop_repetitive(docs: DataFrame, limits: RepetitionLimits | None = None) -> DataFrame:
    """Keep the documents that pass :func:`repetition_report`, with all their columns."""
    limits = limits or RepetitionLimits()

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        kept = [measure_repetition(list(b["text"]), limits)["kept"]
                for b in blocks([pd.DataFrame({"text": texts})])]
        return pd.concat(kept, ignore_index=True) if kept else pd.Series([], dtype=bool)

    return docs.where(passes(F.col("text").cast("binary")))
