"""Removal of benchmark passages from training texts.

Each block of training texts gets an FM-index. All phrases of the benchmark are
searched backwards in it at once, their occurrences located through sampled
suffix positions, and the spans of one text merged. Words that no benchmark item
uses can't be part of an occurrence, so only runs of benchmark words that are as
long as the shortest phrase enter the index.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from starmart.llm.fm_index import FMIndex
from starmart.llm.words import CodedWords, blocks, covered
from starmart.session import checkpoint_dir

WINDOW = 10
#: Benchmark texts are sent to the executors in parts of at most about this many bytes.
PART_BYTES = 8 << 20
#: Lower-cases A-Z and turns every other ASCII character but digits into a space.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """The lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(PLAIN).split()


class Phrases:
    """Every run of ``WINDOW`` words of some items, or the whole of a shorter item."""

    def __init__(self, items: list[tuple[str | None, bytes]]) -> None:
        split = [(name, plain_words(text)) for name, text in items]
        self.code = {w: i for i, w in enumerate(dict.fromkeys(w for _, s in split for w in s), 1)}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for name, words in split:
            codes = tuple(map(self.code.__getitem__, words))
            for at in range(max(1, len(codes) - WINDOW + 1) if codes else 0):
                owners[codes[at:at + WINDOW]] |= {name} if name is not None else set()
        self.items = list(owners.values())
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.codes = np.zeros((len(owners), WINDOW), np.int64)
        for i, phrase in enumerate(owners):
            self.codes[i, :len(phrase)] = phrase

    def find(self, words: CodedWords) -> tuple[np.ndarray, np.ndarray]:
        """The phrase and the first word of every occurrence in some texts."""
        none = np.zeros(0, np.int64)
        if not len(self.lengths) or not len(words.codes):
            return none, none
        code = np.array([self.code.get(w, 0) for w in words.vocabulary], np.int64)[words.codes]
        # Runs end at foreign words and at the ends of texts; short ones are left out.
        foreign = np.flatnonzero(code == 0)
        cut = np.unique(np.concatenate([foreign, foreign + 1, words.bounds]))
        length = np.diff(cut)
        long = (length >= self.lengths.min()) & (code[cut[:-1]] != 0)
        if not long.any():
            return none, none
        start, length = cut[:-1][long], length[long]
        # In the index, a separator follows each run.
        at = np.arange(int((length + 1).sum()))
        run = np.repeat(np.arange(len(length)), length + 1)
        origin = start[run] + at - np.concatenate([[0], np.cumsum(length + 1)])[run]
        separator = origin == (start + length)[run]
        index = FMIndex(np.where(separator, 0, code[np.minimum(origin, len(code) - 1)]))
        low, high = index.search(self.codes, self.lengths)
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(count)), count)
        rows = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        return phrase, origin[index.locate(rows)]


def _without(text: bytes, hit: np.ndarray) -> bytes:
    """A text without its hit words and what stands between neighbouring ones."""
    plain = np.frombuffer(text.translate(PLAIN), np.uint8) != 32
    edge = np.diff(np.concatenate([[False], plain, [False]]).astype(np.int8))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    change = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
    first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1) - 1
    kept, at = [], 0
    for a, b in zip(start[first], end[last], strict=True):
        kept.append(text[at:a])
        at = b
    return b"".join([*kept, text[at:]])


_HITS = [StructField("_n_words", LongType()), StructField("_spans", ArrayType(LongType())),
         StructField("_items", ArrayType(StringType()))]


def find_phrases(docs: DataFrame, benchmark: DataFrame, keep: list[str], cut: bool = False
                 ) -> DataFrame:
    """Find the benchmark's phrases in every whole text.

    Returns the columns ``keep`` of each row, its number of words, the merged
    spans of hit words (starts and ends in turn) and the ids of the items found.
    With ``cut``, the spans are also removed from the column ``text``.

    A benchmark over ``PART_BYTES`` is searched for in several passes, so its
    size doesn't matter to the memory of the driver or of a task.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where(
        "text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / PART_BYTES))
    inner = list(dict.fromkeys([*keep, "text"]))
    frame = docs.select(*inner).withColumns({
        "_n_words": F.lit(0).cast("long"), "_spans": F.array().cast("array<long>"),
        "_items": F.array().cast("array<string>")})
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        sent = spark.sparkContext.broadcast([(r[0], bytes(r[1])) for r in chosen.collect()])
        last = part == parts - 1
        columns = keep if last else inner
        schema = StructType([docs.schema[c] for c in columns] + _HITS)
        frame = frame.mapInPandas(_searcher(sent, columns, cut and last), schema)
        if not last:
            checkpoint_dir(spark)
            frame = frame.checkpoint()
    return frame


def _searcher(sent, columns: list[str], cut: bool):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        phrases = None
        for frame in frames:
            frame["_bytes"] = [None if t is None else t.encode() for t in frame["text"]]
            for block in blocks([frame], "_bytes"):
                phrases = phrases or Phrases(sent.value)
                words = CodedWords(block["_bytes"], plain_words)
                phrase, at = phrases.find(words)
                text = np.searchsorted(words.bounds, at, side="right") - 1
                starts, ends = [at], [at + phrases.lengths[phrase]]
                for i, spans in enumerate(block["_spans"]):
                    starts.append(words.bounds[i] + np.asarray(spans[::2], np.int64))
                    ends.append(words.bounds[i] + np.asarray(spans[1::2], np.int64))
                hit = covered(np.concatenate(starts), np.concatenate(ends), len(words.codes))
                found = [set(x) for x in block["_items"]]
                for t, p in {*zip(text.tolist(), phrase.tolist(), strict=True)}:
                    found[t] |= phrases.items[p]
                block["_n_words"] = words.counts
                hits = [hit[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
                block["_spans"] = [np.flatnonzero(np.diff(np.concatenate(
                    [[False], h, [False]]).astype(np.int8))) if h.any() else [] for h in hits]
                block["_items"] = [sorted(x) for x in found]
                if cut:
                    block["text"] = [_without(b, h).decode() if h.any() else t for t, b, h in
                                     zip(block["text"], block["_bytes"], hits, strict=True)]
                yield block[[*columns, "_n_words", "_spans", "_items"]]

    return run


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document occurs in the benchmark.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside any occurrence), ``n_items`` and ``items_sha256`` (of the
    sorted ids, joined by commas), and ``contaminated``. NULL texts have no
    words; benchmark rows without an id hit words but aren't listed as items.
    """
    found = find_phrases(docs.select(F.col("doc_id").cast("long"), "text"), benchmark, ["doc_id"])
    length = F.aggregate(
        F.transform("_spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return found.select(
        "doc_id", F.col("_n_words").alias("n_words"), length.alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ",").cast("binary"), 256).alias("items_sha256"),
        (length > 0).alias("contaminated"))


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Cut every benchmark passage out of the texts; all rows and columns are returned."""
    return find_phrases(docs, benchmark, docs.columns, cut=True).select(*docs.columns)
