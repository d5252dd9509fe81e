"""Chunks of documents that look up packed keys in a distributed index.

Some operators must ask, for every word position of a corpus, what the rest of
the corpus knows about it. A row for each position would be far larger than the
text. Instead, documents are dealt into chunks of bounded size. Each chunk sends
every bucket of the index one row with the distinct keys it has there, packed
into an array; the bucket answers with an array in the same order; and the chunk
puts the answers back in place. A key that fills the corpus costs each chunk one
entry. Both sides of a chunk's join read the same shuffle of the texts.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: UTF-8 bytes of text in a chunk, on average.
CHUNK_BYTES = 8 << 20


def deal(docs: DataFrame, **more: Column) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` as bytes, ``more`` and ``chunk``; and the number of chunks."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / CHUNK_BYTES))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long"), text, *[c.alias(k) for k, c in more.items()],
                       F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).alias("chunk")), n


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def repeated(values: np.ndarray) -> np.ndarray:
    """The values that occur twice or more, sorted."""
    values = np.sort(values)
    return np.unique(values[1:][values[1:] == values[:-1]])


def unpack(blobs, kind) -> np.ndarray:
    """The packed arrays of some rows, end to end."""
    return np.frombuffer(b"".join(blobs), kind)
