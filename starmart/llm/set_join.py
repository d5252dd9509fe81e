"""Joining documents whose sets of word shingles are nearly equal, without losing a link.

A set's shingles, in the order of their hashes, are cut at fixed positions into
blocks, one more than two linked sets can differ in shingles. So linked sets have
a whole block in common, and an index list for each position and content of a
block brings them together; all other sets are skipped unseen.

The hub of a list is its set of the smallest id. Every set is first compared with
the hub it shares most blocks with, which links most copies of a text at once. Only
the sets left outside their hub's component are then compared with all others
around it. Within such a group, a set's overlaps with all others are derived from
those of the similar set before it, by looking up only the shingles that differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.words import HashedWords, blocks, mix, window_hashes
from starmart.session import checkpoint_dir

SHINGLE = 3
#: So many sets of one group are compared with so many others in one task.
SLICE = 500
#: Sets are cut alike within a level of sizes; each level's largest size is so much larger.
LEVEL = 1.5
#: Every set may leave so many empty blocks out, as it has so many blocks to spare.
SPARE = 2


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, sorted; a shorter text is one shingle."""
    words = HashedWords([t.lower() for t in texts])
    windows = window_hashes(words.hashes, SHINGLE)
    return [np.unique(windows[a:b - SHINGLE + 1]) if b - a >= SHINGLE
            else window_hashes(words.hashes[a:b], b - a) if b > a else windows[:0]
            for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]


def _levels(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest size of each level, and the most shingles two linked sets can differ in there."""
    sizes = [1]
    while sizes[-1] < 1 << 40:
        sizes.append(max(sizes[-1] + 1, int(sizes[-1] * LEVEL)))
    sizes = np.array(sizes)
    # The smaller set is of this level, the larger one perhaps of the next.
    return sizes[:-1], (sizes[1:] - 1) * (100 - percent) // percent


def block_keys(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Keys of the blocks of each set; two linked sets that aren't equal have one in common."""
    smallest, differ = _levels(percent)
    size = np.array([len(s) for s in sets], np.int64)
    own = np.searchsorted(smallest, size, "right") - 1
    # A set near the lower end of its level may be linked to smaller ones of the level below.
    lower = np.flatnonzero((own > 0) & (size * percent <= (smallest[own] - 1) * 100))
    which = np.concatenate([np.arange(len(sets)), lower])
    level = np.concatenate([own, own[lower] - 1])
    some = (size[which] > 0) & (differ[level] > 0)
    which, level = which[some], level[some]
    found = [np.zeros(0, np.int64)] * len(sets)
    if not len(which):
        return found
    many = differ[level] + 1 + SPARE
    items = np.concatenate([sets[i] for i in which])
    first = np.concatenate([[0], np.cumsum(many)])
    place = (items >> np.uint64(32)) * np.repeat(many, size[which]).astype(np.uint64) >> np.uint64(32)
    block = place.astype(np.int64) + np.repeat(first[:-1], size[which])
    bound = np.searchsorted(block, np.arange(first[-1] + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(items))])
    position = np.arange(first[-1]) - np.repeat(first[:-1], many) + (np.repeat(level, many) << 40)
    key = mix((total[bound[1:]] - total[bound[:-1]]) * np.uint64(3) + mix(position.astype(np.uint64)))
    empty = np.concatenate([[0], np.cumsum(bound[1:] == bound[:-1])])
    keep = (np.diff(empty) == 0) | (empty[1:] - np.repeat(empty[first[:-1]], many) > SPARE)
    for i, a, b in zip(which, first[:-1], first[1:], strict=True):
        found[i] = np.concatenate([found[i], key[a:b][keep[a:b]].view(np.int64)])
    return found


def _index_documents(docs: DataFrame, percent: int) -> DataFrame:
    """Each document's number of shingles, two hashes of its whole set, and its block keys."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames):
            sets = shingle_sets(list(block["text"]))
            with np.errstate(over="ignore"):
                yield pd.DataFrame({
                    "doc_id": block["doc_id"].astype("Int64"), "n": [len(s) for s in sets],
                    "set1": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "set2": [int(mix(s + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "blocks": block_keys(sets, percent)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInPandas(
        run, "doc_id long, n long, set1 long, set2 long, blocks array<long>")


class IndexLists:
    """For every shingle, the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.size = np.array([len(s) for s in sets], np.int64)
        shingles = np.concatenate([*sets, np.zeros(0, np.uint64)])
        order = np.argsort(shingles, kind="stable")
        self.shingles = shingles[order]
        self.owner = np.repeat(np.arange(len(sets)), self.size)[order]

    def overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """How many of the shingles each set holds."""
        first = np.searchsorted(self.shingles, shingles, "left")
        count = np.searchsorted(self.shingles, shingles, "right") - first
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.bincount(self.owner[at], minlength=len(self.size))


def answers(left: list[np.ndarray], index: IndexLists) -> Iterator[tuple[int, np.ndarray]]:
    """The number of each left set and its overlaps with all indexed sets.

    Sets with the same first shingle are handled together, because they tend to be
    alike; each one's overlaps are those of the set before, changed by the
    shingles that only one of the two has.
    """
    before = np.zeros(0, np.uint64)
    overlap = np.zeros(len(index.size), np.int64)
    for i in sorted(range(len(left)), key=lambda i: int(left[i][0])):
        gone = np.setdiff1d(before, left[i], assume_unique=True)
        new = np.setdiff1d(left[i], before, assume_unique=True)
        if len(gone) + len(new) < len(left[i]):
            overlap = overlap - index.overlaps(gone) + index.overlaps(new)
        else:
            overlap = index.overlaps(left[i])
        before = left[i]
        yield i, overlap


def _links(left: DataFrame, right: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the sets of both sides that share a group ``b``, ``i``, ``j``.

    Each left set reports one link for every component other than its own.
    """
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = np.empty(len(group), object)
        sets[:] = shingle_sets(list(group["text"]))
        is_left = group["is_left"].to_numpy(bool)
        ids, component = group["id"].to_numpy(), group["component"].to_numpy()
        index, others, other = IndexLists(list(sets[~is_left])), ids[~is_left], component[~is_left]
        mine, own, found = ids[is_left], component[is_left], []
        for i, both in answers(list(sets[is_left]), index):
            union = len(sets[is_left][i]) + index.size - both
            good = np.flatnonzero((100 * both >= percent * union) & (other != own[i]))
            _, each = np.unique(other[good], return_index=True)
            found += [(mine[i], b) for b in others[good[each]]]
        return pd.DataFrame(found, columns=["a", "b"])

    sides = left.withColumn("is_left", F.lit(True)).unionByName(right.withColumn("is_left", F.lit(False)))
    return (sides.join(texts, "id").groupBy("b", "i", "j").applyInPandas(run, "a long, b long")
            .checkpoint())


def _links_to_hubs(near: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links of each set to the hub that it shares most blocks with."""
    near = near.where("is_main")
    slices = near.groupBy("b").agg(F.ceil(F.count("*") / SLICE).alias("slices"))
    right = near.join(slices, "b").select(
        "b", F.lit(0).alias("i"), F.expr("pmod(xxhash64(id), slices)").alias("j"), "id",
        F.col("id").alias("component"))
    left = right.select("b", "i", "j", F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return _links(left, right, texts, percent)


def _links_around_hubs(around: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links of the sets outside their hub's component with all others around the hub.

    Both sides are cut into slices, and each pair of slices is one group of
    bounded size.
    """
    sizes = (around.groupBy("b").agg(F.count("*").alias("m"), F.count_if("outside").alias("o"),
                                     F.count_if(F.expr("outside AND NOT is_main")).alias("untested"))
             .where("o > 0 AND (m > 2 OR untested > 0)")
             .select("b", F.ceil(F.col("m") / SLICE).alias("m"), F.ceil(F.col("o") / SLICE).alias("o")))
    sized = around.join(sizes, "b").withColumn("_hash", F.xxhash64("id"))
    left = sized.where("outside").select(
        "b", F.expr("pmod(_hash, o)").alias("i"), F.explode(F.expr("sequence(0, m - 1)")).alias("j"),
        "id", "component")
    right = sized.select(
        "b", F.explode(F.expr("sequence(0, o - 1)")).alias("i"), F.expr("pmod(_hash, m)").alias("j"),
        "id", "component")
    return _links(left, right, texts, percent)


def similar_documents(docs: DataFrame, percent: int = 90) -> DataFrame:
    """Group the documents whose shingle sets are at least ``percent`` similar, directly or in chains.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links reach. NULL, empty and blank
    texts are linked with nothing; rows without an id have no component. Ids
    should be unique; rows that share an id share a group. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    indexed = _index_documents(docs, percent).checkpoint()
    same = ["n", "set1", "set2"]
    known = indexed.where("n > 0 AND doc_id IS NOT NULL")
    classes = known.groupBy(*same).agg(F.min("doc_id").alias("id"),
                                       F.min_by("blocks", "doc_id").alias("blocks")).checkpoint()
    member = classes.select("id", F.explode("blocks").alias("block"))
    hub = (member.groupBy("block").agg(F.min("id").alias("b"), F.count("*").alias("size"))
           .where("size > 1").select("block", "b"))
    shared = member.join(hub, "block").groupBy("id", "b").agg(F.count("*").alias("shared")).checkpoint()
    main = (shared.where("id != b").groupBy("id")
            .agg(F.max(F.struct("shared", (-F.col("b")).alias("b"))).alias("main"))
            .select("id", (-F.col("main.b")).alias("main")))
    near = shared.join(main, "id", "left").select(
        "id", "b", F.coalesce(F.col("b") == F.col("main"), F.lit(False)).alias("is_main")).checkpoint()
    texts = (docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary"))
             .join(near.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).checkpoint())
    links = _links_to_hubs(near, texts, percent)
    found = connected_components(links)
    around = (near.join(found.toDF("id", "component"), "id", "left")
              .join(found.toDF("b", "component_b"), "b", "left")
              .select("b", "id", "is_main", F.coalesce("component", "id").alias("component"),
                      F.coalesce("component_b", "b").alias("component_b"))
              .withColumn("outside", F.expr("component != component_b")))
    more = _links_around_hubs(around, texts, percent)
    if not more.isEmpty():
        found = connected_components(links.union(more))
    group = (classes.join(found, classes["id"] == found["node"], "left")
             .select(*same, F.coalesce("component", "id").alias("component_id")))
    return indexed.join(group, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
