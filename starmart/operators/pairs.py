"""Co-occurrence of items within baskets, split so that no basket's pairs land in one task,
and the most similar items by shared baskets.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.topk import top_per_group

# Items of a basket handled together in one task; a larger basket is split
# into slices of about this many items and every pair is formed by exactly
# one (slice, partner) task.
SLICE_ITEMS = 64

# Blocks of items whose most similar items are found together.
ITEM_BLOCKS = 64
# Memberships for each slice of the items that a block is compared with; bounds a task's memory.
SLICE_ROWS = 10_000_000
# Pairs that a task counts at a time.
PART_PAIRS = 1 << 21


def basket_items(memberships: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct (``_b``, ``_i``) basket and item pairs, NULLs left out.

    Measures over the same baskets should start from this table, so that
    Spark reuses one deduplicating shuffle for all of them.
    """
    return (memberships.select(F.col(basket).alias("_b"), F.col(item).alias("_i"))
            .where(F.col("_b").isNotNull() & F.col("_i").isNotNull()).distinct())


def cooccurrence_counts(memberships: DataFrame, basket: str, item: str,
                        slice_items: int = SLICE_ITEMS) -> DataFrame:
    """For every pair of distinct items sharing a basket: ``item_a < item_b`` and
    ``together``, the number of baskets holding both.

    ``memberships`` holds (basket, item) rows; repeats and NULLs are ignored.
    Baskets are de-duplicated and sized first. The left side of each basket is
    split into slices of ``slice_items`` items by a hash of the item, and the
    right side is copied once per slice, so the pairs of a basket with many
    items are formed by many tasks. Pair counts are combined map-side before
    the shuffle on the pair.
    """
    items = basket_items(memberships, basket, item)
    sizes = items.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    sized = items.join(sizes, "_b").withColumn(
        "_slices", F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(slice_items))).cast("int"))
    left = sized.select("_b", F.col("_i").alias("item_a"),
                        F.pmod(F.xxhash64("_i"), F.col("_slices")).cast("int").alias("_s"))
    right = sized.select("_b", F.col("_i").alias("item_b"),
                         F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_s"))
    pairs = left.join(right, ["_b", "_s"]).where(F.col("item_a") < F.col("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))


def most_similar_items(memberships: DataFrame, basket: str, item: str, k: int,
                       blocks: int = ITEM_BLOCKS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """For each item the ``k`` others whose sets of baskets have the highest Jaccard similarity.

    Returns ``item``, ``rank``, ``similar``, ``together`` (the baskets holding both)
    and ``jaccard``; ties go to more shared baskets, then to the smaller item. Items
    are whole numbers; repeated memberships and NULLs are ignored.

    Pairs are never shuffled. Items are dealt into ``blocks``, and each basket is sent
    once to every block that it has items in, where all pairs of those items are
    counted. So a membership is copied at most ``blocks`` times, however large its
    basket is. The other side of the pairs is cut into one slice for each
    ``slice_rows`` rows of ``memberships``, so that a popular item, which meets most
    baskets, doesn't bring all of them into one task.
    """
    slices = 1 + memberships.count() // slice_rows
    best = basket_meetings(basket_items(memberships, basket, item), blocks, slices).groupBy(
        "_block", "_slice").applyInArrow(
        lambda rows: _most_similar(rows, k),
        "item long, similar long, together long, jaccard double")
    return top_per_group(best, ["item"], [F.col("jaccard").desc(), F.col("together").desc(),
                                          F.col("similar").asc()], k)


def basket_meetings(items: DataFrame, blocks: int, slices: int) -> DataFrame:
    """For each basket, block and slice: the basket's items in the block beside those in the slice.

    Takes the distinct pairs of :func:`basket_items`. Each item comes with the
    number of baskets that hold it.
    """
    sizes = items.groupBy("_i").agg(F.count(F.lit(1)).alias("_n"))
    sized = items.join(sizes, "_i").select(
        "_b", F.struct(F.col("_i").cast("long").alias("i"), "_n").alias("_item"),
        F.pmod(F.xxhash64("_i"), F.lit(blocks)).alias("_block"),
        F.pmod(F.hash("_i"), F.lit(slices)).alias("_slice")).repartition("_b")
    own = sized.groupBy("_b", "_block").agg(F.collect_list("_item").alias("_own"))
    others = sized.groupBy("_b", "_slice").agg(F.collect_list("_item").alias("_others"))
    return own.join(others, "_b").select(
        "_block", "_slice", F.col("_own.i").alias("own"), F.col("_own._n").alias("own_size"),
        F.col("_others.i").alias("other"), F.col("_others._n").alias("other_size"))


def _most_similar(rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best partners of each item in ``own`` among those in ``other``."""
    def flat(name: str) -> np.ndarray:
        return pc.list_flatten(rows[name]).to_numpy()

    items, own = np.unique(flat("own"), return_inverse=True)
    partners, other = np.unique(flat("other"), return_inverse=True)
    size, partner_size = np.zeros(len(items), np.int64), np.zeros(len(partners), np.int64)
    size[own], partner_size[other] = flat("own_size"), flat("other_size")
    length = pc.list_value_length(rows["other"]).to_numpy().astype(np.int64)
    start = np.cumsum(length) - length
    row = np.repeat(np.arange(len(length)), pc.list_value_length(rows["own"]).to_numpy())
    order = np.argsort(own, kind="stable")
    own, start, length = own[order], start[row[order]], length[row[order]]
    # Pairs are counted some millions at a time, in the order of the items. The counts
    # of an item that may go on are held back and added to those of the next part.
    part = np.cumsum(length) // PART_PAIRS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(own)]
    held, held_count = np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = []
    for a, b in pairwise(cuts):
        n = length[a:b]
        at = np.arange(n.sum()) + np.repeat(start[a:b] - np.cumsum(n) + n, n)
        pair, count = np.unique(np.repeat(own[a:b], n) * len(partners) + other[at],
                                return_counts=True)
        if len(held):
            same = np.searchsorted(pair, (held[-1] // len(partners) + 1) * len(partners))
            both, where = np.unique(np.concatenate([held, pair[:same]]), return_inverse=True)
            total = np.zeros(len(both), np.int64)
            np.add.at(total, where, np.concatenate([held_count, count[:same]]))
            pair = np.concatenate([both, pair[same:]])
            count = np.concatenate([total, count[same:]])
        done = len(pair) if b == len(own) else np.searchsorted(pair, own[b - 1] * len(partners))
        held, held_count = pair[done:], count[done:]
        i, j = np.divmod(pair[:done], len(partners))
        two = items[i] != partners[j]
        i, j, count = i[two], j[two], count[:done][two]
        jaccard = count / (size[i] + partner_size[j] - count)
        some = _among_best(i, jaccard, k)
        some = some[np.lexsort((j[some], -count[some], -jaccard[some], i[some]))]
        first = np.searchsorted(i[some], i[some])
        some = some[np.arange(len(some)) - first < k]
        found.append(pa.table({"item": items[i[some]], "similar": partners[j[some]],
                               "together": count[some], "jaccard": jaccard[some]}))
    return pa.concat_tables(found)


def _among_best(group: np.ndarray, value: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest distinct values stand in each run of equal groups."""
    if not len(group):
        return np.zeros(0, np.int64)
    first = np.flatnonzero(np.diff(group, prepend=-1))
    length = np.diff(np.append(first, len(group)))
    left = value.copy()
    for _ in range(k):
        left[left == np.repeat(np.maximum.reduceat(left, first), length)] = -1
    return np.flatnonzero(left == -1)
