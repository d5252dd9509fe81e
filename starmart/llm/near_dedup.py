"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

A sketch has ``BINS`` coordinates. In each round every shingle of a text lands
in one hashed bin, which keeps its smallest value; values of earlier rounds are
smaller. Rounds go on until all bins are filled, and the second half of them
visits the bins one by one, so every coordinate is filled even for texts of one
shingle, while long texts are done after one round. Two sketches agree in a
coordinate with a chance equal to the texts' similarity.

Documents with equal shingle sets form a class, and one of each class goes on.
Classes that agree in a whole band of coordinates are candidates. The hub of a
band is the class with the most company over all its bands. All classes are
compared with their hubs first, which links most copies of a text at once. Only
the classes left outside their hub's component are then compared with the others
around that hub, slice by slice, and report one link for each component they
reach. Links are always confirmed on the full shingle sets.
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

SHINGLE = 5
#: Texts of similarity 0.75 miss all of 32 bands of 4 coordinates once in 200,000 times.
BINS, BAND = 128, 4
#: So many texts of one group are compared with so many others in one task.
SLICE = 500


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, sorted.

    A text of fewer than ``SHINGLE`` words has one shingle, one without words none.
    """
    words = HashedWords([t.lower() for t in texts])
    hashes = words.hashes
    windows = window_hashes(hashes, SHINGLE)
    out = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        out.append(np.unique(windows[a:b - SHINGLE + 1]) if b - a >= SHINGLE
                   else window_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
    return out


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The similarity sketch of each non-empty set, one row for each."""
    size = np.array([len(s) for s in sets], np.int64)
    out = np.full((len(sets), BINS), np.iinfo(np.uint64).max, np.uint64)
    flat = out.reshape(-1)
    items, owner = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(sets)), size)
    shift = np.uint64(64 - (BINS - 1).bit_length())
    for turn in range(2 * BINS):
        value = mix(items + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
        place = (value >> shift).astype(np.int64) if turn < BINS else turn - BINS
        np.minimum.at(flat, owner * BINS + place, (mix(value) >> np.uint64(8)) | np.uint64(turn << 56))
        unfilled = (out == np.iinfo(np.uint64).max).any(axis=1)
        keep = unfilled[owner]
        if not keep.any():
            break
        items, owner = items[keep], owner[keep]
    return out


def _bands(sketch: np.ndarray) -> np.ndarray:
    parts = sketch.reshape(len(sketch), BINS // BAND, BAND)
    key = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2])
    for i in range(BAND):
        key = mix(key * np.uint64(3) + parts[:, :, i])
    return key.view(np.int64)


def _sketch_documents(docs: DataFrame) -> DataFrame:
    """Each document's number of shingles, two hashes of its whole set, and its band keys."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames):
            sets = shingle_sets(list(block["text"]))
            some = np.array([len(s) > 0 for s in sets], bool)
            keys = iter(_bands(sketches([s for s in sets if len(s)])))
            with np.errstate(over="ignore"):
                yield pd.DataFrame({
                    "doc_id": block["doc_id"].astype("Int64"), "n": [len(s) for s in sets],
                    "set1": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "set2": [int(mix(s + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "bands": [next(keys) if x else [] for x in some]})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInPandas(
        run, "doc_id long, n long, set1 long, set2 long, bands array<long>")


def _similar(one: np.ndarray, other: np.ndarray, both: np.ndarray, percent: int) -> np.ndarray:
    return 100 * both >= percent * (one + other - both)


def _linked_to_hub(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose full shingle sets are similar enough."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, kept = None, None
        for frame in frames:
            for block in blocks([frame], "text_a"):
                sets = shingle_sets(list(block["text_a"]))
                good = []
                for one, b, text in zip(sets, block["b"], block["text_b"], strict=True):
                    if b != last:
                        last, kept = b, shingle_sets([text])[0]
                    both = len(np.intersect1d(one, kept, assume_unique=True))
                    good.append(_similar(len(one), len(kept), both, percent))
                yield block.loc[good, ["a", "b"]]

    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInPandas(run, "a long, b long").checkpoint())


def _links_around_hubs(around: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links of the classes outside their hub's component with all others around the hub.

    ``around`` has the hub ``b``, a class ``id`` near it, its ``component`` and
    whether it is ``outside``. Outsiders and all classes are cut into slices,
    and each pair of slices is one group of bounded size.
    """
    sizes = (around.groupBy("b").agg(F.count("*").alias("m"), F.count_if("outside").alias("o"))
             .where("o > 0 AND m > 2")
             .select("b", F.ceil(F.col("m") / SLICE).alias("m"), F.ceil(F.col("o") / SLICE).alias("o")))
    sized = around.join(sizes, "b").withColumn("_hash", F.xxhash64("id"))
    columns = ["b", "id", "component"]
    outsiders = sized.where("outside").select(
        *columns, F.lit(True).alias("outside"), F.expr("pmod(_hash, o)").alias("i"),
        F.explode(F.expr("sequence(0, m - 1)")).alias("j"))
    everyone = sized.select(
        *columns, F.lit(False).alias("outside"), F.explode(F.expr("sequence(0, o - 1)")).alias("i"),
        F.expr("pmod(_hash, m)").alias("j"))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        distinct = group.drop_duplicates("id")
        sets = dict(zip(distinct["id"], shingle_sets(list(distinct["text"])), strict=True))
        rest = group[~group["outside"]]
        ids, component = rest["id"].to_numpy(), rest["component"].to_numpy()
        size = np.array([len(sets[i]) for i in ids])
        shingles = np.concatenate([sets[i] for i in ids]) if len(ids) else np.zeros(0, np.uint64)
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], np.repeat(np.arange(len(ids)), size)[order]
        found = []
        for one, own in group.loc[group["outside"], ["id", "component"]].itertuples(index=False):
            first = np.searchsorted(shingles, sets[one], "left")
            count = np.searchsorted(shingles, sets[one], "right") - first
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            both = np.bincount(owner[at], minlength=len(ids))
            good = np.flatnonzero(_similar(len(sets[one]), size, both, percent) & (component != own))
            _, each = np.unique(component[good], return_index=True)
            found += [(one, other) for other in ids[good[each]]]
        return pd.DataFrame(found, columns=["a", "b"])

    return (outsiders.union(everyone).join(texts.toDF("id", "text"), "id").groupBy("b", "i", "j")
            .applyInPandas(run, "a long, b long").checkpoint())


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group the documents whose shingle sets are at least ``percent`` similar, directly or in chains.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id of the group) and ``kept`` (whether it is
    the document's own). NULL and empty texts are groups of their own. Rows
    without an id are linked with nothing and kept. Ids should be unique; rows
    that share an id share a group.
    """
    checkpoint_dir(docs.sparkSession)
    sketched = _sketch_documents(docs).checkpoint()
    same = ["n", "set1", "set2"]
    known = sketched.where("n > 0 AND doc_id IS NOT NULL")
    classes = known.groupBy(*same).agg(F.min("doc_id").alias("id"),
                                       F.min_by("bands", "doc_id").alias("bands")).checkpoint()
    member = classes.select("id", "n", F.explode("bands").alias("band"))
    crowd = member.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    member = member.join(crowd, "band").checkpoint()
    # The hub of a band is the class with the most company over all its bands.
    company = member.groupBy("id").agg(F.sum("size").alias("company"))
    hub = (member.join(company, "id").groupBy("band")
           .agg(F.max(F.struct("company", "id", "n")).alias("hub"))
           .select("band", F.col("hub.id").alias("b"), F.col("hub.n").alias("n_b")))
    near = member.join(hub, "band").select("id", "n", "b", "n_b").distinct().checkpoint()
    ends = near.where("id != b").select(F.explode(F.array("id", "b")).alias("doc_id")).distinct()
    texts = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
             .join(ends, "doc_id", "left_semi").dropDuplicates(["doc_id"]).checkpoint())
    alike = f"100 * least(n, n_b) >= {percent} * greatest(n, n_b)"
    pairs = near.where(f"id != b AND {alike}").select(F.col("id").alias("a"), "b")
    links = _linked_to_hub(pairs, texts, percent)
    found = connected_components(links)
    own = found.toDF("id", "component")
    around = (near.join(own, "id", "left").join(found.toDF("b", "component_b"), "b", "left")
              .select("b", "id", F.coalesce("component", "id").alias("component"),
                      F.coalesce("component_b", "b").alias("component_b"))
              .withColumn("outside", F.expr("component != component_b")))
    more = _links_around_hubs(around.drop("component_b"), texts, percent)
    if not more.isEmpty():
        found = connected_components(links.union(more))
    group = (classes.join(found, classes["id"] == found["node"], "left")
             .select(*same, F.coalesce("component", "id").alias("component_id")))
    report = sketched.drop("bands").join(group, same, "left")
    lone = F.coalesce("component_id", "doc_id")
    return report.select("doc_id", F.col("n").alias("n_shingles"),
                         F.when(F.col("doc_id").isNotNull(), lone).alias("component_id"),
                         F.col("doc_id").eqNullSafe(F.when(F.col("doc_id").isNotNull(), lone)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns."""
    gone = near_duplicates(docs, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
