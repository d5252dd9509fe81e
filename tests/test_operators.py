"""Operators on small rows built here, checked against brute-force Python."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import pairs
from starmart.operators.dedup import first_row_per_key
from starmart.operators.lookup import CONCAT, NULL_SAFE, PLAIN, lookup_key
from starmart.operators.pairs import cooccurrence_counts
from starmart.operators.sequence import previous_row, running_totals, sequence_number


def _rows(spark, n=400, seed=7):
    rng = random.Random(seed)
    data = []
    for i in range(n):
        # One hot group holds a third of the rows; values repeat and can be NULL.
        g = "hot" if i % 3 == 0 else rng.choice(["a", "b", None, "c"])
        v = rng.choice([None, 1, 2, 2, 3, 5, 8])
        data.append((i, g, v, rng.choice(["x", "y", None])))
    return spark.createDataFrame(data, "id long, g string, v int, s string")


def test_sequence_number_is_dense_and_ordered(spark):
    df = _rows(spark).repartition(5)
    out = sequence_number(df, ["v", "s", "id"], "n", start=10).collect()
    got = sorted((r.n, r.id) for r in out)
    want = sorted(df.collect(), key=lambda r: ((r.v is not None, r.v or 0),
                                               (r.s is not None, r.s or ""), r.id))
    assert [n for n, _ in got] == list(range(10, 10 + len(want)))
    assert [i for _, i in got] == [r.id for r in want]


SLICES = pytest.mark.parametrize("slices", [None, "floor(id / 7)"])


@SLICES
def test_running_totals_match_a_window(spark, slices):
    df = _rows(spark)
    order = [F.col("id").asc()]
    got = {r.id: r.t for r in running_totals(df, ["g"], order,
                                             {"t": F.coalesce("v", F.lit(0))}, slices=slices and F.expr(slices)).collect()}
    w = Window.partitionBy("g").orderBy("id")
    want = {r.id: r.t for r in df.select(
        "id", F.sum(F.coalesce("v", F.lit(0))).over(w).alias("t")).collect()}
    assert got == want


@SLICES
def test_previous_row_matches_lag(spark, slices):
    df = _rows(spark)
    got = {r.id: (r.prev_v, r.prev_s, r.prev_exists)
           for r in previous_row(df, ["g"], [F.col("id").asc()], ["v", "s"],
                                slices=slices and F.expr(slices)).collect()}
    w = Window.partitionBy("g").orderBy("id")
    want = {r.id: (r.pv, r.ps, r.rn > 1) for r in df.select(
        "id", F.lag("v").over(w).alias("pv"), F.lag("s").over(w).alias("ps"),
        F.row_number().over(w).alias("rn")).collect()}
    assert got == want


def test_cooccurrence_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(b, rng.randrange(40)) for b in range(60) for _ in range(rng.randrange(1, 6))]
    rows += [(999, i) for i in range(150)]       # one basket far larger than a slice
    rows += [(None, 1), (5, None), (7, 3), (7, 3)]  # NULLs and a repeated line
    df = spark.createDataFrame(rows, "basket long, item long")
    got = {(r.item_a, r.item_b): r.together
           for r in cooccurrence_counts(df, "basket", "item", slice_items=16).collect()}
    baskets = defaultdict(set)
    for b, i in rows:
        if b is not None and i is not None:
            baskets[b].add(i)
    want = Counter(p for items in baskets.values()
                   for p in itertools.combinations(sorted(items), 2))
    assert got == dict(want)


def test_most_similar_items_match_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(b, rng.randrange(60) ** 2) for b in range(80) for _ in range(rng.randrange(1, 8))]
    rows += [(999, i) for i in range(150)]          # one basket far larger than the others
    rows += [(b, 7) for b in range(80)]             # an item in most baskets
    rows += [(None, 1), (5, None), (9, 3), (9, 3), (1000, 5000)]  # NULLs, a repeat, a lone item
    df = spark.createDataFrame(rows, "basket long, item long")
    holding = defaultdict(set)
    for b, i in rows:
        if b is not None and i is not None:
            holding[i].add(b)
    want = set()
    for i, own in holding.items():
        found = [(-len(own & other) / len(own | other), -len(own & other), j)
                 for j, other in holding.items() if j != i and own & other]
        want |= {(i, rank, j, -n, -jaccard)
                 for rank, (jaccard, n, j) in enumerate(sorted(found)[:3], 1)}
    for slice_rows in (10_000, 100):                # one slice and several
        got = pairs.most_similar_items(df, "basket", "item", 3, blocks=4, slice_rows=slice_rows)
        assert {tuple(r) for r in got.select("item", "rank", "similar", "together",
                                             "jaccard").collect()} == want
    monkeypatch.setattr(pairs, "PART_PAIRS", 50)    # items whose pairs take several parts
    met = pairs.basket_meetings(pairs.basket_items(df, "basket", "item"), 1, 1).toArrow()
    found = pairs._most_similar(met, 3).to_pylist()
    assert {tuple(r.values()) for r in found} == {(i, j, n, jac) for i, _, j, n, jac in want}


def test_large_baskets_are_copied_once_for_each_block(spark):
    df = spark.range(300).selectExpr("1L AS basket", "id AS item")
    met = pairs.basket_meetings(pairs.basket_items(df, "basket", "item"), 8, 2)
    sent = met.selectExpr("sum(size(own)) AS own", "sum(size(other)) AS other").first()
    assert (sent.own, sent.other) == (2 * 300, 8 * 300)


def test_first_row_per_key_takes_first_in_order(spark):
    df = spark.createDataFrame(
        [(1, 5, "b"), (1, 3, None), (1, 3, "a"), (2, None, "z"), (2, 1, "y"), (None, 0, "n")],
        "k long, o long, a string")
    got = {r.k: (r.o, r.a) for r in first_row_per_key(df, "k", ["o", "a"], ["o", "a"]).collect()}
    assert got == {1: (3, None), 2: (None, "z")}


def test_lookup_modes(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, "a", "x"), (3, "a|", "|x")],
                                 "id long, p string, q string")
    dim = spark.createDataFrame([(10, "a", None), (11, "a", "x"), (12, "a||", "x")],
                                "key long, p string, q string")
    null_safe = {r.id: r.key for r in lookup_key(rows, dim, "key", ["p", "q"], NULL_SAFE)
                 .collect()}
    plain = {r.id: r.key for r in lookup_key(rows, dim, "key", ["p", "q"], PLAIN).collect()}
    concat = sorted((r.id, r.key) for r in lookup_key(rows, dim, "key", ["p", "q"], CONCAT)
                    .collect())
    assert null_safe == {1: 10, 2: 11, 3: None}
    assert plain == {1: None, 2: 11, 3: None}
    # NULL counts as '' in the text key, and ('a|', '|x') and ('a||', 'x') both join to
    # 'a||||x', so the text key matches rows whose columns differ.
    assert concat == [(1, 10), (2, 11), (3, 12)]


def test_previous_period_matches_brute_force(spark):
    from starmart.plans.analytics import with_previous_period

    rng = random.Random(11)
    data = []
    for k in ["hot", "a", None]:
        # Periods with gaps; a NULL key is a group of its own; values may be NULL.
        for i in sorted(rng.sample(range(40), 25 if k == "hot" else 8)):
            data.append((k, i, rng.choice([None, 0, 3, 7, 12])))
    df = spark.createDataFrame(data, "k string, _idx int, v int")
    got = {(r.k, r._idx): (r.v, r._prev)
           for r in with_previous_period(df, ["k"], ["v"], "v").collect()}
    by_key = {(k, i): v for k, i, v in data}
    want = {(k, i): (v, by_key.get((k, i - 1))) for k, i, v in data}
    assert got == want


def test_sequence_number_spreads_repeated_rows(spark):
    # Most rows are one repeated row; numbering stays dense and the repeated
    # rows are split over several range partitions.
    data = [(1, "same")] * 3000 + [(i, f"v{i}") for i in range(500)]
    df = spark.createDataFrame(data, "a int, b string").repartition(6)
    out = sequence_number(df, ["a", "b"], "n", num_partitions=6)
    assert sorted(r.n for r in out.collect()) == list(range(1, 3501))
    ordered = sorted(data, key=lambda r: (r[0], r[1]))
    assert [(r.a, r.b) for r in out.orderBy("n").collect()] == ordered
    per_part = (out.where(F.col("b") == "same").select(F.spark_partition_id().alias("p"))
                .distinct().count())
    assert per_part > 1
