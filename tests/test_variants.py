"""Variant groups against comparing all pairs of rows, on rows made up for the test."""

import random

from starmart.model import STORES
from starmart.operators.components import connected_components
from starmart.plans.variants import variant_groups


def compared(row):
    return [" ".join((v or "").lower().replace("\t", " ").split(" ")).split() for v in row]


def are_variants(a, b):
    equal = sum(x == y and bool(x) for x, y in zip(a, b, strict=True))
    return equal >= 5 and all(x == y or not x or not y for x, y in zip(a, b, strict=True))


def smallest_members(rows):
    values = [compared(r) for r in rows]
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(i):
                if group[i] != group[j] and are_variants(values[i], values[j]):
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def grouped(spark, rows):
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                  "store_key long, " + ", ".join(f"{a} string" for a in STORES.attributes))
    return {r.member_key: (r.group_key, r.group_size) for r in variant_groups(table, STORES, "store").collect()}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(12):
        base = [f"{a} {rng.randrange(3)}" for a in "nlcskpe"]
        for _ in range(rng.randint(1, 14)):
            row = [rng.choice([v, v.upper(), f" {v}\t", v.replace(" ", " \t ")]) for v in base]
            for i in rng.sample(range(7), rng.randint(0, 3)):
                row[i] = rng.choice([None, "", " ", row[i], "other", "another"])
            rows.append(row)
    rows += [[None] * 7, [None] * 7, ["a", "b", "c", "d", None, None, None]] * 2
    want = smallest_members(rows)
    assert grouped(spark, rows) == {i: (g, want.count(g)) for i, g in enumerate(want)}


def test_one_large_group_without_comparing_its_pairs(spark):
    same = list("abcde")
    rows = [[*same, f"phone {i}", None] for i in range(3000)] + [[*same, None, "mail"], [*same, "x", "y"]]
    got = grouped(spark, rows)
    assert got[0] == (0, 3001) and got[3000] == (0, 3001) and got[3001] == (3001, 1)


def test_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(700)] + [(2000, 1000)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(701), 0), 1000: 1000, 2000: 1000}
