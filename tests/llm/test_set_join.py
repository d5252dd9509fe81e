"""The join of similar shingle sets against comparing all pairs, on texts made up for the tests."""

import random

import numpy as np

from starmart.llm import set_join


def shingles(text):
    words = (text or "").lower().split()
    many = max(1, len(words) - 2) if words else 0
    return frozenset(tuple(words[i:i + 3]) for i in range(many))


def linked(a, b, percent=90):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def smallest_reachable(sets):
    """For each set, the smallest number that links reach, by comparing all pairs."""
    group = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if linked(a, sets[j]) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return words


def test_components_equal_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(set_join, "SLICE", 7)
    rng = random.Random(7)
    texts = []
    for size in (12, 40, 90, 200, 200):
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(size)]
        # Chains of edits drift apart; each step may or may not stay a link.
        for _ in range(12):
            texts.append(" ".join(base))
            texts.append(" ".join(edited(rng, base, rng.randint(0, 1 + size // 60))))
            base = edited(rng, base, rng.randint(0, 1 + size // 50))
    rng.shuffle(texts)
    got = {r["doc_id"]: r for r in set_join.similar_documents(documents(texts)).collect()}
    sets = [shingles(t) for t in texts]
    assert [got[i]["component_id"] for i in range(len(texts))] == smallest_reachable(sets)
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_linked_sets_share_a_block():
    rng = random.Random(8)
    for _ in range(2000):
        one = {rng.getrandbits(64) for _ in range(rng.randint(8, 300))}
        gone = rng.randint(0, len(one) // 9)
        other = set(sorted(one, key=lambda x: x * 7 % 1009)[gone:])
        other |= {rng.getrandbits(64) for _ in range(rng.randint(0, len(one) // 9 - gone + 1))}
        if one != other and linked(one, other):
            a, b = set_join.block_keys([np.array(sorted(s), np.uint64) for s in (one, other)], 90)
            assert set(a) & set(b)


def test_derived_overlaps_are_exact():
    rng = np.random.default_rng(9)
    base = rng.integers(0, 1 << 40, 200).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(200) < 0.95], rng.integers(0, 99, 5).astype(np.uint64)]))
            for _ in range(20)] + [np.arange(5, dtype=np.uint64)]
    for i, overlap in set_join.answers(sets, set_join.IndexLists(sets)):
        assert overlap.tolist() == [len(np.intersect1d(sets[i], s)) for s in sets]


def test_odd_rows(documents):
    texts = [None, "", " \n\t ", "One two", "one TWO", "one two three", None]
    docs = documents([*texts, "one two"], [*range(len(texts)), None])
    rows = {r["doc_id"]: tuple(r)[1:] for r in set_join.similar_documents(docs).collect()}
    assert rows == {0: (0, 0), 1: (0, 1), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (1, 5), 6: (0, 6),
                    None: (1, None)}
    assert set_join.similar_documents(docs.where("false")).count() == 0
