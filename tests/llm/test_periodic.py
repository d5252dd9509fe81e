"""Periodic runs against brute force over all periods, on texts made up for the tests."""

import random

import numpy as np
import pytest

from starmart.llm import periodic
from starmart.llm.words import HashedWords


def all_runs(words):
    """Every run as (start, end, period), found by comparing the words at every distance."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i > start and i + p - start >= max(periodic.MIN_RUN, 2 * p):
                found.setdefault((start, i + p), p)
            i += i == start
    return sorted((s, e, p) for (s, e), p in found.items())


def made_up(rng):
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 60]))}" for _ in range(rng.randint(0, 300))]
    for _ in range(rng.randint(0, 2)):
        if len(words) > 12:
            a = rng.randrange(len(words))
            p = 1 + (len(words) - a) // rng.randint(2, 6)
            words[a:] = [words[a + i % p] for i in range(len(words) - a)]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        texts = [made_up(rng) for _ in range(3)]
        words = HashedWords([" ".join(t).encode() for t in texts])
        want = [(s + b, e + b, p) for t, b in zip(texts, words.bounds.tolist())
                for s, e, p in all_runs(t)]
        assert [tuple(r) for r in periodic.periodic_runs(words).tolist()] == want


@pytest.mark.parametrize("size", [8, 32, 64, 2048, 65536])
def test_transform_convolves_exactly(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(0, 100, (2, size, 2)).astype(float)
    back = periodic.transform(periodic.transform(a) * periodic.transform(b) % periodic.PRIME, inverse=True)
    place = rng.integers(size)
    want = sum(a[i, 1] * b[(place - i) % size, 1] for i in range(size))
    assert (back[place, 1] - want) % periodic.PRIME == 0


def test_longest_blocks_and_windows():
    rng = random.Random(4)
    part = [str(rng.randrange(10 ** 6)) for _ in range(90_000)]
    words = HashedWords([" ".join(part * 2 + part[:7]).encode(), b"a " * 500_000])
    assert periodic.periodic_runs(words).tolist() == [[0, 180_007, 90_000], [180_007, 680_007, 1]]


def test_collapsed_texts_of_odd_rows(documents):
    texts = [None, "", " \n\t ", "one two", "go\tgo\n" * 9, "x " + "a b c " * 5 + "a y", "go\tgo\n" * 9]
    docs = documents([*texts, "no id"], [*range(len(texts)), None])
    rows = periodic.collapse_periodic_runs(docs).collect()
    got = {r["doc_id"]: (r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in rows}
    assert got[0] == got[1] == got[2] == (0, [], "")
    assert got[3] == (2, [], "one two") and got[None][2] == "no id"
    assert got[4] == got[6] == (18, [(0, 18, 1)], "go")
    assert got[5] == (18, [(1, 16, 3)], "x a b c y")
    assert periodic.collapse_periodic_runs(docs.where("false")).count() == 0
