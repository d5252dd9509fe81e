"""The line field against full enumeration, and its training."""

from itertools import product

import numpy as np

from starmart.llm.line_quality import MEASURES, LineField, Lines, marginals, with_neighbours
from starmart.llm.samples import maximise

TEXTS = [b"one line", b"a b\nc!\n\n$$ 12\nlast. one", b"", b" \n\t", b"x\nx\nx"]


def test_marginals_equal_full_enumeration():
    rng = np.random.default_rng(3)
    lines = Lines(TEXTS)
    evidence, change = rng.normal(size=(len(lines.own), 2)), rng.normal(size=(2, 2))
    p, _, total = marginals(evidence, change, lines.bounds)
    for i, (a, b) in enumerate(zip(lines.bounds[:-1], lines.bounds[1:], strict=True)):
        weights = {y: np.exp(sum(evidence[a + t, k] for t, k in enumerate(y))
                             + sum(change[j, k] for j, k in zip(y, y[1:], strict=False)))
                   for y in product((0, 1), repeat=b - a)}
        assert np.isclose(np.exp(total[i]), sum(weights.values()))
        for t in range(b - a):
            good = sum(w for y, w in weights.items() if y[t]) / sum(weights.values())
            assert np.isclose(p[a + t, 1], good)


def test_slopes_equal_differences_of_the_likelihood():
    rng = np.random.default_rng(4)
    lines, labels = Lines(TEXTS), np.array([1, 0, 1, 0, 0])
    at = rng.normal(size=6 * MEASURES + 4)
    out = LineField(at).likelihood(lines.own, lines.bounds, labels)
    assert out[0] == 3
    for i in rng.choice(len(at), 20, replace=False):
        step = np.eye(len(at))[i] * 1e-5
        up, down = (LineField(at + s).likelihood(lines.own, lines.bounds, labels)[1] for s in (step, -step))
        assert np.isclose(out[2 + i], (up - down) / 2e-5, atol=1e-6)


def test_neighbours_stay_within_a_text():
    lines = Lines([b"a b c\nd", b"e"])
    x = with_neighbours(lines.own, lines.bounds)
    assert not x[0, MEASURES:2 * MEASURES].any() and not x[1, 2 * MEASURES:].any()
    assert not x[2, MEASURES:].any() and (x[0, 2 * MEASURES:] == lines.own[1]).all()


def test_maximise_finds_the_top_of_a_narrow_hill():
    scale, top = np.logspace(-1, 1, 30), np.linspace(-1, 1, 30)
    found = maximise(lambda x: (-scale @ (x - top) ** 2 / 2, -scale * (x - top)), np.zeros(30), flat=1e-7)
    assert np.allclose(found, top, atol=1e-4)
