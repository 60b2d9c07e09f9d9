"""No link is lost among vectors without clusters, where walks through a graph often end early."""

import numpy as np
import pytest

from transitlens.llm import vector_dedup
from transitlens.llm.vector_dedup import linked_vectors


@pytest.mark.parametrize("n, label_of", [(6000, lambda i: "a"), (5000, lambda i: "ab"[i % 10 == 0]), (300, lambda i: "a")])
def test_links_of_scattered_vectors_equal_brute_force(spark, n, label_of):
    rng = np.random.default_rng(n)
    x = rng.normal(size=(n, 64))
    # Every second vector gets a partner at a cosine near the limit, on either side of it.
    x[1::2] = x[::2] / np.linalg.norm(x[::2], axis=1)[:, None] + rng.normal(size=(n // 2, 64)) * rng.uniform(0.005, 0.03, (n // 2, 1))
    labels = [label_of(i // 2) for i in range(n)]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    hit = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(hit, False)
    assert hit.sum() > n / 4
    rows = linked_vectors(spark.createDataFrame([(i, v.tolist(), c) for i, (v, c) in enumerate(zip(x, labels))],
                                                "vec_id long, embedding array<double>, label string"), 0.98).collect()
    assert {r.vec_id: r.n_links for r in rows} == dict(enumerate(hit.sum(1).tolist()))
    assert {r.vec_id for r in rows if not r.kept} == {i for i in range(1, n) if hit[i, :i].any()}


def test_one_vector_with_many_neighbours_does_not_lengthen_other_searches(monkeypatch):
    """A circle of vectors, each next to two others; the first is also a neighbour of all."""
    n = 400
    turn = np.arange(n) * 2 * np.pi / n
    x = np.c_[np.cos(turn), np.sin(turn)]
    lists = [sorted({(i - 1) % n, (i + 1) % n}) for i in range(n)]
    lists[0] = list(range(1, n))
    near, bounds = np.concatenate(lists), np.r_[0, np.cumsum([len(v) for v in lists])]
    compared, cosines = [], vector_dedup._cosines
    monkeypatch.setattr(vector_dedup, "_cosines", lambda queries, x, q, v: compared.append(len(q)) or cosines(queries, x, q, v))
    asked = np.arange(100, 140)
    least = np.cos(3.5 * 2 * np.pi / n)
    monkeypatch.setattr(vector_dedup, "SLACK", 0)
    q, v = vector_dedup.range_search(x, near, bounds, x[asked], asked, least)
    assert sorted(zip(q.tolist(), v.tolist())) == [(i, int(a) + d) for i, a in enumerate(asked) for d in range(-3, 4)]
    assert sum(compared) < n * len(asked) / 4


def test_vectors_that_cannot_be_compared_have_no_unit(spark):
    odd = [None, [], [0.0, 0.0], [float("nan"), 1.0], [1.0, None], [None], [float("inf"), 1.0]]
    good = [[3.0, 4.0], [-2.0], [0.0, 1e-320], [1e308, 1e308]]
    rows = [(i, v, "a") for i, v in enumerate([*odd, *good, *odd])] + [(None, [3.0, 4.0], None)]
    got = vector_dedup.unit_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").coalesce(1)).collect()
    units = [None if r.unit is None else np.frombuffer(r.unit).tolist() for r in got]
    assert [(r.vec_id, r.label) for r in got] == [(i, label) for i, _, label in rows]
    assert units == [None] * 7 + [[0.6, 0.8], [-1.0], [0.0, 1.0], pytest.approx([0.5 ** 0.5] * 2)] + [None] * 7 + [[0.6, 0.8]]
