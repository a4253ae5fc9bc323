"""Vector links against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from balancete.llm.embeddings import MultiIndex, fit_index, link_vectors
from tests.llm.test_jaccard import plain_groups


def test_visits_follow_the_distance():
    rng = np.random.default_rng(0)
    index = MultiIndex(rng.normal(size=(7, 3)), rng.normal(size=(5, 3)))
    x = rng.normal(size=(20, 6))
    all_ = np.array([[((v[:3] - a) ** 2).sum() + ((v[3:] - b) ** 2).sum() for a in index.first for b in index.second] for v in x])
    for count in (1, 4, 35):
        assert (index.visits(x, count) == np.argsort(all_, axis=1)[:, :count]).all()


@pytest.mark.parametrize("block_rows", [30, 2000])
def test_links_against_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 16))
    x = np.concatenate([base, base[:60] + 0.2 * rng.normal(size=(60, 16)), base[:1] + 0.15 * rng.normal(size=(90, 16)), 3 * base[:5]])
    x = x.astype(np.float32).astype(np.float64)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [1.0] * 15 + [None]), (903, [float("nan")] + [1.0] * 15), (904, [float("inf")] * 16), (905, [1.0]), (906, [])]
    vectors = spark.createDataFrame(rows + [(*o, 1) for o in odd] + rows[:3], "vec_id long, embedding array<double>, copies int").repartition(4)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    pairs = [(a, b) for a, b in np.argwhere(unit @ unit.T >= 0.9).tolist() if a < b]
    got = {r.vec_id: r for r in link_vectors(vectors, block_rows=block_rows).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, _ in odd)
    links = np.bincount(np.array(pairs).ravel(), minlength=len(x))
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    root = plain_groups(range(len(x)), pairs)
    assert np.mean([got[i].component_id == root[i] for i in range(len(x))]) > 0.97


def test_visits_find_rare_links(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, bytearray(v.tobytes())) for i, v in enumerate(x)], "id long, vector binary")
    index, count = fit_index(vectors, 0.9, 0.995, cell_rows=20)
    near = x + 0.45 * rng.normal(size=x.shape) / np.sqrt(32)
    alike = (x * near).sum(1) / np.linalg.norm(near, axis=1) >= 0.9
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    met = (index.visits(x, count) == index.visits(near, 1)).any(1)
    assert alike.sum() > 1000 and met[alike].mean() >= 0.97


def test_each_length_links_within_itself(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(5)] + [(10, [1.0, 2.0]), (11, [2.0, 4.0]), (12, [2.0, -1.0]), (13, [1.0, 2.01]), (20, [1.0, 2.0, 3.0, 0.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {i: (4, 0) for i in range(5)} | {10: (2, 10), 11: (2, 10), 12: (0, 12), 13: (2, 10), 20: (0, 20)}


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert link_vectors(empty).collect() == []
