"""Clusters and codes of vectors against plain versions that compare everything."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from balancete.llm.clusters import cluster_vectors
from balancete.llm.codes import encode_vectors, hilbert_positions

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, cluster string, error string"


def _vectors(spark, rng, n, components, spread=0.3):
    """Vectors around a few places, made up for the tests, with repeated rows and broken ones."""
    places = rng.normal(size=(5, components))
    values = (places[rng.integers(0, 5, n)] + spread * rng.normal(size=(n, components))).astype(np.float32)
    rows = [(i, v.tolist(), [None, 1, 2][i % 3]) for i, v in enumerate(values)]
    rows += rows[:7] + [(n, rows[3][1], 5)]
    broken = [None, [None] * components, [float("nan")] * components, [float("inf"), *[0.0] * (components - 1)]]
    odd = [(n + 1 + i, v, 9) for i, v in enumerate(broken)]
    other = [(n + 9, [0.5] * (components + 1), None), (n + 10, [], 2)]
    mixed = rows + odd + other
    random.Random(3).shuffle(mixed)
    return rows, other, spark.createDataFrame([(*r, "x", "x", "x", "x") for r in mixed], SCHEMA).repartition(5)


def _means(points, chosen, entries):
    return np.stack([points[chosen == k].sum(0) // (chosen == k).sum() if (chosen == k).any() else e for k, e in enumerate(entries)])


def _distances(points, entries):
    return ((points[:, None] - entries) ** 2).sum(2)


@pytest.mark.parametrize("n, components, clusters, rounds", [(700, 64, 8, 10), (300, 6, 20, 9), (5, 4, 8, 2)])
def test_clusters_equal_plain_version(spark, n, components, clusters, rounds):
    rows, _, df = _vectors(spark, np.random.default_rng(n), n, components)
    points = np.floor(1024 * np.array([r[1] for r in rows], dtype=np.float64)).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest())
    centroids = points[order[:clusters]]
    for _ in range(rounds):
        centroids = _means(points, _distances(points, centroids).argmin(1), centroids)
    distances = _distances(points, centroids)
    cluster = distances.argmin(1)
    want = sorted((r[0], int(k), int(d[k]), int(distances.min(1)[cluster == k].sum()), int(distances.min(1).sum()), centroids[k].tolist())
                  for r, k, d in zip(rows, cluster, distances))
    assert sorted(map(tuple, cluster_vectors(df, clusters, rounds, components=components).collect())) == want


@pytest.mark.parametrize("n, components, entries", [(900, 64, 16), (333, 16, 7), (6, 8, 16)])
def test_codes_equal_plain_version(spark, n, components, entries):
    rows, other, df = _vectors(spark, np.random.default_rng(n), n, components)
    points = np.floor(4096 * np.array([r[1] for r in rows], dtype=np.float64)).astype(np.int64).reshape(len(rows), 8, -1)
    first = sorted(range(len(rows)), key=lambda i: rows[i][:2])[:entries]
    codes, error, books = [], 0, []
    for p in range(8):
        book = points[first, p]
        for _ in range(6):
            book = _means(points[:, p], _distances(points[:, p], book).argmin(1), book)
        distances = _distances(points[:, p], book)
        codes.append(distances.argmin(1))
        error += distances.min(1)
        books.append(book)
    by_label = {}
    for r, e in zip(rows, error):
        by_label[r[2]] = by_label.get(r[2], 0) + int(e)
    want = [(r[0], "".join(f"{c[i]:02x}" for c in codes), int(error[i]), by_label[r[2]]) for i, r in enumerate(rows)]
    want += [(r[0], None, None, by_label.get(r[2])) for r in other]
    got, got_books = encode_vectors(df, entries=entries, components=components)
    assert (got_books == np.array(books)).all()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert cluster_vectors(none).collect() == [] and encode_vectors(none)[0].collect() == []


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(256)] * 2, indexing="ij"), -1).reshape(-1, 2)
    positions = hilbert_positions(cells)
    walk = cells[np.argsort(positions)]
    assert len(set(positions.tolist())) == len(cells) and (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_too_large_components_stop_the_job(spark):
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64)], "vec_id long, embedding array<double>")).collect()
