"""Cluster vectors around a few centroids, exactly reproducible on any number of machines.

Vectors are whole numbers, so sums and distances don't depend on the order of rows.
Comparing each vector with each centroid is avoided: distances to a few pivots are
measured once and serve several rounds.  They place each vector as the apex of a
simplex whose base the pivots form.  The distance of two apexes is never more than
that of the vectors, and with one apex mirrored at the base never less.  Only
centroids that these bounds leave open are compared with the vector itself.  The
bounds are close where centroids lie near the plane of the pivots, so the pivots are
centroids of the last two rounds, renewed every few rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.storage import stored
from balancete.llm.vectors import SUMS, floor_means, lists, matrix, sum_rows, usable, whole_numbers

_FLATTEST = 1e-4  # a pivot this close to the others' plane, by squared distance, adds rounding errors only
_SLACK = 4e-6  # rounding errors of squared bounds stay below this share of the squared distances
_PIVOTS = 16
_ROUNDS_PER_PLACE = 4


class Simplex:
    """A base of pivots, of which each stands on the plane of those before it."""

    def __init__(self, vectors: np.ndarray):
        self.pivots, self.base = vectors[:1], np.zeros((1, 0))
        for v in vectors[1:]:
            apex = self.apexes(v[None])[0]
            if apex[-1] ** 2 > _FLATTEST * (apex**2).sum():
                self.pivots = np.vstack([self.pivots, v])
                self.base = np.vstack([np.pad(self.base, ((0, 0), (0, 1))), apex])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of each vector as an apex above the base; the last one is its height."""
        far = np.stack([((vectors - p) ** 2).sum(1) for p in self.pivots], axis=1).astype(np.float64)
        out = np.zeros((len(vectors), len(self.pivots)))
        for i in range(1, len(self.pivots)):
            corner = self.base[i]
            along = ((corner**2).sum() + far[:, 0] - far[:, i]) / 2 - out[:, : i - 1] @ corner[: i - 1]
            out[:, i - 1] = along / corner[i - 1]
        out[:, -1] = np.sqrt(np.maximum(far[:, 0] - (out**2).sum(1), 0))
        return out


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, of equally near ones the smallest, and the squared distance.

    ``apexes`` and ``tops`` are the apexes of vectors and centroids.
    """
    size, top_size = (apexes**2).sum(1)[:, None], (tops**2).sum(1)
    heights = 2 * apexes[:, -1:] * tops[:, -1]
    level = size + top_size - 2 * apexes[:, :-1] @ tops[:, :-1].T
    open_ = level - heights <= (level + heights).min(1)[:, None] + _SLACK * (size + top_size)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.zeros(len(vectors), dtype=np.int64)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, k])
        distance = ((vectors[rows] - centroid) ** 2).sum(1)
        closer = distance < best[rows]
        best[rows[closer]], cluster[rows[closer]] = distance[closer], k
    return cluster, best


def _place(batches: Iterator[pa.RecordBatch], simplex: Simplex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        apexes = simplex.apexes(matrix(batch["vector"], simplex.pivots.shape[1]))
        yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], lists(apexes.astype(np.float32))], ["id", "vector", "apex"])


def _assigned(batches: Iterator[pa.RecordBatch], simplex: Simplex, centroids: np.ndarray):
    tops = simplex.apexes(centroids)
    for batch in batches:
        vectors = matrix(batch["vector"], centroids.shape[1])
        yield batch, vectors, *nearest(vectors, matrix(batch["apex"], tops.shape[1]), centroids, tops)


def _sum_clusters(batches: Iterator[pa.RecordBatch], simplex: Simplex, centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
    for _, vectors, cluster, _ in _assigned(batches, simplex, centroids):
        counts += np.bincount(cluster, minlength=len(centroids))
        for k in np.unique(cluster):
            totals[k] += vectors[cluster == k].sum(0)
    yield from sum_rows(totals, counts)


def _label(batches: Iterator[pa.RecordBatch], simplex: Simplex, centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch, _, cluster, distance in _assigned(batches, simplex, centroids):
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, components: int = 64,
                    seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The nearest centroid of each vector after ``rounds`` rounds: id, ``cluster``, and squared ``distance``.

    ``cluster_inertia`` and ``inertia`` sum the distances of the cluster and of
    all vectors; ``centroid`` holds the components of the centroid.  Components
    are multiplied by ``scale`` and rounded down.  Only vectors with exactly
    ``components`` finite ones take part; all others, nulls included, get no row.
    The centroids start as the vectors whose ids have the smallest hashes with
    ``seed``; null ids come last.  Repeated rows count each by itself.  Equally
    near centroids: the smallest number.  A centroid without vectors stays where
    it is.  Fewer vectors than ``clusters`` make as many centroids; an empty
    table gives an empty result.
    """
    vector = F.col(vector_col)
    whole = (vectors.where(usable(vector) & (F.size(vector) == components))
             .select(F.col(id_col).alias("id"), whole_numbers(vector, scale).alias("vector")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], dtype=np.int64).reshape(-1, components)
    id_type = whole.schema["id"].dataType.simpleString()

    def place(source: DataFrame, pivots: np.ndarray) -> tuple[Simplex, DataFrame]:
        simplex = Simplex(pivots[:_PIVOTS])
        return simplex, stored(source.mapInArrow(partial(_place, simplex=simplex), f"id {id_type}, vector array<int>, apex array<float>"), "placed-vectors")

    simplex, placed = place(whole, centroids if len(first) else np.zeros((1, components), dtype=np.int64))
    before = centroids
    for done in range(rounds if len(first) else 0):
        if done and done % _ROUNDS_PER_PLACE == 0:
            simplex, placed = place(placed, np.vstack([centroids, before]))
        moved = floor_means(placed.mapInArrow(partial(_sum_clusters, simplex=simplex, centroids=centroids), SUMS), centroids)
        if (moved == centroids).all():
            break
        before, centroids = centroids, moved
    found = stored(placed.mapInArrow(partial(_label, simplex=simplex, centroids=centroids), f"id {id_type}, cluster int, distance long"), "clusters")
    places = vectors.sparkSession.createDataFrame([(k, c) for k, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance").alias("inertia"))
    # one row for each centroid
    summary = places.join(inertia, "cluster").crossJoin(total)
    return found.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
