"""Find near-duplicate vectors with an inverted multi-index.

Vectors are cut in half, and each half has its own codebook.  A cell is a pair
of codewords, so two small codebooks make a fine grid.  Every vector is stored
in the cell of its nearest codewords.  As a query it visits cells in order of
distance, nearest pair of codewords first (the multi-sequence order).  How many
cells it visits follows from a measurement: sample queries are compared with
all vectors, and the visits must cover the target share of each query's links,
on average.  A query without links gets a made copy that is just similar enough.
Every vector met in a visited cell is then checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.groups import LINKS, connected_components, count_links
from balancete.llm.storage import stored


def _distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ codes.T + (codes * codes).sum(1)


def fit_codebook(x: np.ndarray, size: int, seed: int, rounds: int = 12) -> np.ndarray:
    """Codewords by k-means; as many as there are distinct rows at most."""
    distinct = np.unique(x, axis=0)
    codes = distinct[np.random.default_rng(seed).permutation(len(distinct))[:size]]
    for _ in range(rounds):
        near = _distances(x, codes).argmin(1)
        n = np.bincount(near, minlength=len(codes))
        sums = np.stack([np.bincount(near, weights=c, minlength=len(codes)) for c in x.T], axis=1)
        codes = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], codes)
    return codes


@dataclass
class MultiIndex:
    """Codebooks of the two halves of a vector."""

    first: np.ndarray
    second: np.ndarray

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def visits(self, x: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each vector, nearest first.

        With both codebooks sorted by distance, the pair at places (i, j) is no
        nearer than the (i+1)*(j+1) pairs before it, so only pairs with a
        product of at most ``count`` need to be ranked.
        """
        half = self.first.shape[1]
        near = [_distances(part, codes) for part, codes in ((x[:, :half], self.first), (x[:, half:], self.second))]
        order = [np.argsort(d, axis=1, kind="stable") for d in near]
        near = [np.take_along_axis(d, o, axis=1) for d, o in zip(near, order, strict=True)]
        i, j = np.array([(i, j) for i in range(len(self.first)) for j in range(min(len(self.second), count // (i + 1)))]).T
        best = np.argsort(near[0][:, i] + near[1][:, j], axis=1, kind="stable")[:, :count]
        return np.take_along_axis(order[0], i[best], axis=1) * len(self.second) + np.take_along_axis(order[1], j[best], axis=1)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def _unit(batches: Iterator[pd.DataFrame], dims: int) -> Iterator[pd.DataFrame]:
    """Vectors scaled to length 1; without those that have none."""
    for batch in batches:
        out = []
        for i, values in zip(batch["id"], batch["vector"], strict=True):
            x = np.array([np.nan if v is None else v for v in values] if values is not None else [], dtype=np.float64)
            top = np.abs(x).max(initial=0)
            if len(x) == dims and np.isfinite(x).all() and top > 0:
                x = x / top
                out.append((i, (x / np.sqrt((x * x).sum())).tobytes()))
        yield pd.DataFrame(out, columns=["id", "vector"])


def _link_ranks(batches: Iterator[pd.DataFrame], index: MultiIndex, ids: np.ndarray, queries: np.ndarray,
                similarity: float) -> Iterator[pd.DataFrame]:
    """For the links of each sample query to other vectors: how many cells the query visits until it meets them."""
    place = np.argsort(index.visits(queries, index.cells), axis=1)
    for batch in batches:
        x = _matrix(batch["vector"])
        if len(x):
            query, row = np.nonzero((queries @ x.T >= similarity) & (ids[:, None] != batch["id"].to_numpy()))
            if len(row):
                ranks = pd.DataFrame({"query": query, "rank": place[query, index.visits(x[row], 1)[:, 0]]})
                yield ranks.groupby(["query", "rank"]).size().reset_index(name="n")


def _copy_ranks(index: MultiIndex, queries: np.ndarray, similarity: float) -> np.ndarray:
    """How many cells each query visits until it meets a copy of itself, changed at random down to ``similarity``."""
    change = np.random.default_rng(3).normal(size=queries.shape)
    change -= (change * queries).sum(1)[:, None] * queries
    change /= np.maximum(np.sqrt((change * change).sum(1)), 1e-12)[:, None]
    copies = similarity * queries + np.sqrt(max(0, 1 - similarity ** 2)) * change
    return np.argmax(index.visits(queries, index.cells) == index.visits(copies, 1), axis=1)


def fit_index(vectors: DataFrame, similarity: float, recall: float, cell_rows: int, sample_rows: int = 20_000,
              queries: int = 500) -> tuple[MultiIndex, int]:
    """Codebooks fitted on ``sample_rows`` vectors, and the number of cells to visit for ``recall``.

    The number of visits is measured on ``queries`` of them against all vectors.
    Each query has the same weight, however many links it has.
    """
    total = vectors.count()
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toPandas()
    sample = _matrix(rows["vector"])
    size = int(np.clip(np.sqrt(total / cell_rows), 2, 256))
    half = sample.shape[1] // 2
    index = MultiIndex(fit_codebook(sample[:, :half], size, 1), fit_codebook(sample[:, half:], size, 2))
    asked = sample[:queries]
    found = vectors.mapInPandas(partial(_link_ranks, index=index, ids=rows["id"].to_numpy()[:queries], queries=asked, similarity=similarity),
                                "query long, rank long, n long")
    links = found.groupBy("query", "rank").agg(F.sum("n").alias("n")).toPandas()
    alone = np.setdiff1d(np.arange(len(asked)), links["query"])
    share = np.bincount(links["rank"], links["n"] / links.groupby("query")["n"].transform("sum"), minlength=index.cells)
    share += np.bincount(_copy_ranks(index, asked[alone], similarity), minlength=index.cells)
    needed = int(np.argmax(share.cumsum() >= recall * len(asked) - 1e-9)) + 1
    return index, min(index.cells, max(4, needed))


def _visit(batches: Iterator[pd.DataFrame], index: MultiIndex, count: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield batch.assign(cells=list(index.visits(_matrix(batch["vector"]), count)))


def _verify(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links between visiting vectors and the vectors stored in a cell.

    Both vectors of a link may visit each other; the one with the smaller id counts it.
    """
    visiting, own = rows[~rows["stored"]], rows[rows["stored"]]
    if not len(visiting) or not len(own):
        return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
    a, b = visiting["id"].to_numpy(), own["id"].to_numpy()
    linked = (_matrix(visiting["vector"]) @ _matrix(own["vector"]).T >= similarity) & (a[:, None] < b)
    return count_links(a, b, linked, visiting["copies"].to_numpy(), own["copies"].to_numpy(), same=False)


def _link_length(given: DataFrame, dims: int, similarity: float, recall: float, cell_rows: int, block_rows: int) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` of the vectors with ``dims`` numbers."""
    unit = stored(given.where(F.size("vector") == dims).mapInPandas(partial(_unit, dims=dims), "id long, vector binary"), "vectors")
    members = unit.select("id", F.xxhash64("vector").alias("same"), F.crc32("vector").alias("check")).distinct()
    classes = stored(unit.groupBy(F.xxhash64("vector").alias("same"), F.crc32("vector").alias("check"))
                     .agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies"), F.any_value("vector").alias("vector")), "classes")
    vectors = classes.select("id", "vector", "copies")
    links = None
    if vectors.limit(1).count():
        index, count = fit_index(vectors.select("id", "vector"), similarity, recall, cell_rows)
        visits = stored(vectors.mapInPandas(partial(_visit, index=index, count=count), "id long, vector binary, copies long, cells array<long>"), "visits")
        own = visits.withColumn("cell", F.col("cells")[0]).drop("cells")
        guests = visits.withColumn("cell", F.explode("cells")).drop("cells")
        # one row for each cell of the fixed grid
        sizes = guests.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("guest_blocks")).join(
            own.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("own_blocks")), "cell")
        block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        dealt = (guests.join(F.broadcast(sizes), "cell").withColumn("a", block("guest_blocks")).withColumn("b", every("own_blocks")).withColumn("stored", F.lit(False))
                 .unionByName(own.join(F.broadcast(sizes), "cell").withColumn("b", block("own_blocks")).withColumn("a", every("guest_blocks")).withColumn("stored", F.lit(True))))
        links = stored(dealt.select("cell", "a", "b", "id", "vector", "copies", "stored").groupBy("cell", "a", "b")
                       .applyInPandas(lambda x: _verify(x, similarity), LINKS), "links")
    else:
        links = given.sparkSession.createDataFrame([], LINKS)
    linked = (classes.select("id", "same", "check", "copies")
              .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))), "id", "left")
              .select("same", "check", F.coalesce("component", "id").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return members.join(linked, ["same", "check"]).select("id", "n_links", "component_id")


def link_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = 0.9,
                 recall: float = 0.995, cell_rows: int = 200, block_rows: int = 2000) -> DataFrame:
    """Link vectors whose cosine is ``similarity`` or more, in double precision.

    Returns one row for each distinct id: ``n_links``, the other vectors it is
    directly linked to, and ``component_id``, the smallest id that links lead
    to.  Vectors link only with others of their length; those that are null or
    zero, or hold null or non-finite numbers, link with nothing.  Rows that share
    an id need the same vector; rows without an id are left out.

    Equal vectors are compared once.  Crowded cells are cut into blocks, and
    each task compares one block of visitors with one block of stored vectors.
    """
    given = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where("id is not null")
    lengths = given.groupBy(F.size("vector").alias("dims")).agg(F.count_distinct("id").alias("n")).where("dims > 0 and n > 1").orderBy("dims").collect()
    everyone = given.select("id").distinct()
    if not lengths:
        return everyone.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    linked = reduce(DataFrame.union, [_link_length(given, r["dims"], similarity, recall, cell_rows, block_rows) for r in lengths])
    return everyone.join(linked, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
