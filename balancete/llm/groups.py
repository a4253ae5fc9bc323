"""Groups of linked items: counting links block by block, and connected components."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.storage import stored

LINKS = "id long, links long, root long"


def count_links(left: Sequence[int], right: Sequence[int], linked: np.ndarray, left_copies: np.ndarray,
                right_copies: np.ndarray, same: bool) -> pd.DataFrame:
    """Sum up a matrix of links between two blocks of items.

    One row for each linked item: the copies it is linked to, and the smallest
    item that links inside the matrix lead to.  So the pairs themselves never
    leave the task.  ``same`` says that both blocks are one, with links both ways.
    """
    left, right = np.asarray(left, dtype=np.int64), np.asarray(right, dtype=np.int64)
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    linked = linked[np.ix_(rows, columns)]
    left, right = left[rows], right[columns]
    root_left, root_right = left.copy(), right.copy()
    top = np.iinfo(np.int64).max
    while len(rows):
        new_right = np.minimum(root_right, np.where(linked, root_left[:, None], top).min(0))
        new_left = np.minimum(root_left, np.where(linked, new_right, top).min(1))
        if (new_right == root_right).all() and (new_left == root_left).all():
            break
        root_left, root_right = new_left, new_right
    out = [pd.DataFrame({"id": left, "links": linked @ right_copies[columns], "root": root_left})]
    if not same:
        out.append(pd.DataFrame({"id": right, "links": left_copies[rows] @ linked, "root": root_right}))
    return pd.concat(out).astype("int64")


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``id`` and ``component`` (its smallest member) of every item in ``edges`` (``a``, ``b``).

    Each round points every item's larger neighbours, then its smaller ones, at
    its smallest neighbour, until only stars are left.  Rounds grow with the
    logarithm of the longest chain.  Only minima and joins are used, so an item
    with very many neighbours is pre-aggregated and split like any skewed key.  Raises if
    ``max_rounds`` rounds don't suffice.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").where("a <> b").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"groups still grow after {max_rounds} rounds")
    roots = edges.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
