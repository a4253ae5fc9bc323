"""Compress vectors into short codes: one byte for each part, an index into that part's codebook.

The codebooks are learned on whole numbers, so that they don't depend on the order
of rows.  Each task sorts the parts of some thousand vectors along a Hilbert curve,
on which neighbours are close in space, and cuts them into flat blocks.  A block
knows its smallest and largest components and its sum.  Comparing distances from this
box to the codebook entries leaves those that can be nearest to any member.
Where one is left, the block's sum counts for it at once; elsewhere the members are
compared with the few.  The blocks are written once and serve all rounds, and as
each row of them keeps whole vectors, no round shuffles more than its sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.storage import stored
from balancete.llm.vectors import SUMS, floor_means, matrix, sum_rows, usable, whole_numbers
from balancete.operators.common import broadcast_if_small

_BLOCK = 8  # members of a block
_CURVE_BITS = 60  # of a position on the curve


def hilbert_positions(points: np.ndarray) -> np.ndarray:
    """Position of each point (a row) on a Hilbert curve through the box around all points.

    Of very wide points the first 60 components count.
    """
    points = points[:, :_CURVE_BITS]
    n, width = points.shape
    bits = min(8, _CURVE_BITS // max(width, 1))
    low, high = points.min(0), points.max(0)
    cells = ((points - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)).astype(np.int64)
    # from the coarsest bit on, undo the turns and flips that the curve makes in each cell
    for bit in reversed(range(1, bits)):
        finer = (1 << bit) - 1
        for i in range(width):
            upper = (cells[:, i] >> bit) & 1 == 1
            swapped = np.where(upper, 0, (cells[:, 0] ^ cells[:, i]) & finer)
            cells[:, 0] ^= np.where(upper, finer, swapped)
            cells[:, i] ^= swapped
    for i in range(1, width):
        cells[:, i] ^= cells[:, i - 1]
    flips = np.zeros(n, dtype=np.int64)
    for bit in reversed(range(1, bits)):
        flips ^= np.where((cells[:, -1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    cells ^= flips[:, None]
    position = np.zeros(n, dtype=np.int64)
    for bit in reversed(range(bits)):
        for i in range(width):
            position = (position << 1) | ((cells[:, i] >> bit) & 1)
    return position


class Blocks:
    """Parts of one position, in curve order, cut into blocks; the last part fills up the last block."""

    def __init__(self, members: np.ndarray):
        self.size = len(members)
        short = -self.size % _BLOCK
        padded = np.concatenate([members, np.repeat(members[-1:], short, axis=0)])
        self.members = padded.reshape(-1, _BLOCK, members.shape[1])
        self.counts = np.full(len(self.members), _BLOCK)
        self.counts[-1] -= short

    def boxes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Smallest and largest components, and sums, of each block."""
        sums = self.members.sum(1)
        sums[-1] -= self.members[-1, -1] * (_BLOCK - self.counts[-1])
        return self.members.min(1), self.members.max(1), sums


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box and entry, whether the entry can be nearest to a point of the box.

    An entry is ruled out if every point of the box is closer to the entry nearest to the box's centre.
    """
    central = entries[(((low + high)[:, None] - 2 * entries) ** 2).sum(2).argmin(1)]
    away = entries - central[:, None]
    most = np.maximum(low[:, None] * away, high[:, None] * away).sum(2)
    return (entries**2).sum(1) - (central**2).sum(1)[:, None] <= 2 * most


def nearest_entries(members: np.ndarray, listed: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest listed entry of each member of some blocks, of equally near ones the first, and the squared distance."""
    best = np.full(members.shape[:2], np.iinfo(np.int64).max)
    entry = np.zeros(members.shape[:2], dtype=np.int64)
    for e, values in enumerate(entries):
        blocks = np.flatnonzero(listed[:, e])
        distance = ((members[blocks] - values) ** 2).sum(2)
        closer = distance < best[blocks]
        best[blocks] = np.where(closer, distance, best[blocks])
        entry[blocks] = np.where(closer, e, entry[blocks])
    return entry, best


_BLOCK_COLUMNS = ["low", "high", "sums"]


def _build(batches: Iterator[pa.RecordBatch], parts: int, components: int) -> Iterator[pa.RecordBatch]:
    """One row for each batch: ids and labels, and for each part the order of the vectors and their blocks."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = matrix(batch["vector"], components).reshape(-1, parts, components // parts)
        orders, members, boxes = [], [], []
        for p in range(parts):
            orders.append(np.argsort(hilbert_positions(vectors[:, p]), kind="stable"))
            members.append(vectors[orders[-1], p])
            boxes.append(Blocks(members[-1]).boxes())
        kept = [np.concatenate(orders), np.concatenate(members), *[np.concatenate(b) for b in zip(*boxes)]]
        columns = [pa.ListArray.from_arrays([0, batch.num_rows], batch[c]) for c in ("id", "label")]
        columns += [pa.array([v.reshape(-1).astype(np.int32)]) for v in kept[:-1]] + [pa.array([kept[-1].reshape(-1)])]
        yield pa.RecordBatch.from_arrays(columns, ["ids", "labels", "orders", "members", *_BLOCK_COLUMNS])


def _stored_parts(batches: Iterator[pa.RecordBatch], books: np.ndarray):
    """Each row of ``_build``, with a list of order, blocks, boxes and sums of each part."""
    parts, _, width = books.shape
    for batch in batches:
        for row in range(batch.num_rows):
            orders = matrix(batch["orders"].slice(row, 1), 1).reshape(parts, -1)
            members = matrix(batch["members"].slice(row, 1), width).reshape(parts, -1, width)
            boxes = [matrix(batch[c].slice(row, 1), width).reshape(parts, -1, width) for c in _BLOCK_COLUMNS]
            yield batch.slice(row, 1), [(orders[p], Blocks(members[p]), *[b[p] for b in boxes]) for p in range(parts)]


def _sum_entries(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of the parts nearest to each entry of each codebook."""
    totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
    for _, stored_parts in _stored_parts(batches, books):
        for p, (_, blocks, low, high, sums) in enumerate(stored_parts):
            listed = shortlists(low, high, books[p])
            decided = listed.sum(1) == 1
            np.add.at(totals[p], listed[decided].argmax(1), sums[decided])
            np.add.at(counts[p], listed[decided].argmax(1), blocks.counts[decided])
            members = blocks.members[~decided]
            entry, _ = nearest_entries(members, listed[~decided], books[p])
            real = np.arange(_BLOCK) < blocks.counts[~decided][:, None]
            for e in np.unique(entry[real]):
                mine = members[real & (entry == e)]
                totals[p, e] += mine.sum(0)
                counts[p, e] += len(mine)
    yield from sum_rows(totals.reshape(-1, books.shape[2]), counts.reshape(-1))


def _encode(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Code and error of each vector."""
    parts = len(books)
    for row, stored_parts in _stored_parts(batches, books):
        ids, labels = row["ids"].flatten(), row["labels"].flatten()
        codes, errors = np.zeros((len(ids), parts), dtype=np.uint8), np.zeros(len(ids), dtype=np.int64)
        for p, (order, blocks, low, high, _) in enumerate(stored_parts):
            entry, distance = nearest_entries(blocks.members, shortlists(low, high, books[p]), books[p])
            codes[order, p] = entry.reshape(-1)[: len(ids)]
            errors[order] += distance.reshape(-1)[: len(ids)]
        digits = codes.tobytes().hex()
        texts = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
        yield pa.RecordBatch.from_arrays([ids, labels, pa.array(texts, pa.string()), pa.array(errors)], ["id", "label", "code", "error"])


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, components: int = 64,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that decode them.

    The codes: id, ``code`` (two hex digits for each part), ``error`` (squared
    distance between the vector and what the code stands for) and ``label_error``
    (its sum over the rows with an equal label; null labels count as equal).  The
    codebooks: an array with axes for part, entry and component.

    Components are multiplied by ``scale`` and rounded down.  Null vectors and
    those with components that are null or not finite are left out.  Vectors with
    another number of components than ``components`` can't be cut the same way:
    they keep their row, with null ``code`` and ``error``.  The codebooks, of at
    most 256 entries, start as the parts of the vectors with the smallest ids,
    null ids last; fewer vectors make fewer entries.  Equally near entries: the
    first.  Repeated rows count each by itself.  An empty table gives no codes.
    """
    if components % parts or not 0 < entries <= 256:
        raise ValueError("parts must divide the components, and a codebook holds 1 to 256 entries")
    vector = F.col(vector_col)
    kept = vectors.where(usable(vector)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    whole = kept.where(F.size("vector") == components).withColumn("vector", whole_numbers(F.col("vector"), scale))
    first = whole.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    books = np.array([r.vector for r in first], dtype=np.int64).reshape(-1, parts, components // parts).transpose(1, 0, 2)

    id_type, label_type = (whole.schema[c].dataType.simpleString() for c in ("id", "label"))
    blocks = stored(whole.mapInArrow(
        partial(_build, parts=parts, components=components),
        f"ids array<{id_type}>, labels array<{label_type}>, orders array<int>, members array<int>, "
        "low array<int>, high array<int>, sums array<long>"), "vector-blocks")
    for _ in range(rounds if len(first) else 0):
        moved = floor_means(blocks.mapInArrow(partial(_sum_entries, books=books), SUMS), books.reshape(-1, books.shape[2])).reshape(books.shape)
        if (moved == books).all():
            break
        books = moved
    coded = blocks.mapInArrow(partial(_encode, books=books), f"id {id_type}, label {label_type}, code string, error long")
    other = kept.where(F.size("vector") != components).select("id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    found = stored(coded.union(other), "vector-codes")
    sums = broadcast_if_small(found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    return found.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(F.col("id").alias(id_col), "code", "error", "label_error"), books
