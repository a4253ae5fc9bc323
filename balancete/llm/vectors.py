"""Vectors as whole numbers, and means of them that are exact on any number of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 27  # squared distances of vectors with up to 128 such components fit into 64 bits
SUMS = "entry long, total long, n long"


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~broken


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down.  A component of more than 27 bits stops the job."""
    def whole(x: Column) -> Column:
        scaled = x.cast("double") * scale
        too_large = F.raise_error(F.lit(f"vector component too large for exact distances at scale {scale}"))
        return F.when(F.abs(scaled) < LARGEST, F.floor(scaled).cast("int")).otherwise(too_large.cast("int"))

    return F.transform(vector, whole)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix of 64-bit numbers, or of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(-1, width).astype(np.float64 if values.dtype.kind == "f" else np.int64)


def lists(values: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column of lists."""
    return pa.FixedSizeListArray.from_arrays(pa.array(values.reshape(-1)), values.shape[1]).cast(pa.list_(pa.from_numpy_dtype(values.dtype)))


def sum_rows(totals: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``SUMS`` of one task: a row for each component of each entry that has members."""
    width = totals.shape[1]
    used = np.flatnonzero(np.repeat(counts > 0, width))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(totals.reshape(-1)[used]), pa.array(np.repeat(counts, width)[used])], ["entry", "total", "n"])


def floor_means(sums: DataFrame, entries: np.ndarray) -> np.ndarray:
    """``entries`` with each row replaced by the rounded-down mean of its members; rows without members stay.

    ``sums`` are the ``SUMS`` of all tasks.  One number for each component of each entry comes to the driver.
    """
    total = F.sum(F.col("total").cast("decimal(38,0)"))
    moved = entries.reshape(-1).copy()
    for r in sums.groupBy("entry").agg(total.alias("total"), F.sum("n").alias("n")).collect():
        moved[r.entry] = int(r.total) // r.n
    return moved.reshape(entries.shape)
