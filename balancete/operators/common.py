"""Shared plan shapes: size-checked broadcast, global ranking and gap finding over ids.

None of them sends a whole table through the driver or through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest join side that is broadcast: row count and bytes (as stored in rows) both bounded.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024

QUANTILE_ACCURACY = 10_000  # edges of id buckets are off by at most 1/10,000 of the ids

_LOCAL_BITS = 33 # monotonically_increasing_id keeps the row number in its low 33 bits


def _row_bytes(df: DataFrame) -> Column:
    """Approximate bytes of a row: text and binary by their length, other scalars 8 or 16 bytes,
    nested values by the length of their JSON text."""
    widths = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            widths.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            widths.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        else:
            widths.append(F.lit(16 if isinstance(field.dataType, T.DecimalType) else 8))
    return sum(widths[1:], widths[0]) if widths else F.lit(0)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df``.

    One pass over at most ``max_rows + 1`` rows counts them and sums their
    widths (each row is reduced to its width before the limit gathers it), so
    the check stays cheap and the broadcast has a measured bound.
    A larger side is left to a shuffle join, which adaptive execution splits
    when a key is skewed.  Use it for sides computed from small tables (the
    register, the hierarchy) or already materialised; a side aggregated from a
    large table is better left to adaptive execution, which measures it as it
    is built.
    """
    widths = df.select(_row_bytes(df).alias("_bytes")).limit(max_rows + 1)
    n, size = widths.agg(F.count(F.lit(1)), F.sum("_bytes")).first()
    return F.broadcast(df) if n <= max_rows and (size or 0) <= max_bytes else df


_MARKS = 1 << 26  # in numbers of 64 bits: at most 1,048,576 rows


def flag_met(df: DataFrame, others: DataFrame, columns: Sequence[str], flag: str = "_met") -> DataFrame:
    """Add ``flag``: false only where no row of ``others`` equals the row in ``columns``.

    ``others`` becomes a broadcast table of marks whose size is fixed.  Rows that
    are flagged may be met or not (few are not), so an exact step has to follow for
    those; all others can skip it, and need no shuffle.
    """
    cell = F.xxhash64(*columns).bitwiseAND(F.lit(_MARKS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), cell.bitwiseAND(F.lit(63)).cast("int"))
    marks = others.groupBy(F.shiftright(cell, 6).alias("_cells")).agg(F.bit_or(bit).alias("_set"))
    met = F.getbit("_set", cell.bitwiseAND(F.lit(63)).cast("int")) == 1
    return df.join(F.broadcast(marks), F.shiftright(cell, 6) == F.col("_cells"), "left").select(
        *df.columns, F.coalesce(met, F.lit(False)).alias(flag))


def with_position(df: DataFrame, order: Sequence[Column | str], pos_col: str = "pos") -> DataFrame:
    """Add a 1-based global position in ``order`` without a single-partition window.

    Rows are range-partitioned and sorted within partitions, numbered locally,
    and shifted by the row counts of the preceding partitions (one small row
    per partition, broadcast).  The numbered rows are checkpointed first, so
    that counts and rows come from the same partitions; the session needs a
    checkpoint folder.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    ranked = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row_id", _LOCAL_BITS))
        .withColumn("_local", F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .checkpoint()
    )
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_row_id", "_part", "_local", "_offset")
    )


def ranked_output(df: DataFrame, order: Sequence[str], columns: Sequence[str], pos_col: str = "pos") -> DataFrame:
    """``with_position`` then the columns ``pos, *columns``.

    Rows already come out in position order: the range partitions are in key
    order, sorted inside, and the broadcast join with the offsets keeps both.
    """
    return with_position(df, order, pos_col).select(pos_col, *columns)


def id_buckets(ids: DataFrame, id_col: str, target_buckets: int = 256) -> DataFrame:
    """Add ``_bucket``: contiguous id ranges that hold about equally many rows of ``ids``.

    The edges are approximate quantiles, so a few far-off ids cannot gather all
    others in one range.  They are computed with the rest of the plan and reach
    the rows as one broadcast array.
    """
    shares = ", ".join(f"{i / target_buckets}D" for i in range(1, target_buckets))
    quantiles = F.expr(f"percentile_approx(`{id_col}`, array({shares}), {QUANTILE_ACCURACY})")
    edges = ids.agg(F.array_distinct(quantiles).alias("_edges"))
    # binary search for the number of edges below the id
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(target_buckets.bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get("_edges", at + step - 1) < F.col(id_col), at + step).otherwise(at))
    return ids.crossJoin(F.broadcast(edges)).withColumn("_bucket", below).drop("_edges")


def max_consecutive_gap(ids: DataFrame, id_col: str) -> DataFrame:
    """One row ``max_gap``: the largest difference between neighbouring distinct ids (null if < 2).

    Neighbours are found with a window inside each id bucket; neighbours across
    bucket edges come from the small table of bucket minima and maxima.
    """
    distinct = id_buckets(ids.select(id_col).where(F.col(id_col).isNotNull()), id_col).distinct()
    step = F.col(id_col) - F.lag(id_col).over(Window.partitionBy("_bucket").orderBy(id_col))
    buckets = distinct.withColumn("_step", step).groupBy("_bucket").agg(
        F.max("_step").alias("_inner"), F.min(id_col).alias("_lo"), F.max(id_col).alias("_hi"))
    across = F.col("_lo") - F.lag("_hi").over(Window.orderBy("_bucket"))
    return buckets.select(F.greatest("_inner", across).alias("_gap")).agg(F.max("_gap").cast("bigint").alias("max_gap"))
