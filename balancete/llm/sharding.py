"""Deal records into training shards in random order, in two passes over storage.

The first pass scatters records by seeded hashes into buckets that fit in
memory.  The second shuffles each bucket (Fisher-Yates) and writes it.  The
order within a shard is then as random as one shuffle of the whole shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from balancete.llm.storage import new_folder


def shard_of(id_col: str, shards: int, seed: int) -> Column:
    """The shard whose seeded hash with the id is the largest.

    It depends on nothing but the id, the seed and the number of shards.  One
    more shard takes records from all others and moves none between them.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(k), F.col(id_col)).alias("draw"), F.lit(k).alias("shard"))
             for k in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def _shuffle(bucket: pa.Table, seed: int) -> pa.Table:
    """A random order that the seed and the records decide, whatever order they arrived in."""
    order = pc.sort_indices(bucket, sort_keys=[("row_hash", "ascending")]).to_numpy()
    numbers = (seed, bucket["shard"][0].as_py(), bucket["bucket"][0].as_py())
    order = order[np.random.default_rng(numbers).permutation(len(order))]
    place = pa.array(np.arange(len(order)), pa.int64())
    return bucket.take(pa.array(order)).drop_columns(["row_hash"]).append_column("place", place)


def write_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16, seed: int = 17,
                 bucket_bytes: int = 32 << 20, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as shuffled shards (``shard=0`` and on) below a new folder, and return them.

    The result has the columns of ``docs``, ``shard``, and ``slot``: the place
    in the shard, from 0 without gaps.  Columns of ``docs`` that already have
    one of these names are left out.  Records with equal or null ids share a
    shard but are spread over its buckets by where they were read, so a
    frequent id fills no bucket.  ``folder`` must not exist yet; by default one
    is made in the shared folder.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "shards")
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    fields = [f"c{i}" for i in range(len(names))]
    records = docs.select(*[F.col(f"`{n}`").alias(f) for n, f in zip(names, fields, strict=True)])
    key, text = fields[names.index(id_col)], fields[names.index(text_col)]
    total = records.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 100)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    scattered = records.select(
        "*",
        shard_of(key, shards, seed).alias("shard"),
        F.xxhash64(F.lit(seed), key, text).alias("row_hash"),
    ).withColumn("bucket", F.pmod(F.xxhash64("row_hash", F.spark_partition_id()), F.lit(buckets)))

    def shuffle(bucket: pa.Table) -> pa.Table:
        return _shuffle(bucket, seed)

    plain = T.StructType([T.StructField(f.name, f.dataType) for f in scattered.drop("row_hash").schema])
    schema = plain.add("place", T.LongType())
    (scattered.groupBy("shard", "bucket").applyInArrow(shuffle, schema)
     .write.partitionBy("shard").parquet(folder))
    written = spark.read.schema(schema).parquet(folder)
    sizes = written.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    if shards * buckets <= 1_000_000:  # one short row each; beyond that Spark chooses the join
        starts = F.broadcast(starts)
    return written.join(starts, ["shard", "bucket"]).select(
        *[F.col(f).alias(n) for n, f in zip(names, fields, strict=True)], "shard",
        (F.col("start") + F.col("place")).alias("slot"))
