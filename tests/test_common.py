"""Shared plan shapes: the size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from balancete.functions.text import normalize_names
from balancete.operators.common import broadcast_if_small, id_buckets, max_consecutive_gap, with_position


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_broadcast_only_within_rows_and_bytes(spark, capsys):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(10_000).withColumn("k", F.col("id") % 100)
        small = spark.range(100).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 50).alias("label"))
        assert "BroadcastHashJoin" in _plan(big.join(broadcast_if_small(small), "k"), capsys)
        # about 100 rows of 58 bytes: over a 1 KB byte limit, under the row limit
        assert "BroadcastHashJoin" not in _plan(big.join(broadcast_if_small(small, max_bytes=1024), "k"), capsys)
        assert "BroadcastHashJoin" not in _plan(big.join(broadcast_if_small(small, max_rows=99), "k"), capsys)
        assert "BroadcastHashJoin" in _plan(big.join(broadcast_if_small(small, max_rows=100), "k"), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_positions_are_exact_on_many_rows(spark):
    rows = spark.range(400_000).select((F.xxhash64("id") % 1_000_000).alias("k"), F.repeat(F.lit("wide"), 20).alias("text"))
    for merge in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge)
        placed = with_position(rows, ["k"])
        got = placed.agg(F.count("pos"), F.count_distinct("pos"), F.min("pos"), F.max("pos")).first()
        assert tuple(got) == (400_000, 400_000, 1, 400_000)
        a, b = placed.alias("a"), placed.alias("b")
        assert a.join(b, F.col("a.pos") + 1 == F.col("b.pos")).where("a.k > b.k").count() == 0
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_letters_with_separate_or_rare_accents_fold(spark):
    row = spark.createDataFrame([("ẽ ễ Açúcar",)], "name string").select(normalize_names(F.col("name"))).first()
    assert row[0] == "E E ACUCAR"


def test_one_far_id_leaves_buckets_even(spark):
    ids = spark.range(200_000).where("id <> 77 and id <> 78").union(spark.createDataFrame([(10**15,)], "id long"))
    largest = id_buckets(ids, "id", 100).groupBy("_bucket").count().agg(F.max("count")).first()[0]
    assert largest < 4 * 2_000
    assert max_consecutive_gap(ids, "id").first()[0] == 10**15 - 199_999
    assert max_consecutive_gap(ids.where("id < 200000"), "id").first()[0] == 3
    assert max_consecutive_gap(ids.where("id is null"), "id").first()[0] is None
