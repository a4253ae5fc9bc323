"""Shards: nothing lost, gapless slots, random order, and growth by one shard."""

from __future__ import annotations

from collections import Counter

from balancete.llm.sharding import shard_of, write_shards


def test_shards_hold_every_record_once(spark):
    rows = [(i, f"text {i}", i % 3, [i]) for i in range(2000)] + [(7, None, 1, []), (7, "", 1, None)] + [(None, "x", 2, [])] * 300
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int, tags array<int>").repartition(5)
    placed = write_shards(docs, shards=4, bucket_bytes=10_000).collect()
    assert Counter((r.doc_id, r.text) for r in placed) == Counter((r[0], r[1]) for r in rows)
    for shard in range(4):
        own = sorted((r.slot, r.doc_id or 0) for r in placed if r.shard == shard)
        assert [s for s, _ in own] == list(range(len(own)))
        assert len(own) > 400
        rises = sum(a < b for (_, a), (_, b) in zip(own, own[1:], strict=False))
        assert 0.3 < rises / len(own) < 0.7
    assert len({r.shard for r in placed if r.doc_id == 7}) == 1


def test_one_more_shard_takes_rows_only_into_itself(spark):
    both = spark.range(3000).select(shard_of("id", 5, 1).alias("a"), shard_of("id", 6, 1).alias("b")).collect()
    assert all(r.a == r.b or r.b == 5 for r in both)
    assert 350 < sum(r.b == 5 for r in both) < 650


def test_no_rows(spark):
    assert write_shards(spark.createDataFrame([], "doc_id long, text string")).collect() == []
