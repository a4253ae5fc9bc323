"""Columns that the jobs derive from their operators' results, against plain versions on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from balancete.llm import queries
from balancete.llm.sharding import write_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    shared = " ".join(rng.choices("abcdefghijk", k=30))
    rows = {i: " ".join(rng.choices(["ação", "b", "c d", "日本", "e-f", "g\th"], k=rng.randrange(0, 60))) for i in range(60)}
    rows |= {60: shared, 61: f"x {shared} y", 62: shared, 63: None, 64: "", 65: "🎉" * 5000, 70: "word " * 20_000}
    return rows


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, ["a", "b", None][i % 3]) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=64).astype(np.float32).tolist(), i % 3) for i in range(50)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_passages(spark, root, texts):
    first = {}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    want = set()
    for i, w in words.items():
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        want.add((i, len(w), len(gone), _sha(" ".join(x for j, x in enumerate(w) if j not in gone))))
    assert set(map(tuple, queries.repeated_passages(spark, root).collect())) == want


def test_fingerprints(spark, root, texts):
    ids = sorted(texts, reverse=True)
    rows = {r.doc_id: r for r in queries.document_fingerprints(spark, root).collect()}
    for at, i in enumerate(ids):
        text, following = texts[i] or "", texts[ids[(at + 1) % len(ids)]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), _sha(edited))
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
        if edited == text:
            assert rows[i].fingerprint == rows[i].edited_fingerprint and rows[i].near_edited == 1
    assert rows[60].fingerprint == rows[62].fingerprint != rows[61].fingerprint


def test_shards(spark, root, texts):
    rows = queries.training_shards(spark, root).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()} and len(rows) == len(texts)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    docs = spark.read.parquet(f"{root}/documents.parquet")
    grown = {r.doc_id: r.shard for r in write_shards(docs, shards=17, seed=17).collect()}
    assert all(r.grown_shard == grown[r.doc_id] and r.grown_shard in (r.shard, 16) and 0 <= r.shard < 16 for r in rows)


def test_quality(spark, root, texts):
    rows = queries.document_quality(spark, root).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_mix(spark, root, texts):
    rows = queries.source_mix(spark, root).collect()
    size = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert {r.doc_id: r.size for r in rows} == size and all(r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size for r in rows)
    assert all(r.source_size == sum(s for j, s in size.items() if j % 3 == r.doc_id % 3) for r in rows)


def test_vector_digests(spark, root):
    rows = queries.vector_clusters(spark, root).collect()
    points = {r.vec_id: np.floor(1024 * np.array(r.embedding)).astype(int) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()}
    for cluster in {r.cluster for r in rows}:
        mine = [r for r in rows if r.cluster == cluster]
        # after ten rounds on so few vectors the centroids stay where they are
        centroid = np.stack([points[r.vec_id] for r in mine]).sum(0) // len(mine)
        assert {r.centroid_sha256 for r in mine} == {_sha(",".join(map(str, centroid)))}
    codes = queries.vector_codes(spark, root).collect()
    assert len({r.codebooks_sha256 for r in codes}) == 1 and all(re.fullmatch(r"(0[0-9a-f]){8}", r.code) for r in codes)
