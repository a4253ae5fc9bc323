"""Source targets against a plain loop, and mixes that meet them."""

from __future__ import annotations

import random
from collections import defaultdict

from balancete.llm.mixing import mix_sources


def targets(sizes, weights, most):
    """Share the total by weight; sources that reach their limit leave the rest to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, left, open_ = {}, float(sum(sizes.values())), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return out | {s: weight[s] * level for s in open_}
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def test_words_taken_meet_the_targets(spark):
    rng = random.Random(8)
    count = {"a": 900, "B": 700, "é": 300, None: 60, "z": 2000, "": 5}
    rows = [(i, s, " \n".join(["w"] * int(rng.paretovariate(1.2) * 5 % 900 + 1)))
            for i, s in enumerate(s for s, n in count.items() for _ in range(n))]
    rows += [(9000, "a", None), (9001, "empty", ""), (9001, "empty", " "), (3, rows[3][1], rows[3][2])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, source string, text string, size int").repartition(4)
    got = mix_sources(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(docs.repartition(3)).collect()))
    source, size, taken, target = {i: s for i, s, _ in rows}, defaultdict(int), defaultdict(int), {}
    assert len(got) == len(rows)
    for r in got:
        s = source[r.doc_id]
        size[s] += r["size"]
        taken[s] += r["size"] * r.copies
        target[s] = r.target
        assert 0 <= r.copies <= 3
    assert all(r.source_size == size[source[r.doc_id]] for r in got)
    for s, t in targets(size, (5, 2, 1), 3).items():
        assert abs(target[s] - t) < 1e-6 * (t + 1)
        assert abs(taken[s] - t) <= max(0.01 * t, 901)


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id long, source string, text string")
    assert [tuple(r) for r in mix_sources(docs).collect()] == [(1, 0, 0, 0.0, 1)]
    assert mix_sources(docs.where("doc_id > 1")).collect() == []
