"""The n-gram join against all pairs, and connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from balancete.llm.groups import connected_components
from balancete.llm.jaccard import choose_bands, ngram_jaccard_join


def plain_groups(ids, pairs):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
    return root


def test_components(spark):
    rng = random.Random(2)
    pairs = [(i, i + 1) for i in range(0, 60)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(170)] + [(500, i) for i in range(501, 560)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    expected = plain_groups({x for p in pairs for x in p}, pairs)
    alone = {a for a, b in pairs if a == b and sum(a in p for p in pairs) == 1}
    assert got == {k: v for k, v in expected.items() if k not in alone}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999


@pytest.mark.parametrize("block_rows", [7, 600])
def test_equals_all_pairs(spark, block_rows):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(300)}"
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(3, 150))]
        for _ in range(rng.randrange(1, 14)):
            text = list(base)
            for _ in range(rng.randrange(0, 4)):
                text[rng.randrange(len(text))] = word()
            rows.append((len(rows) * 3, " ".join(text)))
    rows += [(1, None), (2, ""), (4, " "), (5, "a b"), (7, "a  b"), (8, "b a"), (10, "x " * 5000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows] + [(None, rows[0][1], 0)], "doc_id long, text string, copies int").repartition(5)

    def grams(text):
        words = (text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: grams(t) for i, t in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] | sets[b]
             and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root = plain_groups(sets, pairs)
    expected = sorted((i, root[i], sum(i in p for p in pairs)) for i in sets)
    assert sorted(map(tuple, ngram_jaccard_join(docs, block_rows=block_rows).collect())) == expected


def test_no_rows(spark):
    assert ngram_jaccard_join(spark.createDataFrame([], "doc_id long, text string")).collect() == []
