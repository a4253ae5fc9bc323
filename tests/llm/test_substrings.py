"""Removal of repeated passages against a plain search over all windows."""

from __future__ import annotations

import random

import pytest

from balancete.llm.substrings import remove_repeated_passages


def cut(rows, window):
    """Expected result of each row, from the definition."""
    split = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - window + 1) if i is not None else ():
            key = tuple(words[k:k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1) if i is not None else ():
            if first[tuple(words[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((i, len(words), len(gone), kept))
    return sorted(out, key=str)


@pytest.mark.parametrize("group_size", [40, 2_000_000])
def test_equals_plain_search(spark, group_size):
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "the", "é", "x" * 40, "no", "yes,", "b c"])
    shared = " ".join(word() for _ in range(9))
    rows = [(i, "\n".join([" ".join(word() for _ in range(rng.randrange(12))), shared if i % 3 else "",
                           "\t ".join(word() for _ in range(rng.randrange(60)))])) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n "), (103, rows[4][1]), (103, rows[4][1]), (-7, rows[9][1]),
             (None, rows[9][1]), (104, "a " * 3000), (105, "a " * 10)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, part string").repartition(5)
    found = remove_repeated_passages(docs, window=6, group_size=group_size)
    assert sorted((tuple(r) for r in found.collect()), key=str) == cut(rows, 6)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == []
