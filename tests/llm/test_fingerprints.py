"""Fingerprints: sums over paragraphs, equality, and likeness after an edit."""

from __future__ import annotations

import random

import numpy as np

from balancete.llm.fingerprints import decode, fingerprint, fingerprint_documents, fingerprint_edits


def prose(rng, lines):
    return "\n".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(1, 30))) for _ in range(lines))


def test_paragraphs_add_up_in_any_order():
    parts = ["one two three", "four é five", "one two three", "six"]
    exact, alike = fingerprint(["\n".join(parts), "\n".join(reversed(parts)), "\n\n".join(parts), *parts, "", None])
    for lanes in (exact, alike):
        assert (lanes[0] == lanes[1]).all() and (lanes[0] == lanes[2]).all()
        assert (lanes[0] == lanes[3:7].sum(0, dtype=lanes.dtype)).all()
        assert not lanes[7:].any()
    assert (exact[0] != exact[3]).any()


def test_edits_and_neighbours(spark):
    rng = random.Random(3)
    rows = [(i * 7, prose(rng, rng.randrange(1, 9))) for i in range(90)]
    rows += [(-5, None), (3, ""), (10, "é"), (70, rows[10][1]), (None, "last of all"), (5000, "word " * 60_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, range int").repartition(6)
    got = fingerprint_edits(docs).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    expected = []
    for (i, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        expected.append((i, len(text), text[: len(text) - len(text) // 2] + after[: len(text) // 2]))
    assert sorted(((r.doc_id, r.n_chars, r.edited) for r in got), key=str) == sorted(expected, key=str)
    alone = {(r.doc_id, r.fingerprint) for r in fingerprint_documents(docs).collect()}
    assert {(r.doc_id, r.fingerprint) for r in got} == alone
    long = [r for r in got if r.n_chars > 400 and r.doc_id != 5000]
    assert np.mean([r.near_edited for r in long]) > 0.35 and np.mean([r.near_next for r in long]) < 0.2
    assert all(0 <= x <= 1 for r in got for x in (r.near_edited, r.near_next))
    assert (decode(got[0].fingerprint)[0] == fingerprint([dict(rows)[got[0].doc_id]])[0]).all()


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "abcd")], "doc_id long, text string")
    row = fingerprint_edits(docs).first()
    assert (row.edited, row.near_next) == ("abab", 1.0)
    assert fingerprint_edits(docs.where("doc_id > 1")).collect() == []
