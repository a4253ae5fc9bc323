"""Quality and toxicity scores on made-up labelled texts: accuracy on rows that were not learned from."""

from __future__ import annotations

import random

import pytest

from balancete.llm.quality import score_quality
from balancete.llm.toxicity import score_toxicity


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: prose, junk with marks, and texts with three invented insults."""
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("ba", "lo", "mi", "tu", "ze") for b in ("ra", "ne", "sol", "vit", "dum", "kop")]
    out = []
    for i in range(3000):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 60))]
        good, toxic = i % 4 > 0, i % 5 == 0
        if not good:
            text = [w + rng.choice(["$$", "!!"]) for w in text]
        if toxic:
            text[::7] = [rng.choice(["Grobnik", "grobniks", "FLARP", "snudge"]) for _ in text[::7]]
        out.append((i, " ".join(text), int(good), int(toxic)))
    return out


def frames(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _, _ in rows] + [(5000, None, "x"), (5001, "", "x"), (None, "ba", "x")],
                                 "doc_id long, text string, score string").repartition(4)
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows if i % 3] + [(1, None, None), (99999, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    return docs, labels


def test_quality_of_rows_not_learned_from(spark, rows):
    docs, labels = frames(spark, rows)
    got = score_quality(docs, labels).collect()
    assert len(got) == len(rows) + 3 and all(0 <= r.score <= 1 for r in got)
    score = {r.doc_id: r.score for r in got}
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert sum((score[i] >= 0.5) == bool(q) for i, _, q, _ in held_out) > 0.98 * len(held_out)


def test_toxicity_of_rows_not_learned_from(spark, rows):
    docs, labels = frames(spark, rows)
    got = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert len(got) == len(rows) + 3 and not got[5000].toxic and not got[5001].toxic
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert sum(got[i].toxic == bool(t) for i, _, _, t in held_out) > 0.98 * len(held_out)
    mean = lambda few: sum(few) / len(few)
    many = mean([got[i].severity for i, text, _, t in held_out if t and len(text) > 200])
    assert many > mean([got[i].severity for i, text, _, t in held_out if t and len(text) < 80]) > 0.8


def test_without_labels(spark, rows):
    docs, labels = frames(spark, rows[:3])
    for score in (score_quality, score_toxicity):
        assert score(docs, labels.where("doc_id < 0")).count() == 6
        assert score(docs.where("doc_id < 0"), labels).count() == 0
