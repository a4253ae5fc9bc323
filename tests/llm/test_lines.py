"""Line deduplication: exact repeats, small edits, and everything else left alone."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from balancete.llm.lines import alike, alike_pairs, drop_repeated_lines, edit_distance, edit_distances, repeated_lines


def test_repeats_and_near_repeats_go(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(n))
    unique = [prose(12) for _ in range(300)]
    long = prose(90).split()
    edited = [" ".join(w if k != i else "changed" for k, w in enumerate(long)) for i in range(0, 80, 2)]
    rows = [(i, f"{line}\n---\nShared, line!\n") for i, line in enumerate(unique)]
    rows += [(1000 + i, line) for i, line in enumerate(edited)]
    rows += [(2000, None), (2001, ""), (2002, "word " * 700), (2003, "Word " * 700), (None, "alone and new"), (3, "é second\ntext of 3"), (7, rows[7][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, line int").repartition(5)
    gone = repeated_lines(docs).collect()
    places = {(r.doc_id, r.line) for r in gone}
    assert {(i, 2) for i in range(1, 300)} <= places and (0, 2) not in places and (2003, 0) in places
    near = [r for r in gone if 1000 <= (r.doc_id or 0) < 2000]
    assert len(near) >= 25 and all(r.kept_id >= 1000 for r in near)
    assert not any(line == 0 and i < 300 for i, line in places if i is not None)
    left = [(r.doc_id, r.text) for r in drop_repeated_lines(docs).collect()]
    assert (0, rows[0][1]) in left and (5, f"{unique[5]}\n---\n") in left and left.count((7, f"{unique[7]}\n---\n")) == 2
    assert (2000, None) in left and (2001, "") in left and (None, "alone and new") in left and (3, "é second\ntext of 3") in left
    assert 2003 not in dict(left)


def test_no_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_alike_lines_of_ordinary_length_against_brute_force(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdefghijklmnoprstu") for _ in range(rng.randrange(2, 10))) for _ in range(2000)]
    lines = []
    for n in [*range(8, 41)] * 6:
        words = rng.choices(vocabulary, k=n)
        swapped = [*words]
        for i in rng.sample(range(n), max(1, n // 6)):
            swapped[i] = rng.choice(vocabulary)
        # made-up typing errors in one of ten letters
        mistyped = "".join(rng.choice(["", "x", c + "x"]) if c != " " and rng.random() < 0.1 else c for c in " ".join(words))
        lines += [" ".join(words), " ".join(swapped), mistyped]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(8)
    x, y = docs.alias("x"), docs.alias("y")
    edits = F.levenshtein("x.text", "y.text")
    pairs = x.join(y, (F.col("x.doc_id") < F.col("y.doc_id")) & (edits <= 0.2 * F.greatest(F.length("x.text"), F.length("y.text")))).select("x.doc_id", "y.doc_id").collect()
    kept = {r.doc_id: r.kept_id for r in repeated_lines(docs).collect()}
    found = [kept.get(a, a) == kept.get(b, b) for a, b in pairs]
    assert len(pairs) > 300 and sum(found) >= 0.98 * len(found)
    assert all(kept_id // 3 == i // 3 for i, kept_id in kept.items())


def test_edits_against_the_whole_table_of_distances():
    def table(x, y):
        row = list(range(len(y) + 1))
        for i, a in enumerate(x, 1):
            above, row = row, [i]
            for j, b in enumerate(y, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
        return row[-1]

    rng = random.Random(3)
    for n in [*range(40)] * 20:
        x = "".join(rng.choice("ab é\U0001f600") for _ in range(n))
        y = "".join(rng.choice(["", "b", "ab"]) if rng.random() < 0.15 else c for c in x) if n % 2 else x[::-1]
        assert edit_distance(x, y) == table(x, y)
        assert alike(x, y, 0.8) == (table(x, y) <= 0.2 * max(len(x), len(y)) + 1e-9)


def test_many_pairs_at_once_equal_single_ones():
    rng = random.Random(4)
    xs, ys = [], []
    for n in [*range(140)] * 3 + [300, 640, 1020, 1024, 1100] * 6:
        share = rng.choice([0.05, 0.15, 0.2, 1])
        xs.append("".join(rng.choice("abcdefgh é\U0001f600") for _ in range(n)))
        ys.append("".join(rng.choice(["", "b", "ab"]) if rng.random() < share else c for c in xs[-1]))
    near = [alike(x, y, 0.8) for x, y in zip(xs, ys)]
    assert alike_pairs(xs, ys, 0.8).tolist() == near and 50 < sum(near) < len(near) - 50
    pairs = sorted(zip(xs, ys), key=lambda pair: -len(pair[1]))
    assert edit_distances(*map(list, zip(*pairs))).tolist() == [edit_distance(x, y) for x, y in pairs]
    assert alike_pairs([], [], 0.8).tolist() == []
