"""Name changes and control of companies against versions that compare everything."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest

from balancete.operators.control import company_control
from balancete.operators.names import _passages, _pieces, similar_names
from balancete.plans import register as plans
from balancete.schemas import HOLDINGS
from tests.conftest import data_root
from tests.html_reference import clean, strip_legal


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, z in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != z)))
    return row[-1]


def test_similar_names_miss_no_pair(spark):
    # made-up names with common words, very short ones, and edits anywhere
    rng = random.Random(5)
    names = {"A", "AB", "XY", "ABCD", "ABCDEF", "É", "AAAAAAA", "AAAAAAAAAA"}
    for _ in range(120):
        name = "".join(rng.choices("ABC ", k=rng.randrange(1, 12))) + rng.choice(["", " PARTICIPACOES SA"])
        for _ in range(2):
            names.add(name)
            at = rng.randrange(len(name) + 1)
            name = name[: max(0, at - rng.randrange(3))] + rng.choice(["", "X", "YZ"]) + name[at:]
    names.discard("")
    got = [tuple(sorted((r.a, r.b))) + (r.edits,) for r in similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()]
    want = {(a, b, e) for a in names for b in names if a < b and (e := _edits(a, b)) <= 3}
    assert len(got) == len(want) > 300 and set(got) == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_changed_names_equal_trying_all_pairs(spark, scale):
    rows = pq.read_table(os.path.join(data_root(scale), "filer_names.parquet")).to_pylist()
    filers = [(r["name_id"], strip_legal(clean(r["name"])), r["first_filed"], r["last_filed"] or dt.date.max) for r in rows]
    want = {(i, j, a, b, e) for i, a, _, ended in filers for j, b, began, _ in filers
            if ended < began and a and b and abs(len(a) - len(b)) <= 3 and 1 <= (e := _edits(a, b)) <= 3}
    got = plans.changed_names(spark, data_root(scale)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want and want


def _control(rows):
    """Least set of controlled companies of each holder, one company at a time."""
    held, totals = {}, {}
    for company, holder, _, shares in {tuple(r) for r in rows}:
        if shares >= 1:
            held.setdefault(holder, {})
            held[holder][company] = held[holder].get(company, 0) + shares
            totals[company] = totals.get(company, 0) + shares
    out = set()
    for holder in held:
        group = {holder}
        while True:
            sums = {c: sum(held.get(m, {}).get(c, 0) for m in group) for c in totals}
            new = {c for c, s in sums.items() if 2 * s > totals[c]} - group
            if not new:
                break
            group |= new
        out |= {(holder, c, sums[c], totals[c], 2 * held[holder].get(c, 0) > totals[c]) for c in group - {holder}}
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_control_equals_step_by_step(spark, scale):
    rows = [tuple(r.values()) for r in pq.read_table(os.path.join(data_root(scale), "holdings.parquet")).to_pylist()]
    got = plans.company_control(spark, data_root(scale)).collect()
    want = _control(rows)
    assert len(got) == len(want) and set(map(tuple, got)) == want and any(not r[4] for r in want)


def test_chains_circles_and_halves(spark):
    # made-up holdings: a chain of 40 companies, a circle, an exact half, joint holdings, own shares, repeats
    rows = [(i + 1, i, "x", 60) for i in range(1, 40)] + [(i + 1, 900, "y", 40) for i in range(1, 40)]
    rows += [(101, 102, "x", 51), (101, 9001, "p", 49), (102, 101, "x", 51), (102, 9002, "p", 49)]
    rows += [(200, 9003, "p", 50), (200, 9004, "q", 50), (300, 9001, "p", 30), (300, 40, "x", 30), (300, 39, "x", 30), (300, 300, "x", 10)]
    rows += [(1, 9005, "p", 10), (1, 9005, "p", 10), (1, 9005, "q", 10), (1, 9006, "p", 15), (1, 9006, "r", -5), (1, 9006, "s", 0)]
    got = company_control(spark.createDataFrame(rows, HOLDINGS)).collect()
    want = _control(rows)
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert {r[1] for r in want if r[0] == 9005} == {*range(1, 41), 300} and not any(r[1] in (101, 200) for r in want if r[0] > 9000)


def test_no_holdings(spark):
    assert company_control(spark.createDataFrame([], HOLDINGS)).collect() == []


def test_a_common_ending_does_not_bring_names_together(spark):
    # made-up names
    rng = random.Random(2)
    names = spark.createDataFrame([("".join(rng.choices("BCDFGHJKLMNPQRSTVWXZ", k=13)) + " PARTICIPACOES SA",) for _ in range(200)], "name string")
    assert _pieces(names).withColumnRenamed("name", "a").join(_passages(names), ["n", "i", "piece"]).where("a <> name").count() < 2000
