"""Yearly files: typed lines, changes between downloads, and accounts whose codes move."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from balancete.operators import yearly as y
from balancete.plans import yearly as plans
from balancete.schemas import YEARLY_FILES
from balancete.sources import read_table
from tests.conftest import data_root
from tests.html_reference import clean
from tests.oracle import assert_same, duck

SCALES = ["sf0.001", "sf0.01", "odd"]


def _amount(text, scale):
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    value = Decimal(text) * (1000 if scale == "MIL" else 1)
    return int(value) if value == int(value) and -(2**63) <= value < 2**63 else None


def _files(root):
    """Rows of each yearly file by year and download, with the amount read."""
    files = {}
    for r in pq.read_table(os.path.join(root, "yearly_files.parquet")).to_pylist():
        files.setdefault(r["period_end"].year, {}).setdefault(r["downloaded_on"], []).append((r, _amount(r["amount"], r["scale"])))
    return files


def _taken(rows):
    best = {}
    for r, amount in rows:
        choice = (amount is not None, r["version"], amount or 0, r["description"])
        key = tuple(r[c] for c in y.LINE_KEY)
        best[key] = max(best.get(key, choice), choice)
    return {k: (c[2] if c[0] else None, c[3]) for k, c in best.items()}


def _lines(root):
    lines = {}
    for downloads in _files(root).values():
        lines |= {k: v for k, v in _taken(downloads[max(downloads)]).items() if v[0] is not None}
    return lines


@pytest.mark.parametrize("scale", SCALES)
def test_import_equals_sql(spark, scale, scratch_dir):
    root = data_root(scale)
    con = duck(root)
    got = plans.import_yearly_files(spark, root, scratch_dir)
    assert_same(got.select(*[c[0] for c in con.execute(y.IMPORT_YEARLY_FILES_SQL).description]), con, y.IMPORT_YEARLY_FILES_SQL)
    rejects = read_table(spark, scratch_dir, "yearly_rejects", schema="regulator_code long, amount_text string, scale string, reason string").collect()
    assert rejects and all(r.reason and _amount(r.amount_text, r.scale) is None for r in rejects)
    assert read_table(spark, scratch_dir, "yearly_lines", schema="account string, amount long").count() == len(_lines(root))


def test_amounts_keep_every_digit(spark):
    texts = [("12.3450", "MIL"), ("12.3456", "MIL"), ("-0.001", "MIL"), ("5.0000000000000000000000001", "UNIDADE"), ("5.", "UNIDADE"), ("-7.000", "UNIDADE"),
             ("9223372036854775807", "UNIDADE"), ("9223372036854775808", "UNIDADE"), ("9223372036854775", "MIL"), ("1.234,5", "MIL"), ("", "MIL"),
             (None, "MIL"), ("1\n", "UNIDADE"), ("007", "UNIDADE"), ("+1", "UNIDADE")]
    df = spark.createDataFrame(texts, "text string, scale string")
    got = [r.a for r in df.select(y.file_amount(df.text, df.scale).alias("a")).collect()]
    assert got == [_amount(*t) for t in texts]


@pytest.mark.parametrize("scale", SCALES)
def test_changes_equal_plain_comparison(spark, scale):
    want = set()
    for downloads in _files(data_root(scale)).values():
        if len(downloads) > 1:
            old, new = (_taken(downloads[on]) for on in sorted(downloads)[-2:])
            for key in old.keys() | new.keys():
                a, b = old.get(key, (None,))[0], new.get(key, (None,))[0]
                change = "added" if key not in old else "removed" if key not in new else "changed" if a != b else None
                if change:
                    want.add((*key, change, a, b))
    got = plans.changed_file_rows(spark, data_root(scale)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want and want


def _best(rows):
    best = {}
    for account, amount, description in rows:
        best[account] = max(best.get(account, (amount, description)), (amount, description))
    return [(account, amount, clean(description)) for account, (amount, description) in best.items()]


def _matches(lines):
    """Matches by trying all pairs of a statement in the order of their rank."""
    sides = {}
    for (code, period, scope, statement, account, _, to), (amount, description) in lines.items():
        if (to.month, to.day) == (12, 31) and period in (to, to.replace(year=to.year + 1)):
            sides.setdefault((code, scope, statement, to), ([], []))[period != to].append((account, amount, description))
    found = {}
    for key, (old, new) in sides.items():
        pairs = []
        for a, x, n in _best(old):
            for b, z, m in _best(new):
                rank = 0 if n == m and x == z else 1 if n == m else 2 if x == z != 0 else None
                if rank is not None:
                    pairs.append((rank, a != b, a, b, x, z))
        taken = set()
        for rank, _, a, b, x, z in sorted(pairs):
            if ("old", a) not in taken and ("new", b) not in taken:
                taken |= {("old", a), ("new", b)}
                found[(*key, a)] = (b, x, z, ["both", "description", "amount"][rank])
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_moved_accounts_equal_trying_all_pairs(spark, scale):
    want = {(*k[:4], k[4], *v) for k, v in _matches(_lines(data_root(scale))).items() if k[4] != v[0]}
    got = plans.moved_accounts(spark, data_root(scale)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_equals_following_each_account(spark, scale):
    lines = _lines(data_root(scale))
    matches, rows = _matches(lines), {}
    for (code, period, scope, statement, account, _, to), (amount, _) in lines.items():
        if period == to and (to.month, to.day) == (12, 31):
            key = (code, scope, statement, to, account)
            rows[key] = max(rows.get(key, amount), amount)
    want = set()
    for key, amount in rows.items():
        at = key
        while at in matches:
            following = (*at[:3], at[3].replace(year=at[3].year + 1), matches[at][0])
            if following not in rows:
                break
            at = following
        want.add((*key, amount, *at[3:]))
    got = plans.account_history(spark, data_root(scale)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_crowded_matches(spark):
    # accounts made up so that many share a description or an amount, with an amount of 0 and a code that stays
    end, day = dt.date(2020, 12, 31), dt.date(2022, 1, 1)
    def row(period, account, description, amount):
        return (1, "X", day, period, 1, "s", "t", None, end, account, description, str(amount), "UNIDADE")

    old = [("1", "Caixa", 5), ("2", "Caixa", 5), ("3", "Caixa", 7), ("4", "Outros", 0), ("5", "Obras", 9), ("6", "Terras", 9), ("7", "Outros", 3)]
    new = [("2", "CAIXA", 5), ("1", "caixa ", 8), ("8", "Caixa", 5), ("9", "Nada", 0), ("3", "Lotes", 9), ("4", "Outros", 1), ("7", "outros", 2)]
    rows = [row(end, *r) for r in old] + [row(end.replace(year=2021), *r) for r in new]
    files = spark.createDataFrame(rows * 2, YEARLY_FILES)
    lines = y.file_lines(y.latest_file_rows(files))
    want = _matches({tuple(r[c] for c in y.LINE_KEY): (r.amount, r.description) for r in lines.collect()})
    got = {(r.regulator_code, r.scope, r.statement, r.year_end, r.old_account): (r.new_account, r.old_amount, r.new_amount, r.matched_by)
           for r in y.matched_accounts(lines).collect()}
    assert got == want and len(got) == 6
