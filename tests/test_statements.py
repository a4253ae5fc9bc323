"""Statement checks, ratios, versions in time and the progress of documents."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from balancete.functions import doc_id_from_url
from balancete.operators import statements as s
from balancete.plans import statements as plans
from balancete.schemas import CONSOLIDATED, FILINGS, INDIVIDUAL, STATEMENT_LINES
from balancete.sources import pages as P
from balancete.sources import scan_table
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (plans.balance_sheet_check, s.BALANCE_SHEET_CHECK_SQL),
    (plans.account_rollup_check, s.ACCOUNT_ROLLUP_CHECK_SQL),
    (plans.financial_ratios, s.FINANCIAL_RATIOS_SQL),
    (plans.point_in_time_fundamentals, s.POINT_IN_TIME_FUNDAMENTALS_SQL),
]
Q1 = dt.date(2020, 3, 31)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_equals_sql(spark, job, sql, scale):
    root = data_root(scale)
    got = job(spark, root)
    con = duck(root)
    names = [c[0] for c in con.execute(sql).description]
    assert sorted(names) == sorted(got.columns)
    assert_same(got.select(*names), con, sql)


def _lines(spark, rows, period=Q1):
    """Lines made up for the tests: url number, scope, account, amount."""
    return spark.createDataFrame(
        [("ALFA SA", period, account, "", amount, "UNIDADE", "", scope, f"x?Documento={n}") for n, scope, account, amount in rows], STATEMENT_LINES)


def test_only_direct_accounts_add_up(spark):
    lines = _lines(spark, [
        (1, INDIVIDUAL, "1", 100), (1, INDIVIDUAL, "1.01", 60), (1, INDIVIDUAL, "1.02", 40), (1, INDIVIDUAL, "1.02", 30),
        (1, INDIVIDUAL, "1.02.01", 39), (1, INDIVIDUAL, "1.1", 5), (1, INDIVIDUAL, "1.10.1", 7), (1, INDIVIDUAL, None, 9),
        (1, INDIVIDUAL, "3.", 1), (1, CONSOLIDATED, "1", 10), (2, INDIVIDUAL, "1.01", 1), (1, INDIVIDUAL, "4.01.01", 2)])
    got = {(r.url[-1], r.scope, r.account): (r.amount, r.children_sum, r.n_children, r.difference, r.adds_up)
           for r in s.account_rollup_check(lines).collect()}
    assert got == {("1", INDIVIDUAL, "1"): (100, 105, 3, -5, False), ("1", INDIVIDUAL, "1.02"): (40, 39, 1, 1, False)}


def test_both_accounts_of_a_ratio_come_from_one_scope(spark):
    lines = _lines(spark, [
        (1, CONSOLIDATED, "1.01", 50), (1, INDIVIDUAL, "1.01", 30), (1, INDIVIDUAL, "2.01", 20),
        (1, CONSOLIDATED, "3.01", 0), (1, CONSOLIDATED, "3.11", 5), (1, INDIVIDUAL, "3.01", 10), (1, INDIVIDUAL, "3.11", 5),
        (1, INDIVIDUAL, "3.03", 4), (1, CONSOLIDATED, "2", 8)])
    r = s.financial_ratios(lines).first()
    assert (r.current_ratio, r.equity_ratio, r.gross_margin, r.operating_margin, r.net_margin) == (1.5, None, 0.4, None, None)


def test_a_version_is_known_until_the_next_one_even_without_lines(spark):
    def filing(doc_id, day, company="ALFA SA", kind="INFORMACOES TRIMESTRAIS"):
        return (doc_id, company, Q1, "V1", "", "", kind, "", "", "", "", day and dt.datetime(2020, 5, day), f"x?Documento={doc_id}")

    filings = spark.createDataFrame([filing(1, 1), filing(1, 1), filing(2, 9), filing(3, 5), filing(4, 7, "BETA SA"), filing(5, None),
                                     filing(6, 8, kind="FORMULARIO CADASTRAL")], FILINGS)
    lines = _lines(spark, [(1, INDIVIDUAL, "1", 10), (1, CONSOLIDATED, "1", 12), (3, INDIVIDUAL, "2", 1), (5, INDIVIDUAL, "1", 1)], dt.date(1999, 1, 1))
    got = {r.doc_id: (r.known_from.day, r.known_until and r.known_until.day, r.total_assets) for r in s.point_in_time_fundamentals(filings, lines).collect()}
    assert got == {1: (1, 9, 12), 3: (5, None, None)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_document_progress_equals_plain_lookup(spark, scale):
    root = data_root(scale)
    tables = {name: scan_table(spark, root, name) for name in ("probe_log", "raw_pages", "filings", "statement_lines")}
    found = {}
    for r in tables["probe_log"].collect():
        found[r.doc_id] = found.get(r.doc_id, False) or r.found
    registered = {r.doc_id for r in tables["filings"].collect()}
    valid = {r.doc_id for r in P.extract_filing_headers(tables["raw_pages"]).collect()}
    with_id = {n: [(r.doc_id, r) for r in t.withColumn("doc_id", doc_id_from_url(F.col("url"))).collect() if r.doc_id is not None]
               for n, t in tables.items() if n in ("raw_pages", "statement_lines")}
    landed = {i for i, r in with_id["raw_pages"] if r.kind in ("capital", "statement")}
    lines = {}
    for i, r in with_id["statement_lines"]:
        lines.setdefault(i, set()).add(tuple(r))
    ids = found.keys() | registered | lines.keys() | {i for i, _ in with_id["raw_pages"]}
    want = {(i, i in found, found.get(i, False), i in valid, i in registered, i in landed, len(lines.get(i, ()))) for i in ids}
    got = plans.document_progress(spark, root).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_parts_of_the_rollup_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(s, "LINES_PER_TASK", 10)
    lines = _lines(spark, [(i, INDIVIDUAL, account, 5) for i in range(25) for account in ("1", "1.01")])
    got = s.account_rollup_check(lines)
    assert got.rdd.getNumPartitions() == 6 and got.where("adds_up and n_children = 1").count() == 25
