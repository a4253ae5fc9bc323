"""Approximate profiles checked against exact brute force, and unit repair on built series."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from balancete.operators import quality as q
from balancete.plans import fundamentals as plans
from balancete.schemas import STATEMENT_LINES
from balancete.sources import scan_table
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_accounts_within_five_percent(spark, scale):
    lines = scan_table(spark, data_root(scale), "statement_lines")
    exact = {r.company: r.n for r in lines.groupBy("company").agg(F.count_distinct("account").alias("n")).collect()}
    got = {r.company: r.n_accounts for r in q.approx_distinct_accounts(lines).collect()}
    assert set(got) == set(r.company for r in lines.select("company").distinct().collect())
    for company, n in got.items():
        assert abs(n - exact.get(company, 0)) <= 0.05 * exact.get(company, 0), company


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quartiles_within_one_percent_of_rank(spark, scale):
    lines = scan_table(spark, data_root(scale), "statement_lines")
    pdf = lines.select("statement", "scope", "amount").toPandas()
    got = {(r.statement, r.scope): (r.q1, r.median, r.q3) for r in q.approx_amount_quartiles(lines).collect()}
    for (statement, scope), group in pdf.groupby(["statement", "scope"], dropna=False):
        values = sorted(group["amount"].tolist())
        n = len(values)
        key = (None if pd.isna(statement) else statement, None if pd.isna(scope) else scope)
        for value, p in zip(got[key], (0.25, 0.5, 0.75)):
            target = p * n
            lo, hi = values.index(value), n - 1 - values[::-1].index(value)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (key, p)


def _line(period, amount, unit="UNIDADE", account="1"):
    return ("ALFA SA", period, account, "Ativo", amount, unit, "BPA", "DFs Individuais",
            "https://filings.example.org/doc?Documento=1&tipo=1")


def test_magnitude_repair(spark):
    periods = [dt.date(2020 + i // 4, 3 * (i % 4) + 1, 1) for i in range(8)]
    amounts = [1_000_000, 1_100_000, 1_200_000, 1_150_000_000, 1_300_000, 1_400, 1_500_000, 0]
    rows = [_line(p, a) for p, a in zip(periods, amounts)]
    rows.append(_line(dt.date(2023, 1, 1), 1_600, unit="Reais Mil"))
    rows.append(_line(dt.date(2023, 4, 1), 2, unit="Reais Milhões"))
    rows.append(_line(dt.date(2023, 4, 1), 5, account="9"))
    got = {(r.account, r.period_end): (r.repaired_amount, r.reason)
           for r in q.magnitude_repair(spark.createDataFrame(rows, STATEMENT_LINES)).collect()}
    assert got[("1", periods[3])] == (1_150_000, "magnitude_outlier")
    assert got[("1", periods[5])] == (1_400_000, "magnitude_outlier")
    assert got[("1", periods[0])] == (1_000_000, None)
    assert got[("1", periods[7])] == (0, None)
    assert got[("1", dt.date(2023, 1, 1))] == (1_600_000, "declared_unit")
    assert got[("1", dt.date(2023, 4, 1))] == (2_000_000, "declared_unit")
    assert got[("9", dt.date(2023, 4, 1))] == (5, None)


def test_magnitude_repair_keeps_exact_amounts(spark):
    days = [dt.date(2020, 3, d) for d in range(1, 7)]
    amounts = [9_007_199_254_740_993, 9_007_199_254_740_995, 9_007_199_254_740_997, 9_007_199_254_741, None]
    rows = [_line(d, a) for d, a in zip(days, amounts)] + [_line(days[5], 9 * 10**18, account="2", unit="Reais Mil")]
    got = {r.period_end: r for r in q.magnitude_repair(spark.createDataFrame(rows, STATEMENT_LINES)).collect()}
    assert [got[d].repaired_amount for d in days[:3]] == amounts[:3]
    assert (got[days[0]].detected_factor, got[days[0]].direction) == (1, None)
    assert (got[days[3]].repaired_amount, got[days[3]].detected_factor, got[days[3]].direction) == (9_007_199_254_741_000, 1000, "up")
    assert got[days[4]].repaired_amount is None and got[days[5]].repaired_amount is None


def test_statement_completeness_matches_reference_sql(spark, mid_root):
    assert_same(plans.statement_completeness(spark, mid_root), duck(mid_root), q.STATEMENT_COMPLETENESS_SQL)


def test_statement_completeness_edges(spark):
    ind, con = "DFs Individuais", "DFs Consolidadas"
    core = ["Balanço Patrimonial Ativo", "Balanço Patrimonial Passivo", "Demonstração do Resultado",
            "Demonstração do Fluxo de Caixa - Método Indireto", "Demonstração de Valor Adicionado"]

    def lines(url, parts, shares=True):
        rows = [("ALFA SA", dt.date(2020, 3, 31), "1", "x", 1, "UNIDADE", st, sc, url) for st, sc in parts]
        if shares:
            rows.append(("ALFA SA", dt.date(2020, 3, 31), "0.01.01", "Ações ON", 1, "MIL", "Ações", "Ações ON", url))
        return rows

    direct = [s.replace("Método Indireto", "Método Direto") for s in core]
    data = (
        lines("a", [(s, ind) for s in core])                                    # complete, individual only
        + lines("b", [(s, ind) for s in direct])                                # direct-method cash flow counts
        + lines("c", [(s, ind) for s in core] + [(core[0], con), (core[2], con)])
        + lines("d", [(s, ind) for s in core[1:]], shares=False)
    )
    df = spark.createDataFrame(data, STATEMENT_LINES)
    got = {r.url: (r.has_consolidated, list(r.missing), r.complete) for r in q.statement_completeness(df).collect()}
    assert got["a"] == (False, [], True)
    assert got["b"] == (False, [], True)
    assert got["c"] == (True, [f"{core[1]} / {con}", f"Demonstração do Fluxo de Caixa / {con}",
                               f"{core[4]} / {con}"], False)
    assert got["d"] == (False, [f"{core[0]} / {ind}", "Ações"], False)
