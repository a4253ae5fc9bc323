"""Wide fundamentals, prices as of the period end, snapshots and sector totals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from balancete.functions import format_number_br
from balancete.operators import fundamentals as f
from balancete.plans import fundamentals as plans
from balancete.schemas import PRICES
from tests.oracle import assert_same, duck

CASES = [
    ("pivot_fundamentals", plans.pivot_fundamentals, f.PIVOT_FUNDAMENTALS_SQL),
    ("derived_indicators", plans.derived_indicators, f.DERIVED_INDICATORS_SQL),
    ("attach_price_asof", plans.attach_price_asof, f.ATTACH_PRICE_ASOF_SQL),
    ("market_value", plans.market_value, f.MARKET_VALUE_SQL),
    ("moving_average", plans.moving_average, f.MOVING_AVERAGE_SQL),
    ("compound_growth", plans.compound_growth, f.COMPOUND_GROWTH_SQL),
    ("first_last_per_company", plans.first_last_per_company, f.FIRST_LAST_PER_COMPANY_SQL),
    ("company_snapshot", plans.company_snapshot, f.COMPANY_SNAPSHOT_SQL),
    ("quarterly_deltas", plans.quarterly_deltas, f.QUARTERLY_DELTAS_SQL),
    ("price_returns", plans.price_returns, f.PRICE_RETURNS_SQL),
    ("trailing_earnings", plans.trailing_earnings, f.TRAILING_EARNINGS_SQL),
    ("segment_peers", plans.segment_peers, f.SEGMENT_PEERS_SQL),
    ("price_drawdown", plans.price_drawdown, f.PRICE_DRAWDOWN_SQL),
    ("company_history", plans.company_history, f.COMPANY_HISTORY_SQL),
    ("sector_fundamentals", plans.sector_fundamentals, f.SECTOR_FUNDAMENTALS_SQL),
    ("unpivot_share_counts", plans.unpivot_share_counts, f.UNPIVOT_SHARE_COUNTS_SQL),
    ("format_localized", plans.format_localized, plans.FORMAT_LOCALIZED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[x[0] for x in CASES])
def test_matches_reference_sql(spark, mid_root, name, job, sql):
    assert_same(job(spark, mid_root), duck(mid_root), sql)


def test_price_never_after_period_end(spark):
    wide = spark.createDataFrame([("A", dt.date(2020, 3, 31)), ("A", dt.date(2020, 6, 30)), ("B", dt.date(2020, 3, 31))],
                                 "company string, period_end date")
    prices = spark.createDataFrame([
        ("A", dt.date(2020, 3, 30), 10.0), ("A", dt.date(2020, 3, 31), None), ("A", dt.date(2020, 4, 1), 12.0),
        ("A", dt.date(2020, 4, 1), 12.0), ("B", dt.date(2020, 4, 1), 5.0),
    ], PRICES)
    got = {(r.company, r.period_end): (r.adj_close, r.price_day) for r in f.attach_price_asof(wide, prices).collect()}
    assert got == {
        ("A", dt.date(2020, 3, 31)): (10.0, dt.date(2020, 3, 30)),
        ("A", dt.date(2020, 6, 30)): (12.0, dt.date(2020, 4, 1)),
        ("B", dt.date(2020, 3, 31)): (None, None),
    }


def test_prices_are_cut_to_one_per_period_before_they_meet_the_rows(spark):
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    closes = [(c, day(n), None if n % 7 == 0 else float(n)) for c in ("A", "B", None) for n in range(0, 400, 3) if c != "B" or n > 250]
    periods = [("A", day(n)) for n in (0, 3, 100, 190, 191, 380)] + [("B", day(100)), ("B", day(300)), ("C", day(300)), ("A", None)]
    prices = spark.createDataFrame(closes, "company string, day date, adj_close double").repartition(4)
    wide = spark.createDataFrame(periods, "company string, period_end date")
    cut = f.last_closes(prices, wide).collect()
    assert 0 < len(cut) == len({(r.company, min(p for _, p in periods if p and p >= r.day)) for r in cut})
    want = {}
    for company, end in periods:
        before = [(d, x) for c, d, x in closes if c == company and x is not None and end and d <= end]
        want[company, end] = max(before, default=(None, None))
    for given in (None, wide.select("period_end").distinct()):
        assert {(r.company, r.period_end): (r.price_day, r.adj_close) for r in f.attach_price_asof(wide, prices, given).collect()} == want


def test_gross_debt_and_roe(spark):
    wide = spark.createDataFrame([("A", None, None, 5, 0), ("B", 3, None, 5, 10), ("C", 1, 2, None, 4)],
                                 "company string, short_debt long, long_debt long, net_income long, equity long")
    got = {r.company: (r.gross_debt, r.roe) for r in f.derived_indicators(wide).collect()}
    assert got == {"A": (None, None), "B": (3, 0.5), "C": (3, None)}


def test_localized_numbers(spark):
    df = spark.createDataFrame([(1234567.891,), (-1234567.0,)], "v double")
    got = [r[0] for r in df.select(format_number_br(F.col("v"), 2)).collect()]
    assert got == ["1.234.567,89", "-1.234.567,00"]


_WIDE = "company string, period_end date, total_assets long, equity long, net_income long"


def test_quarterly_deltas(spark):
    d = dt.date
    wide = spark.createDataFrame([
        ("A", d(2020, 3, 31), 100, 50, 10), ("A", d(2020, 6, 30), 110, 55, 12), ("A", d(2020, 9, 30), 120, 60, 8),
        ("A", d(2020, 12, 31), 130, 70, 50), ("A", d(2021, 3, 31), 125, None, 9),
        ("A", d(2021, 5, 15), 1, 1, 1),  # not a quarter end: left out
        ("A", d(2021, 9, 30), 140, 75, 11), ("A", d(2021, 12, 31), 150, 80, 40),
        ("B", d(2020, 6, 30), 7, 7, None), ("B", d(2020, 9, 30), 9, 8, 3),
    ], _WIDE)
    got = {(r.company, r.period_end): (r.q_net_income, r.d_total_assets, r.d_equity, r.d_net_income)
           for r in f.quarterly_deltas(wide).collect()}
    assert got == {
        ("A", d(2020, 3, 31)): (10, None, None, None),
        ("A", d(2020, 6, 30)): (12, 10, 5, 2),
        ("A", d(2020, 9, 30)): (8, 10, 5, -4),
        ("A", d(2020, 12, 31)): (20, 10, 10, 12),
        ("A", d(2021, 3, 31)): (9, -5, None, -11),
        ("A", d(2021, 9, 30)): (11, None, None, None),
        ("A", d(2021, 12, 31)): (None, 10, 5, None),
        ("B", d(2020, 6, 30)): (None, None, None, None),
        ("B", d(2020, 9, 30)): (3, 2, 1, None),
    }


def test_price_returns(spark):
    d = dt.date
    priced = spark.createDataFrame([
        ("A", d(2020, 3, 31), 10.0, -20), ("A", d(2020, 6, 30), 12.0, 10), ("A", d(2020, 9, 30), 0.0, 0),
        ("A", d(2020, 12, 31), 5.0, 7), ("A", d(2021, 3, 31), None, 14), ("B", d(2020, 3, 31), 3.0, 1),
    ], "company string, period_end date, adj_close double, net_income long")
    got = {(r.company, r.period_end): (r.prev_period_end, r.price_return, r.net_income_growth)
           for r in f.price_returns(priced).collect()}
    assert got[("A", d(2020, 3, 31))] == (None, None, None)
    assert got[("A", d(2020, 6, 30))][0] == d(2020, 3, 31)
    assert got[("A", d(2020, 6, 30))][1] == pytest.approx(0.2)
    assert got[("A", d(2020, 6, 30))][2] == pytest.approx(1.5)
    assert got[("A", d(2020, 9, 30))][1:] == (-1.0, -1.0)
    assert got[("A", d(2020, 12, 31))][1:] == (None, None)
    assert got[("A", d(2021, 3, 31))][1:] == (None, 1.0)
    assert got[("B", d(2020, 3, 31))] == (None, None, None)


def test_trailing_earnings_edges(spark):
    from balancete.operators.fundamentals import trailing_earnings

    schema = "company string, period_end date, net_income bigint, adj_close double, common_shares bigint"
    d = dt.date
    rows = spark.createDataFrame([
        ("ALFA SA", d(2020, 3, 31), 10, 5.0, 100),
        ("ALFA SA", d(2020, 6, 30), 20, 5.0, 100),
        ("ALFA SA", d(2020, 9, 30), 30, 5.0, 100),
        ("ALFA SA", d(2020, 12, 31), 100, 5.0, 100),   # annual: the fourth quarter alone is 40
        ("ALFA SA", d(2021, 3, 31), -150, 5.0, 100),   # trailing sum turns negative
        ("BETA SA", d(2020, 3, 31), 1, 2.0, 10),
        ("BETA SA", d(2020, 9, 30), 1, 2.0, 10),       # June missing: no trailing figure
        ("BETA SA", d(2020, 12, 31), 5, 2.0, 10),
        ("BETA SA", d(2021, 3, 31), 1, 2.0, 10),
        ("BETA SA", d(2021, 5, 15), 9, 2.0, 10),       # not a quarter end: left out
    ], schema)
    got = {(r.company, r.period_end): (r.q_net_income, r.ttm_net_income, r.pe_ratio, r.earnings_yield)
           for r in trailing_earnings(rows).collect()}
    assert got[("ALFA SA", d(2020, 12, 31))] == (40, 100, 5.0, 0.2)
    assert got[("ALFA SA", d(2021, 3, 31))] == (-150, -60, None, -0.12)
    assert got[("ALFA SA", d(2020, 9, 30))][1] is None
    assert got[("BETA SA", d(2020, 12, 31))][:2] == (None, None)
    assert got[("BETA SA", d(2021, 3, 31))][1] is None
    assert ("BETA SA", d(2021, 5, 15)) not in got


def test_segment_peers_ranks(spark):
    snapshot = spark.createDataFrame([
        ("ALFA SA", 300.0, 10.0, 1), ("BETA SA", 300.0, None, 2), ("GAMA SA", 100.0, 20.0, 3),
        ("DELTA SA", None, 5.0, 4), ("SEM LUGAR SA", 1.0, 1.0, 5),
    ], "company string, market_value double, roe_pct double, total_assets bigint")
    # made-up register and hierarchy rows; raw names are cleaned before matching
    companies = spark.createDataFrame([
        ("Alfa S.A.", "ALFA"), ("Beta S/A", "BETA"), ("Gama S.A.", "GAMA"), ("Delta S.A.", "DELTA"),
    ], "company_name string, trading_name string")
    taxonomy = spark.createDataFrame([
        ("ALFA", "Energia", "Elétrica", "Geração"), ("BETA", "Energia", "Elétrica", "Geração"),
        ("GAMA", "Energia", "Elétrica", "Geração"), ("DELTA", "Energia", "Elétrica", "Transmissão"),
    ], "trading_name string, sector string, subsector string, segment string")
    got = {r.company: (r.segment, r.n_peers, r.market_value_rank, r.roe_rank)
           for r in f.segment_peers(snapshot, companies, taxonomy).collect()}
    assert got == {
        "ALFA SA": ("Geração", 3, 1, 2),
        "BETA SA": ("Geração", 3, 1, None),
        "GAMA SA": ("Geração", 3, 3, 1),
        "DELTA SA": ("Transmissão", 1, None, 1),
    }


def test_price_drawdown_edges(spark):
    d = dt.date
    prices = spark.createDataFrame([
        ("ALFA SA", d(2020, 1, 1), 8.0), ("ALFA SA", d(2020, 1, 2), 10.0), ("ALFA SA", d(2020, 1, 3), 10.0),
        ("ALFA SA", d(2020, 1, 6), 5.0), ("ALFA SA", d(2020, 1, 6), 5.0),   # repeated row
        ("ALFA SA", d(2020, 1, 7), None),                                   # missing close
        ("ALFA SA", d(2020, 1, 8), 12.0), ("ALFA SA", d(2020, 1, 9), 9.0),
        ("BETA SA", d(2020, 1, 1), 1.0), ("BETA SA", d(2020, 1, 2), 2.0),   # only rises
    ], PRICES)
    got = {r.company: tuple(r)[1:] for r in f.price_drawdown(prices).collect()}
    assert got["ALFA SA"] == (d(2020, 1, 3), 10.0, d(2020, 1, 6), 5.0, -0.5)
    assert got["BETA SA"] == (d(2020, 1, 1), 1.0, d(2020, 1, 1), 1.0, 0.0)


def test_company_profile_matches_cleaned_names(spark):
    d = dt.date
    companies = spark.createDataFrame([
        (1, "Açúcar União S.A.", "UNIAO", "Sugar", "NM", None, "x.example", "Bank"),
        (2, "Sem Números S/A", "SEM", None, "", "1", None, "Bank"),
    ], "regulator_code long, company_name string, trading_name string, activity string, listing_tier string, "
       "tax_id string, site string, registrar string")
    snapshot = spark.createDataFrame([
        ("ACUCAR UNIAO SA", d(2019, 3, 31), 5), ("ACUCAR UNIAO SA EM RECUPERACAO JUDICIAL", d(2020, 3, 31), 7),
    ], "company string, last_period date, total_assets long")
    got = {r.regulator_code: r for r in f.company_profile(companies, snapshot).collect()}
    assert (got[1].total_assets, got[1].site, got[1].tax_id) == (7, "x.example", None)
    assert got[2].company is None and got[2].total_assets is None and len(got) == 2
