"""Filing cadence: high-water mark, daily rates, forecasts, gaps and miss runs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from balancete.operators import cadence as c
from balancete.operators.common import id_buckets
from balancete.plans import cadence as plans
from balancete.schemas import FILINGS, PROBE_LOG
from tests.oracle import assert_same, duck

CASES = [
    ("high_water_mark", plans.high_water_mark, c.HIGH_WATER_MARK_SQL),
    ("filings_per_day", plans.filings_per_day, c.FILINGS_PER_DAY_SQL),
    ("daily_filing_stats", plans.daily_filing_stats, c.DAILY_FILING_STATS_SQL),
    ("forecast_id_range", plans.forecast_id_range, c.FORECAST_ID_RANGE_SQL),
    ("max_id_gap", plans.max_id_gap, c.MAX_ID_GAP_SQL),
    ("probe_stop_params", plans.probe_stop_params, c.PROBE_STOP_PARAMS_SQL),
    ("miss_run_cutoff", plans.miss_run_cutoff, c.MISS_RUN_CUTOFF_SQL),
    ("days_since_filing", plans.days_since_filing, c.DAYS_SINCE_FILING_SQL),
    ("submission_delay_stats", plans.submission_delay_stats, c.SUBMISSION_DELAY_STATS_SQL),
    ("coverage_range", plans.coverage_range, c.COVERAGE_RANGE_SQL),
    ("missing_quarters", plans.missing_quarters, c.MISSING_QUARTERS_SQL),
    ("late_filings", plans.late_filings, c.LATE_FILINGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[x[0] for x in CASES])
def test_matches_reference_sql(spark, mid_root, name, job, sql):
    assert_same(job(spark, mid_root), duck(mid_root), sql)


def _filing(doc_id, day):
    ts = dt.datetime.combine(day, dt.time(10, 0)) if day else None
    return (doc_id, "ALFA SA", dt.date(2025, 12, 31), "V1", "", "", "INFORMACOES TRIMESTRAIS", "", "", "", "", ts,
            f"https://filings.example.org/doc?Documento={doc_id}&tipo=1")


def test_forecast_example(spark):
    jan = [(1, dt.date(2026, 1, 1)), (2, dt.date(2026, 1, 1)), (3, dt.date(2026, 1, 1)), (10, dt.date(2026, 1, 3))]
    filings = spark.createDataFrame([_filing(i, d) for i, d in jan], FILINGS)
    row = c.forecast_id_range(filings, dt.date(2026, 1, 5)).first()
    assert (row.start_id, row.end_id) == (11, 21)
    assert c.max_id_gap(filings).first().max_gap == 7


def test_empty_register(spark):
    empty = spark.createDataFrame([], FILINGS)
    row = c.forecast_id_range(empty).first()
    assert (row.start_id, row.end_id) == (1, 100)
    assert c.max_id_gap(empty).first().max_gap == 1
    stop = c.probe_stop_params(empty).first()
    assert (stop.last_date, stop.limit_date, stop.max_gap) == (dt.date(1970, 1, 2), c.DEFAULT_AS_OF, 50)
    ids = [r.doc_id for r in c.candidate_filing_urls(spark, 1, 100).collect()]
    assert ids == list(range(1, 100))
    assert c.candidate_filing_urls(spark, 5, 5).count() == 0


def test_gap_across_bucket_edges(spark):
    ids = [1, 2, 3, 50_000, 50_001, 1_000_000, 1_000_002]
    filings = spark.createDataFrame([_filing(i, dt.date(2026, 1, 1)) for i in ids], FILINGS)
    assert c.max_id_gap(filings).first().max_gap == 1_000_000 - 50_001


def test_miss_run_resets_on_hits(spark):
    # ids 1..30: hits at 1, 5, 6; then misses from 7 on.  Filings spread so max_gap is small.
    filings = spark.createDataFrame(
        [_filing(i, dt.date(2026, 1, 5)) for i in (1, 5, 6)] + [_filing(60, dt.date(2026, 1, 5))], FILINGS)
    params = c.probe_stop_params(filings, dt.date(2026, 1, 5)).first()
    assert params.max_gap == 5  # trunc((54 + 1.8) * 0.1)
    assert params.limit_date == dt.date(2026, 1, 4)  # 5 / 4 per day rounds to 1 day
    probes = [(i, i in (1, 5, 6), dt.datetime(2026, 1, 5)) for i in range(1, 31)] + [(3, True, dt.datetime(2026, 1, 6))]
    log = spark.createDataFrame(probes, PROBE_LOG)
    # misses 2 (then hit 3), 4 (hit 5, 6), then 7, 8, 9, 10, 11 -> the fifth miss is 11
    assert c.miss_run_cutoff(log, filings, as_of=dt.date(2026, 1, 5)).first().cutoff_id == 11
    assert c.miss_run_cutoff(log, filings, start=8, as_of=dt.date(2026, 1, 5)).first().cutoff_id == 12
    # a register whose last submission is not after the limit never stops early
    assert c.miss_run_cutoff(log, filings, as_of=dt.date(2026, 3, 1)).first().cutoff_id is None


def test_miss_runs_over_bucket_edges(spark):
    rng = random.Random(4)
    for share, most in ((0.3, 6), (0.02, 90), (0.0, 40)):
        found = {i: rng.random() < share for i in sorted(rng.sample(range(10, 4000), 1500))}
        ids = id_buckets(spark.createDataFrame(list(found.items()), "doc_id long, found boolean"), "doc_id")
        got = {r.doc_id: r.misses for r in c._miss_counts(ids).where("not found").collect()}
        run, want = 0, {}
        for i, hit in found.items():
            run = 0 if hit else run + 1
            if not hit:
                want[i] = run
        assert got == want and max(want.values()) > most


def test_no_miss_allowed(spark):
    filings = spark.createDataFrame([_filing(i, dt.date(2026, 1, 5)) for i in (1, 2, 3)], FILINGS)
    log = spark.createDataFrame([(i, True, dt.datetime(2026, 1, 5)) for i in range(7, 12)], PROBE_LOG)
    assert c.miss_run_cutoff(log, filings, as_of=dt.date(2026, 1, 5)).first().cutoff_id is None
    later = spark.createDataFrame([_filing(i, dt.date(2026, 1, 6)) for i in (1, 2, 3)], FILINGS)
    assert c.miss_run_cutoff(log, later, as_of=dt.date(2026, 1, 5)).first().cutoff_id == 6
    assert c.miss_run_cutoff(log, later, start=9, as_of=dt.date(2026, 1, 5)).first().cutoff_id == 8


def test_late_filings_edges(spark):
    url = "https://filings.example.org/doc?Documento={}&tipo=1"

    def row(doc_id, company, period, version, doc_type, sent):
        return (doc_id, company, period, version, "", "", doc_type, "", "", "", "", sent, url.format(doc_id))

    q, a = "INFORMACOES TRIMESTRAIS", "DEMONSTRACOES FINANCEIRAS PADRONIZADAS"
    mar, dec = dt.date(2021, 3, 31), dt.date(2021, 12, 31)
    filings = spark.createDataFrame([
        row(1, "ALFA SA", mar, "V1", q, dt.datetime(2021, 5, 15, 23, 0)),   # day 45: on time
        row(2, "ALFA SA", mar, "V2", q, dt.datetime(2022, 1, 10, 9, 0)),    # restatement: never late
        row(3, "BETA SA", mar, "V2", q, dt.datetime(2021, 5, 20, 9, 0)),    # first version missing: assessed
        row(4, "BETA SA", dec, "V1", a, dt.datetime(2022, 4, 1, 9, 0)),     # a day past three months
        row(4, "BETA SA", dec, "V1", a, dt.datetime(2022, 4, 1, 9, 0)),     # repeated row
        row(5, "GAMA SA", dec, "V1", a, dt.datetime(2022, 3, 31, 9, 0)),    # last day: on time
        row(6, "GAMA SA", mar, "V1", "FORMULARIO CADASTRAL", dt.datetime(2023, 1, 1, 9, 0)),
        row(7, "DELTA SA", mar, "V1", q, None),                             # no time: not assessed
        row(9, "DELTA SA", None, "V1", q, dt.datetime(2023, 1, 1, 9, 0)),   # no period: not assessed
        row(10, "EPSI SA", mar, "V1", q, dt.datetime(2021, 6, 1, 9, 0)),
        row(8, "EPSI SA", mar, "V2", q, dt.datetime(2021, 6, 1, 9, 0)),     # same time: lower id first
    ], FILINGS)
    got = {(r.company, r.doc_id): (r.deadline, r.days_late) for r in c.late_filings(filings).collect()}
    assert got == {
        ("BETA SA", 3): (dt.date(2021, 5, 15), 5),
        ("BETA SA", 4): (dt.date(2022, 3, 31), 1),
        ("EPSI SA", 8): (dt.date(2021, 5, 15), 17),
    }
