"""Filing versions: latest filing per key, loaded ids, pending work and restatements."""

from __future__ import annotations

import datetime as dt

import pytest

from balancete.operators import versions as v
from balancete.plans import versions as plans
from balancete.schemas import FILINGS, STATEMENT_LINES
from tests.oracle import assert_same, duck

CASES = [
    ("pending_filings", plans.pending_filings, v.PENDING_FILINGS_SQL),
    ("current_lines", plans.current_lines, v.CURRENT_LINES_SQL),
    ("unloaded_filings", plans.unloaded_filings, v.UNLOADED_FILINGS_SQL),
    ("max_id_per_period", plans.max_id_per_period, v.MAX_ID_PER_PERIOD_SQL),
    ("distinct_loaded_urls", plans.distinct_loaded_urls, v.DISTINCT_LOADED_URLS_SQL),
    ("doc_id_from_url", plans.doc_id_from_url, v.DOC_ID_FROM_URL_SQL),
    ("latest_filing", plans.latest_filing, v.LATEST_FILING_SQL),
    ("latest_filing_by_url", plans.latest_filing_by_url, v.LATEST_FILING_BY_URL_SQL),
    ("filter_financial_filings", plans.filter_financial_filings, v.FILTER_FINANCIAL_FILINGS_SQL),
    ("reconcile_filings", plans.reconcile_filings, v.RECONCILE_FILINGS_SQL),
    ("restated_periods", plans.restated_periods, v.RESTATED_PERIODS_SQL),
    ("evict_stale_lines", plans.evict_stale_lines, v.EVICT_STALE_LINES_SQL),
    ("attach_replacement_url", plans.attach_replacement_url, v.ATTACH_REPLACEMENT_URL_SQL),
    ("restatement_counts", plans.restatement_counts, v.RESTATEMENT_COUNTS_SQL),
    ("restatement_lag", plans.restatement_lag, v.RESTATEMENT_LAG_SQL),
    ("restatement_line_changes", plans.restatement_line_changes, v.RESTATEMENT_LINE_CHANGES_SQL),
    ("auditor_changes", plans.auditor_changes, v.AUDITOR_CHANGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, mid_root, name, job, sql):
    assert_same(job(spark, mid_root), duck(mid_root), sql)


def _url(i):
    return f"https://filings.example.org/doc?Documento={i}&tipo=1"


def _filing(doc_id, company="ALFA SA", period=dt.date(2020, 3, 31), doc_type="INFORMACOES TRIMESTRAIS", auditor="AUD"):
    return (doc_id, company, period, "V1", "ANA", "DIRETORIA", doc_type, auditor, "RT", "", "P", None, _url(doc_id))


def _line(doc_id, company="ALFA SA", period=dt.date(2020, 3, 31), account="1", amount=10):
    return (company, period, account, "Ativo", amount, "UNIDADE", "BPA", "DFs Individuais", _url(doc_id))


def test_numeric_latest_beats_text_order(spark):
    filings = spark.createDataFrame([_filing(9999), _filing(10000)], FILINGS)
    lines = spark.createDataFrame([], STATEMENT_LINES)
    got = [r.url for r in v.pending_filings(filings, lines).collect()]
    assert got == [_url(10000)]
    by_url = [r.doc_id for r in v.latest_filing_by_url(filings).collect()]
    assert by_url == [9999]


def test_restated_filing_listed_once(spark):
    filings = spark.createDataFrame([_filing(10), _filing(20), _filing(20)], FILINGS)
    lines = spark.createDataFrame([_line(10, account=a) for a in ["1", "2", "3"]], STATEMENT_LINES)
    assert [r.url for r in v.pending_filings(filings, lines).collect()] == [_url(20)]
    both = spark.createDataFrame([_line(10), _line(20)], STATEMENT_LINES)
    assert v.pending_filings(filings, both).count() == 0


def test_lines_without_register_key_give_nothing(spark):
    filings = spark.createDataFrame([_filing(5, doc_type="FORMULARIO CADASTRAL")], FILINGS)
    lines = spark.createDataFrame([_line(3, company="BETA SA")], STATEMENT_LINES)
    assert v.pending_filings(filings, lines).count() == 0
    assert v.current_lines(lines, filings).count() == 0


def test_null_period_is_rejected(spark):
    filings = spark.createDataFrame([_filing(7, period=None)], FILINGS)
    lines = spark.createDataFrame([], STATEMENT_LINES)
    assert v.pending_filings(filings, lines).count() == 0


def test_doc_id_from_url_edge_cases(spark):
    urls = [
        _url(42),
        _url(42),
        "https://filings.example.org/doc?tipo=1",
        "https://filings.example.org/doc?Documento=&tipo=1",
        "https://filings.example.org/doc?Documento=99999999999999999999&tipo=1",
        "https://filings.example.org/doc?Documento=007&tipo=1",
    ]
    lines = spark.createDataFrame([_line(0)[:-1] + (u,) for u in urls], STATEMENT_LINES)
    got = {r.url: r.doc_id for r in v.loaded_doc_ids(lines).collect()}
    assert got == {
        urls[0]: 42,
        urls[2]: None,
        urls[3]: None,
        urls[4]: None,
        urls[5]: 7,
    }


def test_auditor_changes(spark):
    d = dt.date
    filings = spark.createDataFrame([
        _filing(1, period=d(2020, 3, 31), auditor="X"),
        _filing(2, period=d(2020, 6, 30), auditor="X"),
        _filing(3, period=d(2020, 9, 30), auditor=""),
        _filing(4, period=d(2020, 12, 31), auditor="Y", doc_type="DEMONSTRACOES FINANCEIRAS PADRONIZADAS"),
        _filing(5, period=d(2020, 12, 31), auditor="Z", doc_type="FORMULARIO DE REFERENCIA"),
        _filing(6, period=d(2021, 3, 31), auditor="Y"),
        _filing(9, period=d(2021, 3, 31), auditor="W"),  # restatement: the latest filing names W
        _filing(7, company="BETA SA", period=d(2020, 3, 31), auditor="X"),
        _filing(8, company="BETA SA", period=d(2020, 6, 30), auditor="X"),
    ], FILINGS)
    got = sorted(tuple(r) for r in v.auditor_changes(filings).collect())
    assert got == [
        ("ALFA SA", d(2020, 12, 31), "Y", d(2020, 6, 30), "X"),
        ("ALFA SA", d(2021, 3, 31), "W", d(2020, 12, 31), "Y"),
    ]


def test_restatement_lag_edges(spark):
    url = "https://filings.example.org/doc?Documento={}&tipo=1"
    q = "INFORMACOES TRIMESTRAIS"

    def row(doc_id, company, version, sent, reason="", doc_type=q, period=dt.date(2020, 3, 31)):
        return (doc_id, company, period, version, "", "", doc_type, "", "", reason, "", sent, url.format(doc_id))

    filings = spark.createDataFrame([
        row(1, "ALFA SA", "V1", dt.datetime(2020, 5, 10, 9, 0)),
        row(7, "ALFA SA", "V3", dt.datetime(2021, 5, 10, 9, 0), "Reapresentação espontânea"),
        row(7, "ALFA SA", "V3", dt.datetime(2021, 5, 10, 9, 0), "Reapresentação espontânea"),  # repeated row
        row(4, "ALFA SA", "V2", dt.datetime(2020, 8, 1, 9, 0), "Ajuste"),
        row(2, "BETA SA", "V1", dt.datetime(2020, 5, 12, 9, 0)),                                 # one version only
        row(3, "GAMA SA", "V1", None),                                                          # time missing
        row(5, "GAMA SA", "V2", dt.datetime(2020, 9, 1, 9, 0), "Ajuste"),
        row(6, "DELTA SA", "V1", dt.datetime(2020, 5, 1, 9, 0), doc_type="FORMULARIO CADASTRAL"),
        row(8, "DELTA SA", "V2", dt.datetime(2020, 6, 1, 9, 0), doc_type="FORMULARIO CADASTRAL"),
    ], FILINGS)
    got = {r.company: r for r in v.restatement_lag(filings).collect()}
    assert set(got) == {"ALFA SA", "GAMA SA"}
    alfa = got["ALFA SA"]
    assert (alfa.n_versions, alfa.first_doc_id, alfa.latest_doc_id, alfa.lag_days) == (3, 1, 7, 365)
    assert alfa.latest_reason == "Reapresentação espontânea"
    assert (got["GAMA SA"].n_versions, got["GAMA SA"].lag_days) == (2, None)


def test_work_list_positions_match_reference_sql(spark, mid_root):
    con = duck(mid_root)
    assert_same(plans.sort_company_period(spark, mid_root), con, v.SORT_COMPANY_PERIOD_SQL)
    assert_same(plans.next_work_batch(spark, mid_root), con, v.NEXT_WORK_BATCH_SQL)


@pytest.mark.parametrize("job", [v.attach_replacement_url, v.reconcile_filings, v.restated_periods])
def test_lines_are_counted_down_to_filings_before_any_sort(spark, capsys, job):
    lines, filings = spark.createDataFrame([_line(1), _line(1), _line(2)], STATEMENT_LINES), spark.createDataFrame([_filing(2), _filing(3)], FILINGS)
    capsys.readouterr()
    job(lines, filings).explain()
    first = [row for row in capsys.readouterr().out.splitlines() if "Aggregate(" in row and "partial_max" in row][-1]
    assert "HashAggregate" in first and "url" in first.split("functions=")[0]


def test_parts_of_loaded_ids_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(v, "LINES_PER_TASK", 10)
    lines = spark.createDataFrame([_line(1), _line(2)] * 25, STATEMENT_LINES)
    got = v.loaded_ids(lines)
    assert got.rdd.getNumPartitions() == 6 and [r.loaded_id for r in got.collect()] == [2]


def test_no_task_of_restated_periods_holds_the_whole_register(spark, capsys):
    lines, filings = spark.createDataFrame([_line(1), _line(2)], STATEMENT_LINES), spark.createDataFrame([_filing(2), _filing(3)], FILINGS)
    got = v.restated_periods(lines, filings)
    assert [(r.old_id, r.new_id) for r in got.collect()] == [(2, 3)]
    capsys.readouterr()
    got.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
