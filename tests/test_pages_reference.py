"""Page extraction checked against a plain-Python parse of every landed page (see html_reference)."""

from __future__ import annotations

import os
import re
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from balancete.plans import pages as plans
from balancete.schemas import FILING_COLUMNS, FILINGS, LINE_COLUMNS, RAW_PAGES
from balancete.sources import pages as P
from tests import html_reference as H
from tests.conftest import data_root


def _strip(x):
    return None if x is None else x.strip()


def _expected(root: str) -> dict[str, list[tuple]]:
    pdf = pd.read_parquet(os.path.join(root, "raw_pages.parquet"))
    fil = pd.read_parquet(os.path.join(root, "filings.parquet"))
    by_url = fil.drop_duplicates("url").set_index("url")[["company", "period_end"]].to_dict("index")
    want: dict[str, list[tuple]] = {k: [] for k in (
        "headers", "rejects", "split", "periods", "times", "cells", "integers", "units", "scaled", "cast",
        "provenance", "lines", "shares", "cards")}
    for url, html in zip(pdf.url[pdf.kind == "header"], pdf.html[pdf.kind == "header"]):
        row, reason = H.header_row(url, html)
        if row is not None:
            want["headers"].append(tuple(row.values()))
        if reason:
            want["rejects"].append((url, reason))
        s = H.header_spans(html)
        cat, dri, aud = s["lblDescricaoCategoria"], s["lblNomeDRI"], s["lblAuditor"]
        want["split"].append((url, _strip(H.part(cat, 0)), _strip(H.part(cat, 1)), _strip(H.part(cat, -1)),
                              _strip(H.part(dri, 0)), _strip(H.part(dri, -1)), _strip(H.part(aud, 0))))
        want["periods"].append((url, _strip(H.part(cat, 1)), H.period_end(H.part(cat, 1))))
        want["times"].append((url, _strip(s["lblDataEnvio"]), H.submission_time(s["lblDataEnvio"])))
    for r in pdf[pdf.kind.isin(["statement", "capital"])].itertuples():
        table = next((e for e in H.parse(r.html).walk() if e.tag == "table"), None)
        for i, cells in enumerate(H.table_cells(table) if table is not None else []):
            for j, c in enumerate(cells):
                want["cells"].append((r.url, r.scope, r.statement, i, j, c))
                if r.kind == "statement" and i > 0 and j == 2:
                    want["integers"].append((r.url, "statement", r.scope, r.statement, i, c, H.statement_value(c)))
                if r.kind == "capital" and j == 1:
                    value = H.share_count(c) if c != "" else None
                    want["integers"].append((r.url, "capital", r.scope, r.statement, i, c, value))
        filing = by_url.get(r.url)
        if r.kind == "capital":
            rows = H.capital_table(r.html)
            if rows is not None:
                first = rows[0][0] if rows and rows[0] else None
                want["units"].append((r.url, "capital", None, None, H.unit_of(first).upper()))
            for account, desc, amount, unit, statement, scope in (H.share_lines(r.html) if filing else []):
                want["shares"].append((filing["company"], filing["period_end"], account, desc, amount, unit,
                                       statement, scope, r.url))
            continue
        unit, rows = H.statement_table(r.html)
        want["units"].append((r.url, "statement", r.scope, r.statement, unit))
        for i, cells in enumerate(rows or []):
            if i == 0:
                continue
            value = H.statement_value(cells[2]) if len(cells) > 2 else None
            amount, scaled_unit = H.scale(value, unit)
            want["scaled"].append((r.url, r.scope, r.statement, i, amount, scaled_unit))
            raw = cells[2].strip().replace(".", "") if len(cells) > 2 else ""
            cast = int(raw) if re.fullmatch(r"[+-]?[0-9]+", raw) else None
            want["cast"].append((H.doc_id(r.url), r.scope, r.statement, i, cells[0] if cells else None, cast))
            if filing is None:
                continue
            want["provenance"].append((filing["company"], filing["period_end"], r.url, r.statement, r.scope, i))
            equity = (r.statement or "").startswith("Demonstração das Mutações")
            if len(cells) == 3 and not equity and amount is not None:
                want["lines"].append((filing["company"], filing["period_end"], cells[0], cells[1], amount,
                                      scaled_unit, r.statement, r.scope, r.url))
    cards = set()
    for html in pdf.html[pdf.kind == "listing"]:
        cards.update(H.listing_cards(html))
    want["cards"] = list(cards)
    return want


JOBS = {
    "headers": lambda pages, filings: P.extract_filing_headers(pages),
    "rejects": lambda pages, filings: P.page_rejects(pages),
    "split": lambda pages, filings: P.split_header_fields(pages),
    "periods": lambda pages, filings: P.parsed_periods(pages),
    "times": lambda pages, filings: P.parsed_submission_times(pages),
    "cells": lambda pages, filings: P.extract_html_table(pages),
    "integers": lambda pages, filings: P.localized_integers(pages),
    "units": lambda pages, filings: P.page_units(pages),
    "scaled": lambda pages, filings: P.scaled_statement_values(pages),
    "cast": lambda pages, filings: P.cast_cells(pages),
    "provenance": P.tag_provenance,
    "lines": P.extract_statement_lines,
    "shares": P.extract_share_capital,
    "cards": lambda pages, filings: P.extract_listing_cards(pages),
}

_CACHE: dict[str, dict] = {}


def _root(scale: str) -> str:
    root = data_root(scale)
    if not os.path.exists(os.path.join(root, "raw_pages.parquet")):
        pytest.skip(f"no raw_pages under {root}")
    return root


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", sorted(JOBS))
def test_matches_plain_parser(spark, scale, job):
    root = _root(scale)
    if root not in _CACHE:
        _CACHE[root] = _expected(root)
    pages = spark.read.schema(RAW_PAGES).parquet(os.path.join(root, "raw_pages.parquet"))
    filings = spark.read.schema(FILINGS).parquet(os.path.join(root, "filings.parquet"))
    got = Counter(tuple(r) for r in JOBS[job](pages, filings).collect())
    want = Counter(_CACHE[root][job])
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"


def _stored(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_append_filings_matches_plain_union(spark, scale):
    root = _root(scale)
    if root not in _CACHE:
        _CACHE[root] = _expected(root)
    old = [tuple(r[c] for c in FILING_COLUMNS) for r in _stored(root, "filings")]
    old, new = ([row for row in rows if None not in row] for rows in (old, _CACHE[root]["headers"]))
    got = Counter(tuple(r) for r in plans.append_filings(spark, root).collect())
    assert got == Counter([*old, *new])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_statement_lines_matches_plain_union(spark, scale):
    root = _root(scale)
    if root not in _CACHE:
        _CACHE[root] = _expected(root)
    old = [tuple(r[c] for c in LINE_COLUMNS) for r in _stored(root, "statement_lines")]
    want = set(old) | set(_CACHE[root]["lines"]) | set(_CACHE[root]["shares"])
    got = Counter(tuple(r) for r in plans.merge_statement_lines(spark, root).collect())
    assert got == Counter(want)


def _page_amounts(root: str) -> tuple[set[str], dict[tuple, int]]:
    """Urls of the landed pages of loaded filings, and the largest amount of each line on them."""
    urls, amounts = set(), {}
    for r in _stored(root, "loaded_pages"):
        urls.add(r["url"])
        lines = [(scope, statement, account, amount) for account, _, amount, _, statement, scope in H.share_lines(r["html"])] if r["kind"] == "capital" else []
        if r["kind"] == "statement" and not (r["statement"] or "").startswith("Demonstração das Mutações"):
            unit, rows = H.statement_table(r["html"])
            lines = [(r["scope"], r["statement"], c[0], H.scale(H.statement_value(c[2]), unit)[0]) for c in (rows or [])[1:] if len(c) == 3]
        for *key, amount in lines:
            if amount is not None:
                amounts[(r["url"], *key)] = max(amount, amounts.get((r["url"], *key), amount))
    return urls, amounts


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_recheck_lists_every_difference(spark, scale):
    root = _root(scale)
    urls, page = _page_amounts(root)
    loaded: dict[tuple, int] = {}
    for r in _stored(root, "statement_lines"):
        if r["url"] in urls and r["account"] is not None:
            key = (r["url"], r["scope"], r["statement"], r["account"])
            loaded[key] = max(r["amount"], loaded.get(key, r["amount"]))
    want = {(*k, page.get(k), loaded.get(k), "not_on_page" if k not in page else "not_loaded" if k not in loaded else "different")
            for k in page.keys() | loaded.keys() if page.get(k) != loaded.get(k)}
    got = plans.recheck_loaded_lines(spark, root).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want and want
