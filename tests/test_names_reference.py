"""Name-cleaning jobs checked against plain-Python versions of the same rules, over whole tables."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from balancete.plans import register
from tests import html_reference as H
from tests.conftest import data_root


def _tables(scale: str) -> tuple[str, pd.DataFrame, pd.DataFrame]:
    root = data_root(scale)
    if not os.path.exists(os.path.join(root, "companies.parquet")):
        pytest.skip(f"no companies under {root}")
    return (root, pd.read_parquet(os.path.join(root, "companies.parquet")),
            pd.read_parquet(os.path.join(root, "filings.parquet")))


def _resolved(companies: pd.DataFrame, filings: pd.DataFrame) -> list[tuple]:
    keyed: dict[str, int] = {}
    for code, name in zip(companies.regulator_code, companies.company_name):
        key = H.strip_legal(H.clean(name))
        keyed[key] = min(keyed.get(key, code), code)
    out = []
    for company in filings.company.dropna().unique():
        code = keyed.get(H.strip_legal(company))
        out.append((company, None if code is None else int(code)))
    return out


EXPECTED = {
    "normalize_names": lambda co, fi: [(int(r), H.clean(n)) for r, n in zip(co.regulator_code, co.company_name)],
    "fold_accents": lambda co, fi: [(int(r), H.fold(n)) for r, n in zip(co.regulator_code, co.company_name)],
    "strip_legal_status": lambda co, fi: [(c, H.strip_legal(c)) for c in fi.company.dropna().unique()],
    "expand_listing_tier": lambda co, fi: [(int(r), H.expand_tier(t)) for r, t in zip(co.regulator_code, co.listing_tier)],
    "resolve_filing_companies": _resolved,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", sorted(EXPECTED))
def test_matches_plain_rules(spark, scale, job):
    root, companies, filings = _tables(scale)
    got = Counter(tuple(r) for r in getattr(register, job)(spark, root).collect())
    want = Counter(EXPECTED[job](companies, filings))
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
