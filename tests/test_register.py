"""Hierarchy lists, company names and plain table shaping."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from balancete.functions import expand_listing_tier, fold_accents, normalize_names, strip_legal_status
from balancete.operators import hierarchy as hi
from balancete.schemas import TAXONOMY


def _one(spark, fn, value):
    return spark.createDataFrame([(value,)], "v string").select(fn(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("raw,clean", [
    ("Açúcar  União S.A.", "ACUCAR UNIAO SA"),
    ("Norte-Sul S/A", "NORTESUL SA"),
    ("Straße Nº 1ª ", "STRASSE NO 1A"),
    ("  tabs\tand\nlines ", "TABS AND LINES"),
    (None, None),
])
def test_normalize_names(spark, raw, clean):
    assert _one(spark, normalize_names, raw) == clean
    if clean is not None:
        assert _one(spark, normalize_names, clean) == clean


def test_fold_keeps_punctuation_and_other_scripts(spark):
    assert _one(spark, fold_accents, "São Paulo S/A – Ωmega") == "SAO PAULO S/A – ΩMEGA"
    assert _one(spark, fold_accents, "Sa\u0303o e\u0301\u0302 – и\u0306 α\u0301") == "SAO E – И\u0306 Α\u0301"


def test_fold_table_covers_latin_letters(spark):
    letters = "".join(ch for ch in map(chr, range(0xC0, 0x180)) if unicodedata.category(ch).startswith("L"))
    out = _one(spark, normalize_names, letters)
    assert out.isascii(), out


@pytest.mark.parametrize("raw,clean", [
    ("BETA SA EM LIQUIDACAO EXTRAJUDICIAL", "BETA SA"),
    ("BETA SA EM REC JUDICIAL", "BETA SA"),
    ("BETA SA  EM  RECUPERACAO   JUDICIAL", "BETA SA"),
    ("EM LIQUIDACAO BETA", "EM LIQUIDACAO BETA"),
])
def test_strip_legal_status(spark, raw, clean):
    assert _one(spark, strip_legal_status, raw) == clean


@pytest.mark.parametrize("raw,tier", [
    ("NM", "CIA NOVO MERCADO"), ("DRN", "BDR NAO PATROCINADO"), ("XX", "XX"), ("Tradicional", "Tradicional"),
    ("", ""), (None, None),
])
def test_expand_listing_tier(spark, raw, tier):
    assert _one(spark, expand_listing_tier, raw) == tier


def test_lists_rank_in_binary_order(spark):
    rows = [("b", "Zeta", None, None), ("a", "alpha", None, None), ("c", "Beta ", None, None), ("d", "Zeta", None, None)]
    tax = spark.createDataFrame(rows, TAXONOMY)
    got = [(r.pos, r.sector) for r in hi.list_sectors(tax).collect()]
    assert got == [(1, "Beta "), (2, "Zeta"), (3, "alpha")]
    others = [r.trading_name for r in hi.list_other_companies(tax, None).collect()]
    assert others == ["a", "b", "c", "d"]


def test_hierarchy_path_empty_without_segment(spark):
    tax = spark.createDataFrame([("X", "S", None, None), ("Y", "S", "Sub", "Seg"), ("A", "S", "Sub", "Seg")], TAXONOMY)
    got = {(r.segment, r.path, r.names) for r in hi.hierarchy_labels(tax).collect()}
    assert got == {(None, "", "X"), ("Seg", "S - Sub - Seg", "A, Y")}
