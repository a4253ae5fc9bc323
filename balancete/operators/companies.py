"""Company register: cleaned names, listing tiers, ticker upserts and name resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import (
    expand_listing_tier,
    fold_accents,
    normalize_names,
    search_query,
    strip_legal_status,
    tax_digits,
)
from balancete.operators.common import broadcast_if_small

TICKER_COLUMNS = ["ticker", "regulator_code", "company_name", "trading_name", "listing_tier"]


def normalized_names(companies: DataFrame) -> DataFrame:
    return companies.select("regulator_code", normalize_names(F.col("company_name")).alias("name"))


def folded_names(companies: DataFrame) -> DataFrame:
    return companies.select("regulator_code", fold_accents(F.col("company_name")).alias("folded"))


def expanded_tiers(companies: DataFrame) -> DataFrame:
    return companies.select("regulator_code", expand_listing_tier(F.col("listing_tier")).alias("tier"))


def stripped_filing_companies(filings: DataFrame) -> DataFrame:
    """Each distinct register company with liquidation and court-recovery phrases removed."""
    return filings.select("company").distinct().select("company", strip_legal_status(F.col("company")).alias("name"))


def company_links(companies: DataFrame) -> DataFrame:
    return companies.select(
        "regulator_code",
        tax_digits(F.col("tax_id")).alias("tax_digits"),
        search_query(F.col("company_name")).alias("search_query"),
    )


def resolve_filing_companies(filings: DataFrame, companies: DataFrame) -> DataFrame:
    """Regulator code of each register company, matched on cleaned names without legal status.

    Several matches keep the smallest code; no match gives null.
    """
    register = (
        companies.select(strip_legal_status(normalize_names(F.col("company_name"))).alias("_key"), "regulator_code")
        .groupBy("_key")
        .agg(F.min("regulator_code").alias("regulator_code"))
    )
    names = filings.select("company").distinct().withColumn("_key", strip_legal_status(F.col("company")))
    return names.join(broadcast_if_small(register), "_key", "left").select("company", "regulator_code")


def merge_companies(companies: DataFrame, tickers: DataFrame) -> DataFrame:
    """Upsert extracted tickers into the register, one row per (ticker, regulator code).

    Ticker attributes win over the register's; new tickers get a null code.
    """
    listed = companies.select(
        F.explode("tickers").alias("ticker"), "regulator_code",
        F.col("company_name").alias("_old_name"), F.col("trading_name").alias("_old_trading"),
        F.col("listing_tier").alias("_old_tier"),
    ).distinct()
    fresh = tickers.select("ticker", "company_name", "trading_name", "listing_tier").distinct()
    merged = listed.join(fresh, "ticker", "full")
    return merged.select(
        "ticker", "regulator_code",
        F.coalesce("company_name", "_old_name").alias("company_name"),
        F.coalesce("trading_name", "_old_trading").alias("trading_name"),
        F.coalesce("listing_tier", "_old_tier").alias("listing_tier"),
    )


COMPANY_LINKS_SQL = """
SELECT regulator_code, regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax_digits,
       'RI+' || replace(company_name, ' ', '+') AS search_query
FROM companies
"""

MERGE_COMPANIES_SQL = """
WITH l AS (
  SELECT DISTINCT unnest(tickers) AS ticker, regulator_code, company_name, trading_name, listing_tier FROM companies
), t AS (SELECT DISTINCT ticker, company_name, trading_name, listing_tier FROM tickers)
SELECT coalesce(t.ticker, l.ticker) AS ticker, l.regulator_code,
       coalesce(t.company_name, l.company_name) AS company_name,
       coalesce(t.trading_name, l.trading_name) AS trading_name,
       coalesce(t.listing_tier, l.listing_tier) AS listing_tier
FROM l FULL OUTER JOIN t ON l.ticker = t.ticker
"""
