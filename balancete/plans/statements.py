"""Jobs that check the account lines of filings and follow documents and figures through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import progress
from balancete.operators import statements as ops
from balancete.operators.versions import current_lines
from balancete.sources import pages as P
from balancete.sources import scan_table


def balance_sheet_check(spark: SparkSession, root: str, lines: str = "balanced_lines") -> DataFrame:
    """Filings whose total assets differ from total liabilities and equity, and those that balance."""
    return ops.balance_sheet_check(scan_table(spark, root, lines))


def account_rollup_check(spark: SparkSession, root: str, lines: str = "balanced_lines") -> DataFrame:
    """Parent accounts against the sum of their direct sub-accounts."""
    return ops.account_rollup_check(scan_table(spark, root, lines))


def financial_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Liquidity, capital structure and margins from the current statements."""
    return ops.financial_ratios(current_lines(scan_table(spark, root, "statement_lines"), scan_table(spark, root, "filings")))


def point_in_time_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Figures of every loaded version with the span in which it was the latest known."""
    return ops.point_in_time_fundamentals(scan_table(spark, root, "filings"), scan_table(spark, root, "statement_lines"))


def document_progress(spark: SparkSession, root: str) -> DataFrame:
    """How far each document number has come, from its first probe to its loaded lines."""
    pages = P.scan_pages(spark, root)
    return progress.document_progress(scan_table(spark, root, "probe_log"), pages, P.extract_filing_headers(pages),
                                      scan_table(spark, root, "filings"), scan_table(spark, root, "statement_lines"))
