"""Jobs over the company register, the hierarchy and the stored tables as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import companies as co
from balancete.operators import control
from balancete.operators import hierarchy as hi
from balancete.operators import names
from balancete.operators import reshape as rs
from balancete.sources import materialize, scan_table, work_dir


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, root, name)


# hierarchy

def list_sectors(spark: SparkSession, root: str) -> DataFrame:
    return hi.list_sectors(_t(spark, root, "taxonomy"))


def list_subsectors(spark: SparkSession, root: str, sector: str = hi.DEFAULT_SECTOR) -> DataFrame:
    return hi.list_subsectors(_t(spark, root, "taxonomy"), sector)


def list_segments(spark: SparkSession, root: str, sector: str = hi.DEFAULT_SECTOR,
                  subsector: str = hi.DEFAULT_SUBSECTOR) -> DataFrame:
    return hi.list_segments(_t(spark, root, "taxonomy"), sector, subsector)


def list_companies(spark: SparkSession, root: str, sector: str = hi.DEFAULT_SECTOR,
                   subsector: str = hi.DEFAULT_SUBSECTOR, segment: str = hi.DEFAULT_SEGMENT) -> DataFrame:
    return hi.list_companies(_t(spark, root, "taxonomy"), sector, subsector, segment)


def list_other_companies(spark: SparkSession, root: str, trading_name: str | None = hi.DEFAULT_COMPANY) -> DataFrame:
    return hi.list_other_companies(_t(spark, root, "taxonomy"), trading_name)


def count_companies(spark: SparkSession, root: str) -> DataFrame:
    return hi.count_companies(_t(spark, root, "taxonomy"))


def hierarchy_labels(spark: SparkSession, root: str) -> DataFrame:
    return hi.hierarchy_labels(_t(spark, root, "taxonomy"))


# company names

def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    return co.normalized_names(_t(spark, root, "companies"))


def fold_accents(spark: SparkSession, root: str) -> DataFrame:
    return co.folded_names(_t(spark, root, "companies"))


def strip_legal_status(spark: SparkSession, root: str) -> DataFrame:
    return co.stripped_filing_companies(_t(spark, root, "filings"))


def expand_listing_tier(spark: SparkSession, root: str) -> DataFrame:
    return co.expanded_tiers(_t(spark, root, "companies"))


def company_links(spark: SparkSession, root: str) -> DataFrame:
    return co.company_links(_t(spark, root, "companies"))


def resolve_filing_companies(spark: SparkSession, root: str) -> DataFrame:
    return co.resolve_filing_companies(_t(spark, root, "filings"), _t(spark, root, "companies"))


def changed_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of filer names where a company probably changed its name slightly."""
    return names.changed_names(scan_table(spark, root, "filer_names"))


def company_control(spark: SparkSession, root: str) -> DataFrame:
    """Companies that each holder controls, at any depth."""
    return control.company_control(scan_table(spark, root, "holdings"))


def merge_companies(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Upsert tickers into the company register and write the result as a new snapshot."""
    out_root = out_root or work_dir(spark, root, "tables")
    merged = co.merge_companies(_t(spark, root, "companies"), _t(spark, root, "tickers"))
    return materialize(merged, out_root, "company_tickers")


# stored tables as they are

def scan_table_lines(spark: SparkSession, root: str) -> DataFrame:
    """The line table read with its declared schema."""
    return _t(spark, root, "statement_lines")


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    return rs.project_columns(_t(spark, root, "statement_lines"))


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    return rs.rename_columns(_t(spark, root, "filings")).select("nsd", "company", "quarter", "url")


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    return rs.drop_incomplete_rows(_t(spark, root, "filings")).select(
        "doc_id", "company", "period_end", "submitted_at", "url"
    )


def fill_missing_values(spark: SparkSession, root: str) -> DataFrame:
    return rs.fill_missing_values(_t(spark, root, "prices"))


def null_account_audit(spark: SparkSession, root: str) -> DataFrame:
    return rs.null_account_audit(_t(spark, root, "statement_lines"))


def lookup_company_period(spark: SparkSession, root: str, company: str = rs.HOT_COMPANY,
                          period_end=rs.DEFAULT_PERIOD) -> DataFrame:
    return rs.lookup_company_period(_t(spark, root, "statement_lines"), company, period_end).select(
        "company", "period_end", "account", "amount", "statement", "scope", "url"
    )


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return rs.distinct_rows(_t(spark, root, "statement_lines"))
