"""Jobs that turn landed pages into typed rows, and merge them with the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import reshape as rs
from balancete.sources import pages as P
from balancete.sources import materialize, scan_table, work_dir, write_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return P.scan_pages(spark, root)


def _filings(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "filings")


def extract_listing_cards(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Ticker table from listing pages, written as a new snapshot of ``tickers``."""
    out_root = out_root or work_dir(spark, root, "tables")
    cards = P.extract_listing_cards(_pages(spark, root))
    return materialize(cards, out_root, "tickers")


def extract_filing_headers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Register rows from header pages; rejected pages are written with their reason.

    Pages are parsed once into a snapshot of parsed rows; the rejects table and
    the result are both read from it.
    """
    out_root = out_root or work_dir(spark, root, "tables")
    parsed = materialize(P.header_rows(_pages(spark, root)), out_root, "parsed_headers")
    write_table(P.header_rejects(parsed), out_root, "header_rejects")
    return P.accepted_headers(parsed)


def page_rejects(spark: SparkSession, root: str) -> DataFrame:
    return P.page_rejects(_pages(spark, root))


def split_header_fields(spark: SparkSession, root: str) -> DataFrame:
    return P.split_header_fields(_pages(spark, root))


def parse_period_end(spark: SparkSession, root: str) -> DataFrame:
    return P.parsed_periods(_pages(spark, root))


def parse_submission_time(spark: SparkSession, root: str) -> DataFrame:
    return P.parsed_submission_times(_pages(spark, root))


def extract_html_table(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_html_table(_pages(spark, root))


def parse_localized_integer(spark: SparkSession, root: str) -> DataFrame:
    return P.localized_integers(_pages(spark, root))


def extract_unit(spark: SparkSession, root: str) -> DataFrame:
    return P.page_units(_pages(spark, root))


def scale_units(spark: SparkSession, root: str) -> DataFrame:
    return P.scaled_statement_values(_pages(spark, root))


def cast_columns(spark: SparkSession, root: str) -> DataFrame:
    return P.cast_cells(_pages(spark, root))


def tag_provenance(spark: SparkSession, root: str) -> DataFrame:
    return P.tag_provenance(_pages(spark, root), _filings(spark, root))


def exclude_statements(spark: SparkSession, root: str) -> DataFrame:
    return P.exclude_statements(_pages(spark, root))


def extract_share_capital(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_share_capital(_pages(spark, root), _filings(spark, root))


def extract_statement_lines(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Statement lines of every landed page; unparseable lines are written to a quarantine table."""
    out_root = out_root or work_dir(spark, root, "tables")
    parsed = materialize(P.statement_line_candidates(_pages(spark, root)), out_root, "parsed_statement_lines")
    write_table(P.line_rejects(parsed), out_root, "line_rejects")
    return P.parsed_statement_lines(parsed, _filings(spark, root))


def assemble_filing_lines(spark: SparkSession, root: str) -> DataFrame:
    return P.assemble_filing_lines(_pages(spark, root), _filings(spark, root))


def merge_statement_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored lines plus every line extracted from landed pages, without duplicates."""
    new = materialize(P.assemble_filing_lines(_pages(spark, root), _filings(spark, root)), work_dir(spark, root, "tables"), "assembled_lines")
    return rs.merge_statement_lines(scan_table(spark, root, "statement_lines"), new)


def recheck_loaded_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that the line table lost, invented or changed, by the landed pages of loaded filings."""
    return P.recheck_lines(P.scan_pages(spark, root, "loaded_pages"), scan_table(spark, root, "statement_lines"))


def append_filings(spark: SparkSession, root: str) -> DataFrame:
    """The register plus filings parsed from header pages, incomplete rows dropped on both sides."""
    new = P.extract_filing_headers(_pages(spark, root))
    return rs.append_filings(_filings(spark, root), new)
