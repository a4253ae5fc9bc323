"""Jobs over filing versions: what is current, what is loaded, what is pending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.operators import versions as ops
from balancete.operators.common import ranked_output
from balancete.schemas import KEY, LINE_COLUMNS
from balancete.sources import scan_table


def _filings(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "filings")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "statement_lines")


def pending_filings(spark: SparkSession, root: str) -> DataFrame:
    """Company-quarters with a newer filing than the one loaded, in company, period order."""
    return ops.pending_filings(_filings(spark, root), _lines(spark, root)).orderBy(*KEY)


def sort_company_period(spark: SparkSession, root: str) -> DataFrame:
    """The pending work list with its 1-based position in company, period order."""
    pending = ops.pending_filings(_filings(spark, root), _lines(spark, root))
    return ranked_output(pending, KEY, [*KEY, "url"])


def next_work_batch(spark: SparkSession, root: str, n: int = 501) -> DataFrame:
    """The first ``n`` pending filings in company, period order; only those are gathered and numbered."""
    first = ops.pending_filings(_filings(spark, root), _lines(spark, root)).orderBy(*KEY).limit(int(n))
    position = F.row_number().over(Window.orderBy(*KEY)).cast("bigint")
    return first.select(position.alias("pos"), *KEY, "url")


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.current_lines(_lines(spark, root), _filings(spark, root))


def unloaded_filings(spark: SparkSession, root: str) -> DataFrame:
    return ops.unloaded_filings(_filings(spark, root), _lines(spark, root))


def max_id_per_period(spark: SparkSession, root: str) -> DataFrame:
    return ops.max_id_per_period(_filings(spark, root))


def distinct_loaded_urls(spark: SparkSession, root: str) -> DataFrame:
    return ops.distinct_loaded_urls(_lines(spark, root))


def doc_id_from_url(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct loaded url with its document id (null when absent or over 64 bits)."""
    return ops.loaded_doc_ids(_lines(spark, root))


def latest_filing(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_filing(_filings(spark, root)).select(*KEY, "doc_id", "version", "submitted_at", "url")


def latest_filing_by_url(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_filing_by_url(_filings(spark, root)).select(*KEY, "doc_id", "url")


def filter_financial_filings(spark: SparkSession, root: str) -> DataFrame:
    return ops.filter_financial_filings(_filings(spark, root)).select(
        "doc_id", "company", "period_end", "doc_type", "url"
    )


def reconcile_filings(spark: SparkSession, root: str) -> DataFrame:
    return ops.reconcile_filings(_lines(spark, root), _filings(spark, root))


def restated_periods(spark: SparkSession, root: str) -> DataFrame:
    return ops.restated_periods(_lines(spark, root), _filings(spark, root))


def evict_stale_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.evict_stale_lines(_lines(spark, root), _filings(spark, root)).select(*LINE_COLUMNS)


def attach_replacement_url(spark: SparkSession, root: str) -> DataFrame:
    return ops.attach_replacement_url(_lines(spark, root), _filings(spark, root)).select(
        *KEY, "account", "amount", "url", "replacement_url"
    )


def restatement_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.restatement_counts(_filings(spark, root))


def restatement_lag(spark: SparkSession, root: str) -> DataFrame:
    """Restated company-quarters with their first and latest filing and the days between them."""
    return ops.restatement_lag(_filings(spark, root))


def restatement_line_changes(spark: SparkSession, root: str) -> DataFrame:
    return ops.restatement_line_changes(_lines(spark, root))


def auditor_changes(spark: SparkSession, root: str) -> DataFrame:
    """Company periods audited by a different firm than the previous audited period."""
    return ops.auditor_changes(_filings(spark, root))
