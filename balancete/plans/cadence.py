"""Jobs over the filing cadence: where to resume probing and when to stop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import cadence as ops
from balancete.sources import scan_table


def _filings(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "filings")


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return ops.high_water_mark(_filings(spark, root))


def filings_per_day(spark: SparkSession, root: str) -> DataFrame:
    return ops.filings_per_day(_filings(spark, root))


def daily_filing_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_filing_stats(_filings(spark, root))


def forecast_id_range(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return ops.forecast_id_range(_filings(spark, root), as_of)


def probe_stop_params(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return ops.probe_stop_params(_filings(spark, root), as_of)


def max_id_gap(spark: SparkSession, root: str) -> DataFrame:
    return ops.max_id_gap(_filings(spark, root))


def miss_run_cutoff(spark: SparkSession, root: str, start: int | None = None,
                    as_of: dt.date | None = None) -> DataFrame:
    return ops.miss_run_cutoff(scan_table(spark, root, "probe_log"), _filings(spark, root), start, as_of)


def candidate_filing_urls(spark: SparkSession, root: str, start: int | None = None,
                          end: int | None = None) -> DataFrame:
    """Ids to probe next with their urls; the range defaults to the register's forecast."""
    if start is None or end is None:
        row = ops.forecast_id_range(_filings(spark, root)).first()
        start = row["start_id"] if start is None else start
        end = row["end_id"] if end is None else end
    return ops.candidate_filing_urls(spark, start, end)


def days_since_filing(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return ops.days_since_filing(_filings(spark, root), as_of)


def submission_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.submission_delay_stats(_filings(spark, root))


def coverage_range(spark: SparkSession, root: str) -> DataFrame:
    return ops.coverage_range(_filings(spark, root))


def missing_quarters(spark: SparkSession, root: str) -> DataFrame:
    return ops.missing_quarters(_filings(spark, root))


def late_filings(spark: SparkSession, root: str) -> DataFrame:
    """First quarterly and annual filings submitted after the regulator's deadline."""
    return ops.late_filings(_filings(spark, root))
