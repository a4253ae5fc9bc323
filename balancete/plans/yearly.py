"""Jobs over the regulator's yearly statement files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators import yearly as ops
from balancete.sources import materialize, scan_table, work_dir, write_table


def import_yearly_files(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Typed lines of the newest yearly files, with each quarter's own part of running totals.

    The lines are stored as ``yearly_lines``, rows without a readable amount with
    their reason as ``yearly_rejects``.
    """
    out_root = out_root or work_dir(spark, root, "tables")
    rows = ops.latest_file_rows(scan_table(spark, root, "yearly_files"))
    write_table(rows.where(F.col("reason").isNotNull()), out_root, "yearly_rejects")
    lines = materialize(ops.file_lines(rows), out_root, "yearly_lines")
    return ops.with_quarter_amounts(lines)


def changed_file_rows(spark: SparkSession, root: str) -> DataFrame:
    """What the latest download of each yearly file added, removed or changed."""
    return ops.changed_file_rows(scan_table(spark, root, "yearly_files"))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.file_lines(ops.latest_file_rows(scan_table(spark, root, "yearly_files")))


def moved_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose code changed from one year to the next."""
    return ops.moved_accounts(_lines(spark, root))


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Annual amounts of each account, followed through changes of its code."""
    return ops.account_history(_lines(spark, root))
