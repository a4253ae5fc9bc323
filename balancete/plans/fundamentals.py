"""Jobs from the line table to wide fundamentals, company snapshots and sector totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions import format_date_br, format_number_br
from balancete.operators import fundamentals as ops
from balancete.schemas import KEY
from balancete.sources import scan_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, root, name)


def _wide(spark: SparkSession, root: str) -> DataFrame:
    return ops.pivot_fundamentals(_t(spark, root, "statement_lines"), _t(spark, root, "filings"))


def _priced(spark: SparkSession, root: str) -> DataFrame:
    return ops.attach_price_asof(ops.derived_indicators(_wide(spark, root)), _t(spark, root, "prices"), _t(spark, root, "filings"))


def pivot_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    return _wide(spark, root).select(*ops.WIDE_COLUMNS)


def derived_indicators(spark: SparkSession, root: str) -> DataFrame:
    return ops.derived_indicators(_wide(spark, root)).select(*KEY, "gross_debt", "roe")


def attach_price_asof(spark: SparkSession, root: str) -> DataFrame:
    return _priced(spark, root).select(*KEY, "adj_close", "price_day")


def market_value(spark: SparkSession, root: str) -> DataFrame:
    return ops.market_value(_priced(spark, root)).select(*KEY, "market_value", "roe_pct")


def moving_average(spark: SparkSession, root: str, n: int = ops.DEFAULT_WINDOW) -> DataFrame:
    return ops.moving_average(_wide(spark, root), n)


def compound_growth(spark: SparkSession, root: str) -> DataFrame:
    return ops.compound_growth(_wide(spark, root))


def first_last_per_company(spark: SparkSession, root: str) -> DataFrame:
    return ops.first_last_per_company(_wide(spark, root))


def quarterly_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-on-quarter changes of key accounts, with the fourth quarter's own net income."""
    return ops.quarterly_deltas(_wide(spark, root))


def trailing_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Trailing-twelve-month net income per company quarter, with price/earnings and earnings yield."""
    return ops.trailing_earnings(_priced(spark, root))


def price_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Deepest fall of each company's adjusted close from its running peak."""
    return ops.price_drawdown(_t(spark, root, "prices"))


def price_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close return between each company's consecutive periods, next to net income growth."""
    return ops.price_returns(_priced(spark, root))


def snapshot_of(lines: DataFrame, filings: DataFrame, prices: DataFrame) -> DataFrame:
    """Latest figures of each company from given tables, such as refreshed ones."""
    wide = ops.derived_indicators(ops.pivot_fundamentals(lines, filings))
    return ops.company_snapshot(ops.attach_price_asof(wide, prices, filings))


def company_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ops.company_snapshot(_priced(spark, root))


def company_profile(spark: SparkSession, root: str) -> DataFrame:
    """Register details of every company beside its latest figures."""
    return ops.company_profile(_t(spark, root, "companies"), company_snapshot(spark, root))


def company_history(spark: SparkSession, root: str, company: str = ops.HOT_COMPANY) -> DataFrame:
    """Wide rows of one company; the company filter reaches the Parquet scan."""
    lines = _t(spark, root, "statement_lines").where(F.col("company") == F.lit(company))
    filings = _t(spark, root, "filings").where(F.col("company") == F.lit(company))
    return ops.pivot_fundamentals(lines, filings).select(*KEY, "total_assets", "equity", "net_income")


def sector_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    return ops.sector_fundamentals(company_snapshot(spark, root), _t(spark, root, "companies"),
                                   _t(spark, root, "taxonomy"))


def segment_peers(spark: SparkSession, root: str) -> DataFrame:
    """Each company's latest market value and ROE ranked among the companies of its segment."""
    return ops.segment_peers(company_snapshot(spark, root), _t(spark, root, "companies"), _t(spark, root, "taxonomy"))


def unpivot_share_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.unpivot_share_counts(ops.share_counts_wide(_t(spark, root, "statement_lines")))


def format_localized(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (amount, period_end) of the line table in Brazilian display notation."""
    pairs = _t(spark, root, "statement_lines").select("amount", "period_end").distinct()
    return pairs.select(
        "amount", "period_end",
        format_number_br(F.col("amount"), 0).alias("amount_text"),
        format_date_br(F.col("period_end")).alias("period_text"),
    )


FORMAT_LOCALIZED_SQL = """
SELECT DISTINCT amount, period_end,
       replace(format('{:,}', amount), ',', '.') AS amount_text, strftime(period_end, '%d/%m/%Y') AS period_text
FROM statement_lines
"""


def approx_distinct_accounts(spark: SparkSession, root: str) -> DataFrame:
    from balancete.operators.quality import approx_distinct_accounts as run

    return run(_t(spark, root, "statement_lines"))


def approx_amount_quartiles(spark: SparkSession, root: str) -> DataFrame:
    from balancete.operators.quality import approx_amount_quartiles as run

    return run(_t(spark, root, "statement_lines"))


def statement_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded filing: the core statements and share counts it holds, and what is missing."""
    from balancete.operators.quality import statement_completeness as run

    return run(_t(spark, root, "statement_lines"))


def magnitude_repair(spark: SparkSession, root: str) -> DataFrame:
    from balancete.operators.quality import magnitude_repair as run

    return run(_t(spark, root, "statement_lines"))
