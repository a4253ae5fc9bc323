"""Fundamentals: from the long line table to one wide row per company and period.

The chain is ``pivot_fundamentals -> derived_indicators -> attach_price_asof ->
company_snapshot``.  The pivot aggregates the lines of each filing, then keeps the
current filings (partial aggregation happens map-side, so a company holding a large
share of the lines does not overload one task).  Per company windows are bounded by
the number of periods or trading days of one company, never by the size of the
market.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import doc_id_from_url, expand_listing_tier, normalize_names, strip_legal_status
from balancete.operators.common import broadcast_if_small
from balancete.operators.versions import CURRENT_LINES_SQL, max_id_per_period
from balancete.schemas import CONSOLIDATED, INDIVIDUAL, KEY

LIABILITIES = "Balanço Patrimonial Passivo"

# Wide column -> (account code, statement it must come from, or None for any).
STATEMENT_ACCOUNTS = {
    "total_assets": ("1", None),
    "equity": ("2.03", None),
    "net_income": ("3.11", None),
    "short_debt": ("2.01.04", LIABILITIES),
    "long_debt": ("2.02.01", LIABILITIES),
}
# Wide column -> share-count account; counts reported in thousands ('MIL') are scaled.
SHARE_ACCOUNTS = {"common_shares": "0.01.01", "preferred_shares": "0.01.02"}
# Accounts summed into gross debt.
DEBT_COLUMNS = ["short_debt", "long_debt"]

WIDE_COLUMNS = [*KEY, *STATEMENT_ACCOUNTS, *SHARE_ACCOUNTS]
DEFAULT_WINDOW = 4
HOT_COMPANY = "VASTARO PARTICIPACOES SA"


def _match(account: str, statement: str | None) -> Column:
    cond = F.col("account") == F.lit(account)
    return cond & (F.col("statement") == F.lit(statement)) if statement else cond


def pivot_fundamentals(lines: DataFrame, filings: DataFrame) -> DataFrame:
    """One wide row of key accounts per company and period, from the current version's lines.

    Consolidated figures win over individual ones; repeats take the largest.  The
    lines are first reduced to one row per filing, and only those meet the
    register, so the line table itself is never joined.
    """
    figures = {}
    for name, (account, statement) in STATEMENT_ACCOUNTS.items():
        for scope in (CONSOLIDATED, INDIVIDUAL):
            figures[f"{name} {scope}"] = F.when(_match(account, statement) & (F.col("scope") == scope), F.col("amount"))
    scaled = F.when(F.col("unit") == "MIL", F.col("amount") * F.lit(1000)).otherwise(F.col("amount"))
    for name, account in SHARE_ACCOUNTS.items():
        figures[name] = F.when(F.col("account") == F.lit(account), scaled)
    per_filing = lines.groupBy(*KEY, "url").agg(*[F.max(c).alias(name) for name, c in figures.items()])
    current = per_filing.join(max_id_per_period(filings), KEY).where(doc_id_from_url(F.col("url")) >= F.col("max_id"))
    wide = current.groupBy(*KEY).agg(*[F.max(name).alias(name) for name in figures])
    return wide.select(*KEY, *[F.coalesce(f"{name} {CONSOLIDATED}", f"{name} {INDIVIDUAL}").alias(name) for name in STATEMENT_ACCOUNTS],
                       *SHARE_ACCOUNTS)


def derived_indicators(wide: DataFrame) -> DataFrame:
    """Add ``gross_debt`` (one missing part counts 0, both missing is null) and ``roe``."""
    parts = [F.col(c) for c in DEBT_COLUMNS]
    any_part = F.coalesce(*parts).isNotNull()
    total = sum((F.coalesce(p, F.lit(0)) for p in parts[1:]), F.coalesce(parts[0], F.lit(0)))
    return wide.withColumns({
        "gross_debt": F.when(any_part, total).cast("bigint"),
        "roe": F.try_divide(F.col("net_income").cast("double"), F.col("equity").cast("double")),
    }).withColumn("roe", F.when(F.col("equity") != 0, F.col("roe")))


def last_closes(prices: DataFrame, periods: DataFrame) -> DataFrame:
    """``company``, ``day`` and ``adj_close`` of the last non-null close between each period end and the one before.

    A price counts for the next ``period_end`` that any row of ``periods`` has.  A
    calendar of all price days tells which that is; it has one row per day, however
    many companies there are.  Prices after the last period end are left out.
    """
    closes = prices.where(F.col("adj_close").isNotNull() & F.col("day").isNotNull()).select("company", "day", "adj_close")
    days = closes.select("day", F.lit(None).cast("date").alias("_end")).union(
        periods.where(F.col("period_end").isNotNull()).select("period_end", "period_end"))
    backwards = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    calendar = days.groupBy("day").agg(F.max("_end").alias("_end")).select("day", F.min("_end").over(backwards).alias("_next"))
    return (
        closes.join(F.broadcast(calendar.where(F.col("_next").isNotNull())), "day")
        .groupBy("company", "_next")
        .agg(F.max("day").alias("_last"), F.max_by("adj_close", "day").alias("adj_close"))
        .select("company", F.col("_last").alias("day"), "adj_close")
    )


def attach_price_asof(rows: DataFrame, prices: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Add ``adj_close`` and ``price_day``: the last non-null close on or before each period end.

    Prices are first cut to the last one of each company before each period end.
    ``periods`` is any table that has every ``period_end`` of ``rows``; give one
    where ``rows`` are costly to compute, as they are the default and would be
    computed twice.

    The prices left and the rows of a company are merged into one stream ordered by
    day (a price before a period on the same day) and the latest price is carried
    forward.  Each row travels through the stream whole and is never joined back; no
    row is paired with every price, and the window holds one company's periods and
    about as many prices.
    """
    price_type = "struct<price_day:date,adj_close:double>"
    row_type = F.struct(*[F.col(c) for c in rows.columns])
    price_rows = last_closes(prices, rows if periods is None else periods).select(
        "company", F.col("day").alias("_at"), F.lit(0).alias("_kind"),
        F.struct(F.col("day").alias("price_day"), "adj_close").alias("_price"),
        F.lit(None).cast(rows.select(row_type.alias("_r")).schema["_r"].dataType).alias("_row"),
    )
    period_rows = rows.select(
        "company", F.col("period_end").alias("_at"), F.lit(1).alias("_kind"),
        F.lit(None).cast(price_type).alias("_price"), row_type.alias("_row"),
    )
    w = Window.partitionBy("company").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        price_rows.unionByName(period_rows)
        .withColumn("_last", F.last("_price", ignorenulls=True).over(w))
        .where(F.col("_kind") == 1)
        .select(*[F.col(f"_row.{c}").alias(c) for c in rows.columns],
                F.col("_last.adj_close").alias("adj_close"), F.col("_last.price_day").alias("price_day"))
    )


def market_value(rows: DataFrame) -> DataFrame:
    """Add ``market_value`` (close times common shares only; preferred shares are left out) and ``roe_pct``."""
    return rows.withColumns({
        "market_value": F.col("adj_close") * F.col("common_shares").cast("double"),
        "roe_pct": F.col("roe") * F.lit(100.0),
    })


def moving_average(wide: DataFrame, n: int = DEFAULT_WINDOW) -> DataFrame:
    """Mean of the non-null net income over each row and the ``n - 1`` periods before it."""
    w = Window.partitionBy("company").orderBy("period_end").rowsBetween(-(int(n) - 1), 0)
    return wide.select(*KEY, F.avg("net_income").over(w).alias("ma_net_income"))


def compound_growth(wide: DataFrame) -> DataFrame:
    """Compound annual growth of total assets between each company's first and last periods."""
    ends = wide.groupBy("company").agg(
        F.min_by("total_assets", "period_end").alias("_first"),
        F.max_by("total_assets", "period_end").alias("_last"),
        (F.datediff(F.max("period_end"), F.min("period_end")) / F.lit(365.25)).alias("_years"),
    )
    ok = (F.col("_first") > 0) & (F.col("_last") > 0) & (F.col("_years") > 0)
    rate = F.pow(F.col("_last") / F.col("_first"), F.lit(1.0) / F.col("_years")) - F.lit(1.0)
    return ends.select("company", F.when(ok, rate).alias("cagr"))


def first_last_per_company(wide: DataFrame) -> DataFrame:
    """Per company: earliest and latest periods and values from exactly those rows (nulls kept)."""
    return wide.groupBy("company").agg(
        F.min("period_end").alias("first_period"),
        F.max("period_end").alias("last_period"),
        F.min_by("equity", "period_end").alias("first_equity"),
        F.max_by("equity", "period_end").alias("last_equity"),
        F.max_by("net_income", "period_end").alias("last_net_income"),
    )


# Months that end a quarter; the fourth quarter's own net income is the annual figure
# minus the first three.
QUARTER_END_MONTHS = [3, 6, 9, 12]
FIRST_THREE_QUARTERS = [3, 6, 9]


def _is_quarter_end(period: Column) -> Column:
    return (period == F.last_day(period)) & F.month(period).isin(QUARTER_END_MONTHS)


def with_quarter_income(rows: DataFrame) -> DataFrame:
    """Quarter-end rows with ``q_net_income``, the net income of the quarter alone.

    March, June and September report their own quarter; December reports the
    year, so its quarter is the annual figure minus the first three (null
    unless all three are present).  The window holds one company-year.
    """
    quarters = rows.where(_is_quarter_end(F.col("period_end")))
    in_year = Window.partitionBy("company", F.year("period_end"))
    early = F.month("period_end").isin(FIRST_THREE_QUARTERS)
    early_sum = F.sum(F.when(early, F.col("net_income"))).over(in_year)
    early_count = F.count(F.when(early, F.col("net_income"))).over(in_year)
    own = F.when(early, F.col("net_income")).when(early_count == len(FIRST_THREE_QUARTERS),
                                                  F.col("net_income") - early_sum)
    return quarters.withColumn("q_net_income", own.cast("bigint"))


def quarterly_deltas(wide: DataFrame) -> DataFrame:
    """Quarter-on-quarter changes of total assets, equity and the quarter's own net income.

    Only quarter-end periods count.  ``q_net_income`` is the net income of the
    quarter alone: the figure itself for March, June and September, and for
    December the annual figure minus those three (null unless all three are
    present).  A change is null unless the company's preceding row is exactly
    the previous quarter end.  Both windows hold one company's periods (the
    year window at most four rows), so no window grows with the market.
    """
    with_own = with_quarter_income(wide.select(*KEY, "total_assets", "equity", "net_income"))
    by_period = Window.partitionBy("company").orderBy("period_end")
    follows = F.lag("period_end").over(by_period) == F.last_day(F.add_months(F.col("period_end"), -3))

    def change(c: str) -> Column:
        return F.when(follows, F.col(c) - F.lag(c).over(by_period))

    return with_own.select(
        *KEY, "total_assets", "equity", "net_income", "q_net_income",
        change("total_assets").alias("d_total_assets"), change("equity").alias("d_equity"),
        change("q_net_income").alias("d_net_income"),
    )


TRAILING_QUARTERS = 4


def trailing_earnings(priced: DataFrame) -> DataFrame:
    """Trailing-twelve-month net income per company quarter, with price/earnings and earnings yield.

    ``ttm_net_income`` sums the own net income of the quarter and the three
    before it; it is null unless those are four consecutive quarter ends, each
    with a figure.  ``pe_ratio`` is market value (close times common shares)
    over positive trailing earnings; ``earnings_yield`` is its inverse for a
    positive market value, so loss-making quarters still get a (negative) yield.
    The window holds four rows of one company.
    """
    rows = with_quarter_income(priced.select(*KEY, "net_income", "adj_close", "common_shares"))
    last4 = Window.partitionBy("company").orderBy("period_end").rowsBetween(1 - TRAILING_QUARTERS, 0)
    first_needed = F.last_day(F.add_months(F.col("period_end"), -3 * (TRAILING_QUARTERS - 1)))
    complete = (F.count("q_net_income").over(last4) == TRAILING_QUARTERS) & (
        F.min("period_end").over(last4) == first_needed
    )
    ttm = F.when(complete, F.sum("q_net_income").over(last4)).cast("bigint")
    value = F.col("adj_close") * F.col("common_shares").cast("double")
    return rows.select(*KEY, "q_net_income", ttm.alias("ttm_net_income"), "adj_close", value.alias("market_value")).select(
        "*",
        F.when(F.col("ttm_net_income") > 0, F.col("market_value") / F.col("ttm_net_income")).alias("pe_ratio"),
        F.when(F.col("market_value") > 0, F.col("ttm_net_income") / F.col("market_value")).alias("earnings_yield"),
    )


def price_drawdown(prices: DataFrame) -> DataFrame:
    """Per company, the deepest fall of the adjusted close from its running peak.

    ``max_drawdown`` is ``trough_close / peak_close - 1`` (0 when the close
    never fell below an earlier peak); the trough is the earliest day of the
    deepest fall and the peak the last day the close stood at that running
    high before it.  Repeated and null closes are ignored.  The running window
    holds one company's trading days, so it is bounded by the calendar.
    """
    closes = prices.where(F.col("adj_close").isNotNull() & F.col("day").isNotNull()).select(
        "company", "day", "adj_close").distinct()
    running = Window.partitionBy("company").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct(F.col("adj_close").alias("close"), F.col("day").alias("day"))).over(running)
    falls = closes.withColumn("_peak", peak).withColumn(
        "_dd", F.when(F.col("_peak.close") > 0, F.col("adj_close") / F.col("_peak.close") - F.lit(1.0))
    ).where(F.col("_dd").isNotNull())
    deepest = F.min_by(F.struct("day", "adj_close", "_peak", "_dd"), F.struct("_dd", "day"))
    return falls.groupBy("company").agg(deepest.alias("_t")).select(
        "company", F.col("_t._peak.day").alias("peak_day"), F.col("_t._peak.close").alias("peak_close"),
        F.col("_t.day").alias("trough_day"), F.col("_t.adj_close").alias("trough_close"),
        F.col("_t._dd").alias("max_drawdown"),
    )


def price_returns(priced: DataFrame) -> DataFrame:
    """Per company and period: return of the close since the company's previous period, and
    net income growth over the same step (relative to the absolute previous figure).

    A return needs both closes with a positive previous one; growth needs a
    non-zero previous net income.  The window holds one company's periods.
    """
    w = Window.partitionBy("company").orderBy("period_end")
    prev_close, prev_income = F.lag("adj_close").over(w), F.lag("net_income").over(w)
    return priced.select(
        *KEY, F.lag("period_end").over(w).alias("prev_period_end"), "adj_close",
        F.when(prev_close > 0, F.col("adj_close") / prev_close - F.lit(1.0)).alias("price_return"),
        "net_income",
        F.when(prev_income != 0, (F.col("net_income") - prev_income).cast("double") / F.abs(prev_income).cast("double"))
        .alias("net_income_growth"),
    )


SNAPSHOT_FIELDS = ["common_shares", "preferred_shares", "total_assets", "equity", "net_income", "gross_debt",
                   "roe_pct", "adj_close", "market_value"]


def company_snapshot(priced: DataFrame) -> DataFrame:
    """One row per company: coverage, and the latest period's figures exactly as in that row."""
    rows = market_value(priced)
    latest = F.max_by(F.struct(*SNAPSHOT_FIELDS), "period_end")
    return rows.groupBy("company").agg(
        F.min("period_end").alias("first_period"),
        F.max("period_end").alias("last_period"),
        latest.alias("_latest"),
    ).select("company", "first_period", "last_period", *[F.col(f"_latest.{f}").alias(f) for f in SNAPSHOT_FIELDS])


def company_profile(companies: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every registered company with its register details and, where it has any, its latest figures.

    Names match when they are equal after cleaning and without legal-status
    phrases.  Of several snapshot companies with one such name, the one with the
    latest period counts, then the first in order.
    """
    figures = F.struct(*snapshot.columns)
    latest_first = F.struct(-F.unix_date("last_period"), "company")
    by_name = (snapshot.groupBy(strip_legal_status(F.col("company")).alias("_name"))
               .agg(F.min_by(figures, latest_first).alias("_figures")))
    register = companies.select(
        "regulator_code", "company_name", "trading_name", "activity",
        expand_listing_tier(F.col("listing_tier")).alias("listing_tier"), "tax_id", "site", "registrar",
        strip_legal_status(normalize_names(F.col("company_name"))).alias("_name"))
    return register.join(by_name, "_name", "left").select(*register.drop("_name").columns, "_figures.*")


def placed_in_hierarchy(snapshot: DataFrame, companies: DataFrame, taxonomy: DataFrame,
                        figures: list[str]) -> DataFrame:
    """Distinct (sector, subsector, segment, company, *figures) of snapshot companies found in the hierarchy.

    Snapshot companies match the register on cleaned names, then the hierarchy
    on trading names; the register and the hierarchy are one row per company,
    broadcast when their checked size allows.  Unmatched companies drop out.
    """
    register = companies.select(normalize_names(F.col("company_name")).alias("company"), "trading_name")
    return (
        snapshot.select("company", *figures)
        .join(broadcast_if_small(register), "company")
        .join(broadcast_if_small(taxonomy.select("trading_name", "sector", "subsector", "segment")), "trading_name")
        .select("sector", "subsector", "segment", "company", *figures)
        .distinct()
    )


def segment_peers(snapshot: DataFrame, companies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Each matched company's latest figures ranked among the companies of its segment.

    ``market_value_rank`` and ``roe_rank`` are 1 for the largest value (ties
    share a rank) and null where the company has no value; ``n_peers`` counts
    the companies of the segment.  The window holds one segment's companies.
    """
    levels = ["sector", "subsector", "segment"]
    placed = placed_in_hierarchy(snapshot, companies, taxonomy, ["market_value", "roe_pct", "total_assets"])
    segment = Window.partitionBy(*levels)

    def rank_by(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.rank().over(segment.orderBy(F.col(c).desc_nulls_last())))

    return placed.select(
        *levels, "company", "market_value", "roe_pct", "total_assets",
        F.count(F.lit(1)).over(segment).alias("n_peers"),
        rank_by("market_value").alias("market_value_rank"), rank_by("roe_pct").alias("roe_rank"),
    )


def sector_fundamentals(snapshot: DataFrame, companies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Latest figures of every matched company, summed per (sector, subsector, segment)."""
    placed = placed_in_hierarchy(snapshot, companies, taxonomy, ["total_assets", "net_income"])
    return placed.groupBy("sector", "subsector", "segment").agg(
        F.count_distinct("company").alias("n_companies"),
        F.sum("total_assets").cast("bigint").alias("total_assets"),
        F.sum("net_income").cast("bigint").alias("net_income"),
    )


def share_counts_wide(lines: DataFrame) -> DataFrame:
    """One row per url with its four share counts (largest amount when repeated)."""
    from balancete.schemas import SHARE_ACCOUNTS as SHARES

    names = ["on", "pn", "on_treasury", "pn_treasury"]
    accounts = [code for code, *_ in SHARES]
    shares = lines.where(F.col("account").isin(accounts))
    return shares.groupBy("url").agg(
        *[F.max(F.when(F.col("account") == code, F.col("amount"))).alias(name) for code, name in zip(accounts, names)]
    )


def unpivot_share_counts(wide: DataFrame) -> DataFrame:
    """Four share lines per url, accounts in their fixed order; a missing count is a null amount."""
    from balancete.schemas import SHARE_ACCOUNTS as SHARES

    names = ["on", "pn", "on_treasury", "pn_treasury"]
    pairs = [F.struct(F.lit(code).alias("account"), F.col(name).alias("amount")) for (code, *_), name in zip(SHARES, names)]
    return wide.select("url", F.inline(F.array(*pairs)))


# Reference SQL for DuckDB over the stored tables.

def _pivot_sql() -> str:
    cols = []
    for name, (account, statement) in STATEMENT_ACCOUNTS.items():
        cond = f"account = '{account}'" + (f" AND statement = '{statement}'" if statement else "")
        cols.append(
            f"coalesce(max(amount) FILTER (WHERE {cond} AND scope = '{CONSOLIDATED}'), "
            f"max(amount) FILTER (WHERE {cond} AND scope = '{INDIVIDUAL}')) AS {name}"
        )
    for name, account in SHARE_ACCOUNTS.items():
        cols.append(f"max(CASE WHEN unit = 'MIL' THEN amount * 1000 ELSE amount END) FILTER (WHERE account = '{account}') AS {name}")
    return f"SELECT company, period_end, {', '.join(cols)} FROM ({CURRENT_LINES_SQL}) GROUP BY company, period_end"


PIVOT_FUNDAMENTALS_SQL = _pivot_sql()

_DERIVED_SQL = f"""
SELECT *, CASE WHEN short_debt IS NULL AND long_debt IS NULL THEN NULL
               ELSE coalesce(short_debt, 0) + coalesce(long_debt, 0) END AS gross_debt,
       CASE WHEN equity IS NULL OR equity = 0 OR net_income IS NULL THEN NULL
            ELSE CAST(net_income AS DOUBLE) / CAST(equity AS DOUBLE) END AS roe
FROM ({PIVOT_FUNDAMENTALS_SQL})
"""

DERIVED_INDICATORS_SQL = f"SELECT company, period_end, gross_debt, roe FROM ({_DERIVED_SQL})"

_PRICED_SQL = f"""
SELECT d.*, p.adj_close, p.day AS price_day
FROM ({_DERIVED_SQL}) d
ASOF LEFT JOIN (SELECT DISTINCT company, day, adj_close FROM prices WHERE adj_close IS NOT NULL) p
  ON d.company = p.company AND d.period_end >= p.day
"""

ATTACH_PRICE_ASOF_SQL = f"SELECT company, period_end, adj_close, price_day FROM ({_PRICED_SQL})"

MARKET_VALUE_SQL = f"""
SELECT company, period_end, adj_close * CAST(common_shares AS DOUBLE) AS market_value, roe * 100.0 AS roe_pct
FROM ({_PRICED_SQL})
"""

MOVING_AVERAGE_SQL = f"""
SELECT company, period_end,
       avg(net_income) OVER (PARTITION BY company ORDER BY period_end ROWS BETWEEN {DEFAULT_WINDOW - 1} PRECEDING AND CURRENT ROW) AS ma_net_income
FROM ({PIVOT_FUNDAMENTALS_SQL})
"""

COMPOUND_GROWTH_SQL = f"""
WITH w AS ({PIVOT_FUNDAMENTALS_SQL}),
e AS (
  SELECT company, min(period_end) AS p0, max(period_end) AS p1 FROM w GROUP BY company
), v AS (
  SELECT e.company, a.total_assets AS f, b.total_assets AS l, date_diff('day', e.p0, e.p1) / 365.25 AS years
  FROM e JOIN w a ON a.company = e.company AND a.period_end = e.p0
         JOIN w b ON b.company = e.company AND b.period_end = e.p1
)
SELECT company, CASE WHEN f > 0 AND l > 0 AND years > 0 THEN pow(CAST(l AS DOUBLE) / f, 1.0 / years) - 1 END AS cagr
FROM v
"""

FIRST_LAST_PER_COMPANY_SQL = f"""
WITH w AS ({PIVOT_FUNDAMENTALS_SQL}),
e AS (SELECT company, min(period_end) AS p0, max(period_end) AS p1 FROM w GROUP BY company)
SELECT e.company, e.p0 AS first_period, e.p1 AS last_period, a.equity AS first_equity, b.equity AS last_equity,
       b.net_income AS last_net_income
FROM e JOIN w a ON a.company = e.company AND a.period_end = e.p0
       JOIN w b ON b.company = e.company AND b.period_end = e.p1
"""

COMPANY_SNAPSHOT_SQL = f"""
WITH r AS (
  SELECT *, adj_close * CAST(common_shares AS DOUBLE) AS market_value, roe * 100.0 AS roe_pct FROM ({_PRICED_SQL})
), e AS (SELECT company, min(period_end) AS p0, max(period_end) AS p1 FROM r GROUP BY company)
SELECT e.company, e.p0 AS first_period, e.p1 AS last_period, common_shares, preferred_shares, total_assets,
       equity, net_income, gross_debt, roe_pct, adj_close, market_value
FROM e JOIN r ON r.company = e.company AND r.period_end = e.p1
"""

COMPANY_HISTORY_SQL = f"""
SELECT company, period_end, total_assets, equity, net_income FROM ({PIVOT_FUNDAMENTALS_SQL})
WHERE company = '{HOT_COMPANY}'
"""

SECTOR_FUNDAMENTALS_SQL = f"""
WITH s AS ({COMPANY_SNAPSHOT_SQL}),
reg AS (
  SELECT upper(trim(regexp_replace(regexp_replace(strip_accents(replace(replace(replace(company_name, 'ß', 'ss'), 'º', 'o'), 'ª', 'a')),
         '[[:punct:]]', '', 'g'), '[\\s\\x{{00a0}}]+', ' ', 'g'))) AS company, trading_name FROM companies
), p AS (
  SELECT DISTINCT t.sector, t.subsector, t.segment, s.company, s.total_assets, s.net_income
  FROM s JOIN reg ON reg.company = s.company JOIN taxonomy t ON t.trading_name = reg.trading_name
)
SELECT sector, subsector, segment, count(DISTINCT company) AS n_companies,
       CAST(sum(total_assets) AS BIGINT) AS total_assets, CAST(sum(net_income) AS BIGINT) AS net_income
FROM p GROUP BY sector, subsector, segment
"""

SEGMENT_PEERS_SQL = f"""
WITH s AS ({COMPANY_SNAPSHOT_SQL}),
reg AS (
  SELECT upper(trim(regexp_replace(regexp_replace(strip_accents(replace(replace(replace(company_name, 'ß', 'ss'), 'º', 'o'), 'ª', 'a')),
         '[[:punct:]]', '', 'g'), '[\\s\\x{{00a0}}]+', ' ', 'g'))) AS company, trading_name FROM companies
), p AS (
  SELECT DISTINCT t.sector, t.subsector, t.segment, s.company, s.market_value, s.roe_pct, s.total_assets
  FROM s JOIN reg ON reg.company = s.company JOIN taxonomy t ON t.trading_name = reg.trading_name
)
SELECT sector, subsector, segment, company, market_value, roe_pct, total_assets,
       count(*) OVER g AS n_peers,
       CASE WHEN market_value IS NOT NULL THEN rank() OVER (g ORDER BY market_value DESC NULLS LAST) END AS market_value_rank,
       CASE WHEN roe_pct IS NOT NULL THEN rank() OVER (g ORDER BY roe_pct DESC NULLS LAST) END AS roe_rank
FROM p WINDOW g AS (PARTITION BY sector, subsector, segment)
"""

UNPIVOT_SHARE_COUNTS_SQL = """
WITH w AS (
  SELECT url,
         max(amount) FILTER (WHERE account = '0.01.01') AS a1, max(amount) FILTER (WHERE account = '0.01.02') AS a2,
         max(amount) FILTER (WHERE account = '0.02.01') AS a3, max(amount) FILTER (WHERE account = '0.02.02') AS a4
  FROM statement_lines WHERE account IN ('0.01.01', '0.01.02', '0.02.01', '0.02.02') GROUP BY url
)
SELECT url, '0.01.01' AS account, a1 AS amount FROM w UNION ALL
SELECT url, '0.01.02', a2 FROM w UNION ALL
SELECT url, '0.02.01', a3 FROM w UNION ALL
SELECT url, '0.02.02', a4 FROM w
"""

QUARTERLY_DELTAS_SQL = f"""
WITH q AS (
  SELECT company, period_end, total_assets, equity, net_income FROM ({PIVOT_FUNDAMENTALS_SQL})
  WHERE period_end = last_day(period_end) AND month(period_end) IN (3, 6, 9, 12)
), y AS (
  SELECT company, year(period_end) AS yr, sum(net_income) AS s, count(net_income) AS n
  FROM q WHERE month(period_end) IN (3, 6, 9) GROUP BY company, year(period_end)
), f AS (
  SELECT q.*, CASE WHEN month(q.period_end) IN (3, 6, 9) THEN q.net_income
                   WHEN y.n = 3 THEN q.net_income - y.s END AS q_net_income
  FROM q LEFT JOIN y ON y.company = q.company AND y.yr = year(q.period_end)
), l AS (
  SELECT f.*, lag(period_end) OVER w AS pp, lag(total_assets) OVER w AS p_ta, lag(equity) OVER w AS p_eq,
         lag(q_net_income) OVER w AS p_ni
  FROM f WINDOW w AS (PARTITION BY company ORDER BY period_end)
)
SELECT company, period_end, total_assets, equity, net_income, q_net_income,
       CASE WHEN pp = last_day(period_end - INTERVAL 3 MONTH) THEN total_assets - p_ta END AS d_total_assets,
       CASE WHEN pp = last_day(period_end - INTERVAL 3 MONTH) THEN equity - p_eq END AS d_equity,
       CASE WHEN pp = last_day(period_end - INTERVAL 3 MONTH) THEN q_net_income - p_ni END AS d_net_income
FROM l
"""

TRAILING_EARNINGS_SQL = f"""
WITH q AS (
  SELECT company, period_end, net_income, adj_close, common_shares FROM ({_PRICED_SQL})
  WHERE period_end = last_day(period_end) AND month(period_end) IN (3, 6, 9, 12)
), y AS (
  SELECT company, year(period_end) AS yr, sum(net_income) AS s, count(net_income) AS n
  FROM q WHERE month(period_end) IN (3, 6, 9) GROUP BY company, year(period_end)
), f AS (
  SELECT q.*, CAST(CASE WHEN month(q.period_end) IN (3, 6, 9) THEN q.net_income
                        WHEN y.n = 3 THEN q.net_income - y.s END AS BIGINT) AS q_net_income
  FROM q LEFT JOIN y ON y.company = q.company AND y.yr = year(q.period_end)
), t AS (
  SELECT f.*, count(q_net_income) OVER w AS n4, min(period_end) OVER w AS p0, sum(q_net_income) OVER w AS s4,
         adj_close * CAST(common_shares AS DOUBLE) AS market_value
  FROM f WINDOW w AS (PARTITION BY company ORDER BY period_end ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
), r AS (
  SELECT company, period_end, q_net_income,
         CAST(CASE WHEN n4 = 4 AND p0 = last_day(period_end - INTERVAL 9 MONTH) THEN s4 END AS BIGINT) AS ttm_net_income,
         adj_close, market_value
  FROM t
)
SELECT *, CASE WHEN ttm_net_income > 0 THEN market_value / ttm_net_income END AS pe_ratio,
       CASE WHEN market_value > 0 THEN ttm_net_income / market_value END AS earnings_yield
FROM r
"""

PRICE_DRAWDOWN_SQL = """
WITH c AS (
  SELECT DISTINCT company, day, adj_close FROM prices WHERE adj_close IS NOT NULL AND day IS NOT NULL
), r AS (
  SELECT *, max({'close': adj_close, 'day': day}) OVER (PARTITION BY company ORDER BY day
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pk
  FROM c
), d AS (
  SELECT company, day, adj_close, pk.close AS peak_close, pk.day AS peak_day, adj_close / pk.close - 1.0 AS dd
  FROM r WHERE pk.close > 0
), t AS (
  SELECT *, row_number() OVER (PARTITION BY company ORDER BY dd, day) AS rn FROM d
)
SELECT company, peak_day, peak_close, day AS trough_day, adj_close AS trough_close, dd AS max_drawdown
FROM t WHERE rn = 1
"""

PRICE_RETURNS_SQL = f"""
WITH l AS (
  SELECT company, period_end, adj_close, net_income,
         lag(period_end) OVER w AS prev_period_end, lag(adj_close) OVER w AS pc, lag(net_income) OVER w AS pn
  FROM ({_PRICED_SQL}) WINDOW w AS (PARTITION BY company ORDER BY period_end)
)
SELECT company, period_end, prev_period_end, adj_close,
       CASE WHEN pc > 0 THEN adj_close / pc - 1.0 END AS price_return, net_income,
       CASE WHEN pn <> 0 THEN CAST(net_income - pn AS DOUBLE) / CAST(abs(pn) AS DOUBLE) END AS net_income_growth
FROM l
"""
