"""Checks and ratios over the account lines of each filing, and what was known of a company at any time.

Account codes are exact text: '1.1' isn't '1.10'.  Lines repeat in the stored
tables; of differing repeats the largest amount counts, so each figure is one
conditional maximum in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.operators.versions import CURRENT_LINES_SQL, filter_financial_filings
from balancete.schemas import CONSOLIDATED, FINANCIAL_DOC_TYPES, INDIVIDUAL, KEY

# The lines of one filing in one scope.
FILING_SCOPE = [*KEY, "url", "scope"]
LINES_PER_TASK = 200_000


def _amount(account: str, scope: str | None = None) -> Column:
    """Largest amount of an account in a group of lines."""
    hit = F.col("account") == account
    return F.max(F.when(hit & (F.col("scope") == scope) if scope else hit, F.col("amount")))


def balance_sheet_check(lines: DataFrame) -> DataFrame:
    """Total assets against total liabilities and equity of each filing and scope, without rounding allowance."""
    totals = lines.where(F.col("account").isin("1", "2")).groupBy(*FILING_SCOPE).agg(
        _amount("1").alias("total_assets"), _amount("2").alias("total_liabilities_equity"))
    difference = F.col("total_assets") - F.col("total_liabilities_equity")
    return totals.withColumn("difference", difference).withColumn("balanced", F.col("difference") == 0)


BALANCE_SHEET_CHECK_SQL = """
WITH t AS (
  SELECT company, period_end, url, scope, max(amount) FILTER (account = '1') AS total_assets,
         max(amount) FILTER (account = '2') AS total_liabilities_equity
  FROM balanced_lines WHERE account IN ('1', '2') GROUP BY company, period_end, url, scope
)
SELECT *, total_assets - total_liabilities_equity AS difference, total_assets = total_liabilities_equity AS balanced FROM t
"""


def account_rollup_check(lines: DataFrame) -> DataFrame:
    """Each account with sub-accounts against the sum of its direct ones, per filing and scope.

    A direct sub-account has one more part after the last dot.  Each line counts
    for its account and for the parent, and is dealt by that code once: no join,
    and nothing gathers a filing's lines in one place.  The number of parts grows
    with the lines, so the groups that a task holds do not.
    """
    code, below = F.col("account"), r"(?s)^(.*)\.[^.]+$"
    own = F.struct(code.alias("account"), F.lit(None).cast("string").alias("child"), F.col("amount"))
    part = F.struct(F.regexp_extract(code, below, 1).alias("account"), code.alias("child"), F.col("amount"))
    roles = lines.where(code.isNotNull()).select(*FILING_SCOPE, F.inline(F.when(code.rlike(below), F.array(own, part)).otherwise(F.array(own))))
    dealt = roles.repartition(lines.count() // LINES_PER_TASK + 1, *FILING_SCOPE, "account")
    amounts = dealt.groupBy(*FILING_SCOPE, "account", "child").agg(F.max("amount").alias("amount"))
    is_own = F.col("child").isNull()
    sums = amounts.groupBy(*FILING_SCOPE, "account").agg(
        F.max(F.when(is_own, F.col("amount"))).alias("amount"), F.sum(F.when(~is_own, F.col("amount"))).alias("children_sum"),
        F.count("child").alias("n_children"), F.min(F.when(is_own, 0).otherwise(1)).alias("_own"))
    return sums.where("_own = 0 and n_children > 0").select(
        *FILING_SCOPE, "account", "amount", "children_sum", "n_children",
        (F.col("amount") - F.col("children_sum")).alias("difference"), (F.col("amount") == F.col("children_sum")).alias("adds_up"))


ACCOUNT_ROLLUP_CHECK_SQL = """
WITH a AS (
  SELECT company, period_end, url, scope, account, max(amount) AS amount
  FROM balanced_lines WHERE account IS NOT NULL GROUP BY ALL
), c AS (
  SELECT company, period_end, url, scope, regexp_extract(account, '^(.*)\\.[^.]+$', 1) AS account,
         CAST(sum(amount) AS BIGINT) AS children_sum, count(*) AS n_children
  FROM a WHERE regexp_matches(account, '^(.*)\\.[^.]+$') GROUP BY ALL
)
SELECT a.*, c.children_sum, c.n_children, a.amount - c.children_sum AS difference, a.amount = c.children_sum AS adds_up
FROM a JOIN c USING (company, period_end, url, scope, account)
"""

# Ratio -> its two accounts.
RATIOS = {
    "current_ratio": ("1.01", "2.01"),
    "equity_ratio": ("2.03", "2"),
    "gross_margin": ("3.03", "3.01"),
    "operating_margin": ("3.05", "3.01"),
    "net_margin": ("3.11", "3.01"),
}


def financial_ratios(current: DataFrame) -> DataFrame:
    """Liquidity, capital structure and margins of each company and period, as fractions, from its current lines.

    Both accounts of a ratio come from the consolidated statements if those have
    both, else from the individual ones.  A denominator of 0 gives null.
    """
    def ratio(over: str, under: str) -> Column:
        by_scope = [(_amount(over, scope), _amount(under, scope)) for scope in (CONSOLIDATED, INDIVIDUAL)]
        pairs = [F.when(a.isNotNull() & b.isNotNull(), F.struct(a.alias("over"), b.alias("under"))) for a, b in by_scope]
        pair = F.coalesce(*pairs)
        return F.try_divide(pair["over"].cast("double"), F.nullif(pair["under"], F.lit(0)).cast("double"))

    return current.groupBy(*KEY).agg(*[ratio(*accounts).alias(name) for name, accounts in RATIOS.items()])


def _ratio_sql(name: str, over: str, under: str) -> str:
    sides = [[f"max(amount) FILTER (account = '{a}' AND scope = '{s}')" for a in (over, under)] for s in (CONSOLIDATED, INDIVIDUAL)]
    tries = " ".join(f"WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN CAST({a} AS DOUBLE) / nullif({b}, 0)" for a, b in sides)
    return f"CASE {tries} END AS {name}"


FINANCIAL_RATIOS_SQL = f"""
SELECT company, period_end, {', '.join(_ratio_sql(name, *accounts) for name, accounts in RATIOS.items())}
FROM ({CURRENT_LINES_SQL}) GROUP BY company, period_end
"""

# Figure -> its account.
KNOWN_FIGURES = {"total_assets": "1", "equity": "2.03", "net_income": "3.11"}


def point_in_time_fundamentals(filings: DataFrame, lines: DataFrame) -> DataFrame:
    """Key figures of every loaded filing version, with the time span in which it was the latest known.

    A version is known from its submission until that of the next higher document
    id for the same company and period, loaded or not; ``known_until`` is null for
    the latest.  So a study as of some day sees no later restatement.  Figures
    come from the lines of the version's url, consolidated ones first.  The
    windows hold the versions of one company and period.
    """
    versions = (filter_financial_filings(filings).where(F.col("period_end").isNotNull() & F.col("submitted_at").isNotNull())
                .select("doc_id", *KEY, "submitted_at", "url").dropDuplicates(["doc_id"]))
    following = F.lead("submitted_at").over(Window.partitionBy(*KEY).orderBy("doc_id"))
    figures = lines.groupBy("url").agg(*[
        F.coalesce(_amount(account, CONSOLIDATED), _amount(account, INDIVIDUAL)).alias(name) for name, account in KNOWN_FIGURES.items()])
    return versions.withColumn("known_until", following).join(figures, "url").select(
        "doc_id", *KEY, F.col("submitted_at").alias("known_from"), "known_until", *KNOWN_FIGURES)


_FIGURE_SQL = ", ".join(
    f"coalesce(max(amount) FILTER (account = '{a}' AND scope = '{CONSOLIDATED}'), "
    f"max(amount) FILTER (account = '{a}' AND scope = '{INDIVIDUAL}')) AS {name}" for name, a in KNOWN_FIGURES.items())
POINT_IN_TIME_FUNDAMENTALS_SQL = f"""
WITH v AS (
  SELECT DISTINCT doc_id, company, period_end, submitted_at, url FROM filings
  WHERE doc_type IN ({', '.join(f"'{t}'" for t in FINANCIAL_DOC_TYPES)}) AND period_end IS NOT NULL AND submitted_at IS NOT NULL
), spans AS (
  SELECT *, (SELECT min_by(n.submitted_at, n.doc_id) FROM v n
             WHERE n.company = v.company AND n.period_end = v.period_end AND n.doc_id > v.doc_id) AS known_until
  FROM v
), figures AS (SELECT url, {_FIGURE_SQL} FROM statement_lines GROUP BY url)
SELECT doc_id, company, period_end, submitted_at AS known_from, known_until, {', '.join(KNOWN_FIGURES)}
FROM spans JOIN figures USING (url)
"""
