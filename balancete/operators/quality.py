"""Data-quality views of the line table: approximate profiles, unit (magnitude) repair and completeness.

All of them are single aggregations with map-side partial aggregation (HLL++
sketches, quantile summaries), so a company holding a large share of the lines
is summarised in every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import reported_in_thousands
from balancete.schemas import CONSOLIDATED, INDIVIDUAL

DISTINCT_RSD = 0.01  # HLL++ relative standard deviation: 5% is five deviations
QUANTILE_ACCURACY = 10_000  # rank error at most 1/10,000 of the group size

# Declared units and the factor that turns them into units.
MILLIONS = r"(?i)\bmilh(õ|o)es\b"
MAGNITUDE_STEP = 1000  # a unit mistake shifts an amount by a power of a thousand
MAGNITUDE_TOLERANCE = 0.5  # accepted distance, in powers of ten, from an exact thousandfold shift
MIN_SERIES = 3  # nonzero amounts a series needs before outliers are assessed
# Rank error of a series' median magnitude: 1% of the series.  A unit mistake moves an amount
# three orders of magnitude, so a coarse median suffices, and each per-series summary stays small.
MEDIAN_ACCURACY = 100


def approx_distinct_accounts(lines: DataFrame) -> DataFrame:
    """Estimated number of distinct non-null account codes per company.

    Each estimate takes some kilobytes while it grows.  Codes are gathered by
    company first, so that a task holds the estimates of its own companies only.
    """
    codes = lines.select("company", "account").distinct().repartition("company")
    return codes.groupBy("company").agg(F.approx_count_distinct("account", DISTINCT_RSD).alias("n_accounts"))


def approx_amount_quartiles(lines: DataFrame) -> DataFrame:
    """Approximate first quartile, median and third quartile of amounts per statement and scope."""
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return lines.groupBy("statement", "scope").agg(q.alias("_q")).select(
        "statement", "scope", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def declared_factor(unit) -> F.Column:
    """Multiplier from the declared unit to units: thousands 1,000, millions 1,000,000, else 1."""
    return (
        F.when(F.coalesce(unit.rlike(MILLIONS), F.lit(False)), F.lit(1_000_000))
        .when(F.coalesce(reported_in_thousands(unit), F.lit(False)), F.lit(1000))
        .otherwise(F.lit(1))
        .cast("bigint")
    )


def magnitude_repair(lines: DataFrame) -> DataFrame:
    """Every line with ``repaired_amount`` in units and the factor and reason applied.

    Step 1 applies the unit the line declares ('Reais Mil', 'Reais Milhões').
    Step 2 compares each amount with the median magnitude of its series
    (company, scope, statement, account over all periods and versions); an
    amount about a thousand (or a million) times off the median is scaled back
    by that power of a thousand: ``detected_factor``, with ``direction`` 'down'
    (divided) or 'up' (multiplied), 1 and null elsewhere.  Series with fewer than
    three nonzero amounts are left alone.  A result beyond 64 bits is null.
    """
    base = lines.withColumn("_declared", declared_factor(F.col("unit")))
    base = base.withColumn("_in_units", F.try_multiply("amount", "_declared"))
    series = ["company", "scope", "statement", "account"]
    magnitude = F.log10(F.abs(F.col("_in_units")).cast("double"))
    medians = (
        base.where(F.col("_in_units") != 0)
        .groupBy(*series)
        .agg(F.percentile_approx(magnitude, 0.5, MEDIAN_ACCURACY).alias("_median_log"), F.count(F.lit(1)).alias("_n"))
    )
    step_log = 3.0  # log10 of MAGNITUDE_STEP
    joined = base.join(medians, series, "left")
    shift = (magnitude - F.col("_median_log")) / F.lit(step_log)
    steps = F.round(shift).cast("int")
    near = F.abs(shift * F.lit(step_log) - steps * F.lit(step_log)) <= F.lit(MAGNITUDE_TOLERANCE)
    outlier = (F.col("_n") >= MIN_SERIES) & (F.col("_in_units") != 0) & (steps != 0) & near
    detected = F.when(outlier, steps).otherwise(F.lit(0))
    factor = F.pow(F.lit(MAGNITUDE_STEP), F.abs(detected)).cast("bigint")
    exact = "decimal(20,0)"  # holds every 64-bit integer, which a double does not
    repaired = (
        F.when(detected > 0, F.round(F.col("_in_units").cast(exact) / factor.cast(exact)).cast("bigint"))
        .when(detected < 0, F.try_multiply(F.col("_in_units"), factor))
        .otherwise(F.col("_in_units"))
    )
    reason = (
        F.when(outlier, F.lit("magnitude_outlier"))
        .when(F.col("_declared") != 1, F.lit("declared_unit"))
    )
    return joined.select(
        "company", "period_end", "account", "description", "amount", "unit", "statement", "scope", "url",
        repaired.alias("repaired_amount"),
        F.col("_declared").alias("declared_factor"),
        factor.alias("detected_factor"),
        F.when(detected > 0, F.lit("down")).when(detected < 0, F.lit("up")).alias("direction"),
        reason.alias("reason"),
    )


# Statements every filing carries in each scope it reports: balance sheet (assets, then liabilities and
# equity), income statement, cash flow statement (by the indirect or the direct method), value added.
CORE_STATEMENTS = [
    "Balanço Patrimonial Ativo", "Balanço Patrimonial Passivo", "Demonstração do Resultado",
    "Demonstração do Fluxo de Caixa", "Demonstração de Valor Adicionado",
]
CASH_FLOW = "Demonstração do Fluxo de Caixa"
SHARE_STATEMENT = "Ações"


def _is_statement(name: str) -> F.Column:
    statement = F.col("statement")
    return statement.startswith(name) if name == CASH_FLOW else statement == F.lit(name)


def statement_completeness(lines: DataFrame) -> DataFrame:
    """Per loaded filing: which core statements and share counts it holds, and what is missing.

    A filing is expected to hold the five core statements individually, the
    five consolidated ones too once it reports any consolidated statement, and
    its share counts.  ``missing`` lists absent parts as 'statement / scope' (or
    'Ações'); ``complete`` is true when nothing is missing.  One grouping per
    filing url, partially aggregated, so a large company is summed per task.
    """
    def has(cond: F.Column) -> F.Column:
        return F.max(F.when(cond, F.lit(True)).otherwise(F.lit(False)))

    parts = {
        f"{name} / {scope}": has(_is_statement(name) & (F.col("scope") == F.lit(scope)))
        for scope in (INDIVIDUAL, CONSOLIDATED) for name in CORE_STATEMENTS
    }
    flags = lines.groupBy("company", "period_end", "url").agg(
        *[flag.alias(f"_p{i}") for i, flag in enumerate(parts.values())],
        has(F.col("statement") == F.lit(SHARE_STATEMENT)).alias("_shares"),
        has(F.col("scope") == F.lit(CONSOLIDATED)).alias("_consolidated"),
    )
    labels = list(parts)
    needed = [
        F.when(~F.col(f"_p{i}") & (F.lit(label.endswith(INDIVIDUAL)) | F.col("_consolidated")), F.lit(label))
        for i, label in enumerate(labels)
    ]
    needed.append(F.when(~F.col("_shares"), F.lit(SHARE_STATEMENT)))
    missing = F.filter(F.array(*needed), lambda x: x.isNotNull())
    return flags.select(
        "company", "period_end", "url", F.col("_consolidated").alias("has_consolidated"),
        missing.alias("missing"), (F.size(missing) == 0).alias("complete"),
    )


def statement_completeness_sql() -> str:
    checks = []
    for scope in (INDIVIDUAL, CONSOLIDATED):
        for name in CORE_STATEMENTS:
            match = f"starts_with(statement, '{name}')" if name == CASH_FLOW else f"statement = '{name}'"
            need = "TRUE" if scope == INDIVIDUAL else "cons"
            checks.append((f"{name} / {scope}", f"bool_or({match} AND scope = '{scope}')", need))
    flags = ",\n         ".join(f"{expr} AS p{i}" for i, (_, expr, _) in enumerate(checks))
    items = ",\n    ".join(
        f"CASE WHEN NOT p{i} AND {need} THEN '{label}' END" for i, (label, _, need) in enumerate(checks)
    )
    return f"""
WITH f AS (
  SELECT company, period_end, url,
         {flags},
         bool_or(statement = '{SHARE_STATEMENT}') AS shares,
         bool_or(scope = '{CONSOLIDATED}') AS cons
  FROM statement_lines GROUP BY company, period_end, url
), m AS (
  SELECT company, period_end, url, cons, list_filter([
    {items},
    CASE WHEN NOT shares THEN '{SHARE_STATEMENT}' END], lambda x: x IS NOT NULL) AS missing
  FROM f
)
SELECT company, period_end, url, cons AS has_consolidated, missing, len(missing) = 0 AS complete FROM m
"""


STATEMENT_COMPLETENESS_SQL = statement_completeness_sql()
