"""Filing cadence: high-water mark, daily rates, id forecasts and when probing may stop.

The register grows by probing sequential document ids.  These operators say
where to resume, how far ahead ids are likely to exist, and when a run of
misses means probing can stop.  The clock is never read: ``as_of`` is a
parameter.  Nothing here orders the whole register in one partition; global
neighbours come from bucketed windows (see ``operators.common``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.operators.common import id_buckets, max_consecutive_gap
from balancete.operators.versions import financial_filings

DEFAULT_AS_OF = dt.date(2026, 1, 5)
SAFETY_FACTOR = 1.8  # margin over the mean daily filing count when forecasting ids
GAP_SHARE = 0.1  # share of the widest id gap tolerated as a run of misses
FALLBACK_MAX_GAP = 50
FIRST_RUN_IDS = 99  # ids probed when the register is empty


def _as_of(as_of) -> F.Column:
    return F.lit(as_of if as_of is not None else DEFAULT_AS_OF).cast("date")


def high_water_mark(filings: DataFrame) -> DataFrame:
    """One row: ``next_id`` (highest id + 1, or 1) and ``last_date`` of the latest submission."""
    return filings.agg(
        F.coalesce(F.max("doc_id") + 1, F.lit(1)).cast("bigint").alias("next_id"),
        F.to_date(F.max("submitted_at")).alias("last_date"),
    )


HIGH_WATER_MARK_SQL = """
SELECT CAST(coalesce(max(doc_id) + 1, 1) AS BIGINT) AS next_id, CAST(max(submitted_at) AS DATE) AS last_date
FROM filings
"""


def filings_per_day(filings: DataFrame) -> DataFrame:
    """Distinct documents per submission date; days with none are absent."""
    return (
        filings.where(F.col("submitted_at").isNotNull())
        .select(F.to_date("submitted_at").alias("day"), "doc_id")
        .groupBy("day")
        .agg(F.count_distinct("doc_id").alias("n"))
    )


FILINGS_PER_DAY_SQL = """
SELECT CAST(submitted_at AS DATE) AS day, count(DISTINCT doc_id) AS n
FROM filings WHERE submitted_at IS NOT NULL GROUP BY 1
"""


def daily_filing_stats(filings: DataFrame) -> DataFrame:
    """One row: mean and maximum documents per active day, and the busiest (earliest on a tie)."""
    per_day = filings_per_day(filings)
    return per_day.agg(
        F.avg("n").alias("mean_per_day"),
        F.max("n").alias("max_per_day"),
        F.min_by("day", F.struct((-F.col("n")).alias("neg_n"), F.col("day"))).alias("busiest_day"),
    )


DAILY_FILING_STATS_SQL = f"""
WITH d AS ({FILINGS_PER_DAY_SQL})
SELECT avg(n) AS mean_per_day, max(n) AS max_per_day,
       (SELECT day FROM d ORDER BY n DESC, day LIMIT 1) AS busiest_day
FROM d
"""


def forecast_id_range(filings: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """``start_id``, ``end_id``: ids likely filed since the last submission, with a 1.8x margin."""
    mark = high_water_mark(filings)
    stats = daily_filing_stats(filings)
    days = F.datediff(_as_of(as_of), F.col("last_date")) + 1
    ahead = (F.col("mean_per_day") * days * F.lit(SAFETY_FACTOR)).cast("bigint")  # toward zero
    return mark.crossJoin(stats).select(
        F.col("next_id").alias("start_id"),
        (F.col("next_id") + F.coalesce(ahead, F.lit(FIRST_RUN_IDS))).cast("bigint").alias("end_id"),
    )


def forecast_id_range_sql(as_of: dt.date = DEFAULT_AS_OF) -> str:
    return f"""
WITH m AS ({HIGH_WATER_MARK_SQL}), s AS ({DAILY_FILING_STATS_SQL})
SELECT next_id AS start_id,
       CAST(next_id + coalesce(CAST(trunc(mean_per_day * (date_diff('day', last_date, DATE '{as_of}') + 1) * {SAFETY_FACTOR}) AS BIGINT), {FIRST_RUN_IDS}) AS BIGINT) AS end_id
FROM m, s
"""


FORECAST_ID_RANGE_SQL = forecast_id_range_sql()


def max_id_gap(filings: DataFrame) -> DataFrame:
    """One row ``max_gap``: the widest gap between neighbouring distinct ids (1 if fewer than two)."""
    gap = max_consecutive_gap(filings, "doc_id")
    return gap.select(F.coalesce("max_gap", F.lit(1)).cast("bigint").alias("max_gap"))


MAX_ID_GAP_SQL = """
SELECT CAST(coalesce(max(d - p), 1) AS BIGINT) AS max_gap FROM (
  SELECT doc_id AS d, lag(doc_id) OVER (ORDER BY doc_id) AS p
  FROM (SELECT DISTINCT doc_id FROM filings WHERE doc_id IS NOT NULL)
)
"""


def probe_stop_params(filings: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """``last_date``, ``limit_date``, ``max_gap``: when a run of misses may end probing.

    ``max_gap = trunc((widest id gap + 1.8) * 0.1)``; the limit lies that many
    mean filing days before ``as_of`` (half-even rounding).  With fewer than two
    distinct ids the fallback is (1970-01-02, as_of, 50).
    """
    as_of_col = _as_of(as_of)
    ids = filings.agg(F.count_distinct("doc_id").alias("_ids"))
    gap = max_consecutive_gap(filings, "doc_id")
    stats = daily_filing_stats(filings)
    mark = high_water_mark(filings)
    max_gap = F.floor((F.col("max_gap") + F.lit(SAFETY_FACTOR)) * F.lit(GAP_SHARE)).cast("bigint")
    enough = F.col("_ids") >= 2
    lag_days = F.bround(F.try_divide(max_gap, F.col("mean_per_day")), 0).cast("int")
    return ids.crossJoin(gap).crossJoin(stats).crossJoin(mark).select(
        F.when(enough, F.col("last_date")).otherwise(F.lit(dt.date(1970, 1, 2))).alias("last_date"),
        F.when(enough, F.date_sub(as_of_col, lag_days)).otherwise(as_of_col).alias("limit_date"),
        F.when(enough, max_gap).otherwise(F.lit(FALLBACK_MAX_GAP)).cast("bigint").alias("max_gap"),
    )


def probe_stop_params_sql(as_of: dt.date = DEFAULT_AS_OF) -> str:
    return f"""
WITH i AS (SELECT count(DISTINCT doc_id) AS ids FROM filings),
g AS ({MAX_ID_GAP_SQL}), s AS ({DAILY_FILING_STATS_SQL}), m AS ({HIGH_WATER_MARK_SQL}),
p AS (SELECT CAST(trunc((max_gap + {SAFETY_FACTOR}) * {GAP_SHARE}) AS BIGINT) AS mg, * FROM i, g, s, m)
SELECT CASE WHEN ids >= 2 THEN last_date ELSE DATE '1970-01-02' END AS last_date,
       CASE WHEN ids >= 2 THEN CAST(DATE '{as_of}' - CAST(round_even(mg / mean_per_day, 0) AS INTEGER) AS DATE)
            ELSE DATE '{as_of}' END AS limit_date,
       CASE WHEN ids >= 2 THEN mg ELSE {FALLBACK_MAX_GAP} END AS max_gap
FROM p
"""


PROBE_STOP_PARAMS_SQL = probe_stop_params_sql()


def _miss_counts(ids: DataFrame) -> DataFrame:
    """``doc_id``, ``found`` and ``misses``: consecutive ids missing up to this one, for bucketed distinct ids.

    Misses are counted inside each id bucket; what a run brings along from lower
    buckets comes from one small row per bucket.
    """
    upward = Window.partitionBy("_bucket").orderBy("doc_id")
    placed = ids.withColumn("_pos", F.row_number().over(upward))
    placed = placed.withColumn("_hit", F.max(F.when(F.col("found"), F.col("_pos"))).over(upward))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (placed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"), F.max("_hit").alias("_last_hit"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    last_hit_before = F.coalesce(F.max(F.col("_offset") + F.col("_last_hit")).over(before), F.lit(0))
    carried = buckets.select("_bucket", (F.col("_offset") - last_hit_before).alias("_carried"))
    misses = F.col("_pos") - F.coalesce(F.col("_hit"), -F.col("_carried"))
    return placed.join(F.broadcast(carried), "_bucket").select("doc_id", "found", misses.alias("misses"))


def miss_run_cutoff(probe_log: DataFrame, filings: DataFrame, start: int | None = None,
                    as_of: dt.date | None = None) -> DataFrame:
    """One row ``cutoff_id``: the probed id where ``max_gap`` consecutive misses are reached.

    Ids at or above ``start`` (default: the smallest probed id) are walked
    upwards; an id counts as found if any probe found it, and each found id
    resets the miss count.  A ``max_gap`` of 0 allows no probe, so the cutoff
    lies just below ``start``.  Applies only when the last submission is after
    the limit date of ``probe_stop_params``; otherwise, or if never reached, null.
    """
    params = F.broadcast(probe_stop_params(filings, as_of))
    probes = probe_log.where(F.col("doc_id").isNotNull()).select("doc_id", "found")
    if start is not None:
        probes = probes.where(F.col("doc_id") >= F.lit(start))
    ids = id_buckets(probes, "doc_id").groupBy("_bucket", "doc_id").agg(F.bool_or("found").alias("found"))
    reached = _miss_counts(ids).crossJoin(params).where((F.col("misses") == F.col("max_gap")) & ~F.col("found"))
    first = probes.agg((F.lit(start) if start is not None else F.min("doc_id")).alias("_start"))
    cutoff = F.when(F.col("max_gap") == 0, F.col("_start") - 1).otherwise(F.col("_reached"))
    return reached.agg(F.min("doc_id").alias("_reached")).crossJoin(first).crossJoin(params).select(
        F.when(F.col("last_date") > F.col("limit_date"), cutoff).cast("bigint").alias("cutoff_id"))


def miss_run_cutoff_sql(as_of: dt.date = DEFAULT_AS_OF) -> str:
    return f"""
WITH p AS ({probe_stop_params_sql(as_of)}),
ids AS (SELECT doc_id, bool_or(found) AS f FROM probe_log WHERE doc_id IS NOT NULL GROUP BY doc_id),
g AS (SELECT doc_id, f, sum(CASE WHEN f THEN 1 ELSE 0 END) OVER (ORDER BY doc_id) AS grp FROM ids),
m AS (SELECT doc_id, f, row_number() OVER (PARTITION BY grp ORDER BY doc_id)
                        - CASE WHEN grp > 0 THEN 1 ELSE 0 END AS misses FROM g)
SELECT CASE WHEN p.last_date > p.limit_date THEN
         CASE WHEN p.max_gap = 0 THEN (SELECT min(doc_id) - 1 FROM ids)
              ELSE (SELECT min(doc_id) FROM m, p WHERE NOT f AND misses = p.max_gap) END
       END AS cutoff_id FROM p
"""


MISS_RUN_CUTOFF_SQL = miss_run_cutoff_sql()


def candidate_filing_urls(spark: SparkSession, start_id: int, end_id: int,
                          url_prefix: str = "https://filings.example.org/doc?Documento=",
                          url_suffix: str = "&tipo=1") -> DataFrame:
    """Every id in ``[start_id, end_id)`` with the url to probe; nothing when end is not above start."""
    ids = spark.range(int(start_id), max(int(start_id), int(end_id)))
    return ids.select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit(url_prefix), F.col("id").cast("string"), F.lit(url_suffix)).alias("url"),
    )


def days_since_filing(filings: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Whole days from each document's submission date to ``as_of`` (negative if later)."""
    return (
        filings.where(F.col("submitted_at").isNotNull())
        .select("doc_id", F.datediff(_as_of(as_of), F.to_date("submitted_at")).alias("days"))
        .distinct()
    )


DAYS_SINCE_FILING_SQL = f"""
SELECT DISTINCT doc_id, CAST(date_diff('day', CAST(submitted_at AS DATE), DATE '{DEFAULT_AS_OF}') AS INTEGER) AS days
FROM filings WHERE submitted_at IS NOT NULL
"""


def submission_delay_stats(filings: DataFrame) -> DataFrame:
    """Per document type: how many days after the period end first versions are filed."""
    firsts = (
        filings.where((F.col("version") == "V1") & F.col("period_end").isNotNull() & F.col("submitted_at").isNotNull())
        .select("doc_id", "doc_type", F.datediff(F.to_date("submitted_at"), F.col("period_end")).alias("delay"))
        .distinct()
    )
    return firsts.groupBy("doc_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("delay").alias("mean_delay"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
    )


SUBMISSION_DELAY_STATS_SQL = """
WITH d AS (
  SELECT DISTINCT doc_id, doc_type, CAST(date_diff('day', period_end, CAST(submitted_at AS DATE)) AS INTEGER) AS delay
  FROM filings WHERE version = 'V1' AND period_end IS NOT NULL AND submitted_at IS NOT NULL
)
SELECT doc_type, count(*) AS n, avg(delay) AS mean_delay, min(delay) AS min_delay, max(delay) AS max_delay
FROM d GROUP BY doc_type
"""


# Filing deadlines set by the securities regulator: quarterly information within 45 days of
# the quarter end, standardized annual statements within three months of the fiscal year end.
QUARTERLY_TYPE = "INFORMACOES TRIMESTRAIS"
QUARTERLY_DEADLINE_DAYS = 45
ANNUAL_DEADLINE_MONTHS = 3


def late_filings(filings: DataFrame) -> DataFrame:
    """First financial filings of a company-quarter submitted after the regulator's deadline.

    The first filing of each (company, period_end, doc_type) is its earliest
    submission, of any version (ties go to the lower doc_id), so a restatement
    is never counted late and a quarter whose first version is missing is still
    assessed.  ``days_late`` counts days from the deadline to the submission date.
    One partially aggregated grouping; no window over the register.
    """
    firsts = (
        financial_filings(filings).where(F.col("submitted_at").isNotNull())
        .groupBy("company", "period_end", "doc_type")
        .agg(F.min(F.struct("submitted_at", "doc_id")).alias("_first"))
    )
    deadline = F.when(
        F.col("doc_type") == QUARTERLY_TYPE, F.date_add("period_end", QUARTERLY_DEADLINE_DAYS)
    ).otherwise(F.add_months("period_end", ANNUAL_DEADLINE_MONTHS))
    dated = firsts.select(
        "company", "period_end", "doc_type", F.col("_first.doc_id").alias("doc_id"),
        F.to_date("_first.submitted_at").alias("submitted_on"), deadline.alias("deadline"),
    )
    return dated.withColumn("days_late", F.datediff("submitted_on", "deadline")).where(F.col("days_late") > 0)


LATE_FILINGS_SQL = f"""
WITH f AS (
  SELECT company, period_end, doc_type, doc_id, submitted_at,
         row_number() OVER (PARTITION BY company, period_end, doc_type ORDER BY submitted_at, doc_id) AS rn
  FROM filings
  WHERE doc_type IN ('INFORMACOES TRIMESTRAIS', 'DEMONSTRACOES FINANCEIRAS PADRONIZADAS')
    AND company IS NOT NULL AND period_end IS NOT NULL AND submitted_at IS NOT NULL
), d AS (
  SELECT company, period_end, doc_type, doc_id, CAST(submitted_at AS DATE) AS submitted_on,
         CASE WHEN doc_type = 'INFORMACOES TRIMESTRAIS' THEN period_end + {QUARTERLY_DEADLINE_DAYS}
              ELSE CAST(period_end + INTERVAL {ANNUAL_DEADLINE_MONTHS} MONTH AS DATE) END AS deadline
  FROM f WHERE rn = 1
)
SELECT *, CAST(date_diff('day', deadline, submitted_on) AS INTEGER) AS days_late FROM d WHERE submitted_on > deadline
"""


def coverage_range(filings: DataFrame) -> DataFrame:
    """First and last financial reporting period of each company."""
    return financial_filings(filings).groupBy("company").agg(
        F.min("period_end").alias("first_period"), F.max("period_end").alias("last_period")
    )


_FIN = "doc_type IN ('INFORMACOES TRIMESTRAIS', 'DEMONSTRACOES FINANCEIRAS PADRONIZADAS') AND period_end IS NOT NULL"

COVERAGE_RANGE_SQL = f"""
SELECT company, min(period_end) AS first_period, max(period_end) AS last_period
FROM filings WHERE {_FIN} GROUP BY company
"""


def _quarter_index(day: F.Column) -> F.Column:
    return F.year(day) * 4 + F.floor((F.month(day) - 1) / 3).cast("int")


def missing_quarters(filings: DataFrame) -> DataFrame:
    """Quarter ends inside each company's reporting range that have no financial filing.

    The range is expanded per company (at most four rows per calendar year it
    spans), then anti-joined with the filed keys.
    """
    fin = financial_filings(filings)
    ranges = fin.groupBy("company").agg(F.min("period_end").alias("_first"), F.max("period_end").alias("_last"))
    lo = _quarter_index(F.col("_first"))
    last_q = _quarter_index(F.col("_last"))
    hi = F.when(F.col("_last") == F.last_day(F.make_date(F.year("_last"), (last_q % 4) * 3 + 3, F.lit(1))), last_q).otherwise(last_q - 1)
    quarters = ranges.where(hi >= lo).select("company", F.explode(F.sequence(lo, hi)).alias("_q"))
    ends = quarters.select(
        "company",
        F.last_day(F.make_date(F.floor(F.col("_q") / 4).cast("int"), (F.col("_q") % 4) * 3 + 3, F.lit(1))).alias("period_end"),
    )
    return ends.join(fin.select("company", "period_end").distinct(), ["company", "period_end"], "left_anti")


MISSING_QUARTERS_SQL = f"""
WITH fin AS (SELECT DISTINCT company, period_end FROM filings WHERE {_FIN}),
r AS (SELECT company, min(period_end) AS lo, max(period_end) AS hi FROM fin GROUP BY company),
q AS (
  SELECT company, CAST(last_day(make_date(CAST(year(d) AS BIGINT), CAST(month(d) AS BIGINT), 1)) AS DATE) AS period_end, lo, hi
  FROM r, LATERAL (SELECT unnest(generate_series(CAST(date_trunc('quarter', lo) AS DATE) + INTERVAL 2 MONTH,
                                                 CAST(hi AS TIMESTAMP), INTERVAL 3 MONTH)) AS d)
)
SELECT company, period_end FROM q
WHERE period_end >= lo AND period_end <= hi
  AND NOT EXISTS (SELECT 1 FROM fin WHERE fin.company = q.company AND fin.period_end = q.period_end)
"""
