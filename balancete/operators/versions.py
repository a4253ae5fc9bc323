"""Filing versions: which filing is current for each company-quarter, and what is loaded.

A restatement is a filing with a higher document id for the same company and
period end.  The register (``filings``) says which id is the latest; the line
table (``statement_lines``) says which id was loaded, through the document id in
each line's url.  Keys are compared exactly as stored.

Top-1 per key is written as ``row_number() == 1`` so Spark plans a partial
``WindowGroupLimit`` before the shuffle: a key with many restatements is cut to
one row per map task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import doc_id_from_url
from balancete.operators.common import broadcast_if_small, flag_met
from balancete.schemas import FINANCIAL_DOC_TYPES, KEY, LINE_COLUMNS

LINES_PER_TASK = 2_000_000
_FIN_TYPES_SQL = ", ".join(f"'{t}'" for t in FINANCIAL_DOC_TYPES)


def filter_financial_filings(filings: DataFrame) -> DataFrame:
    """Quarterly and annual statement filings (exact, case-sensitive doc_type), repeats kept."""
    return filings.where(F.col("doc_type").isin(FINANCIAL_DOC_TYPES))


def financial_filings(filings: DataFrame) -> DataFrame:
    """Financial filings with a usable key: null period ends are rejected."""
    return filter_financial_filings(filings).where(F.col("company").isNotNull() & F.col("period_end").isNotNull())


def _top_per_key(df: DataFrame, *order) -> DataFrame:
    w = Window.partitionBy(*KEY).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_filing(filings: DataFrame) -> DataFrame:
    """The whole register row with the highest numeric doc_id per (company, period_end)."""
    return _top_per_key(financial_filings(filings), F.col("doc_id").desc(), F.col("url").desc())


def latest_filing_by_url(filings: DataFrame) -> DataFrame:
    """The register row per key whose url is greatest as text ('...=9999' beats '...=10000')."""
    return _top_per_key(financial_filings(filings), F.col("url").desc(), F.col("doc_id").desc())


def max_id_per_period(filings: DataFrame) -> DataFrame:
    """Highest financial filing id per company-quarter: ``company, period_end, max_id``."""
    return financial_filings(filings).groupBy(*KEY).agg(F.max("doc_id").alias("max_id"))


def loaded_ids(lines: DataFrame) -> DataFrame:
    """Per key of the line table: highest loaded doc id and the url carrying it.

    Lines are first cut to one row per filing.  The greatest url is found by
    sorting, which would otherwise hold all lines of a task in memory.  The number
    of parts grows with the lines, so what a task holds does not.
    """
    return (
        lines.select(*KEY, "url").repartition(lines.count() // LINES_PER_TASK + 1, *KEY)
        .groupBy(*KEY, "url")
        .agg(F.max(doc_id_from_url(F.col("url"))).alias("_doc_id"))
        .groupBy(*KEY)
        .agg(F.max(F.struct("_doc_id", "url")).alias("_top"))
        .select(*KEY, F.col("_top._doc_id").alias("loaded_id"), F.col("_top.url").alias("loaded_url"))
    )


def pending_filings(filings: DataFrame, lines: DataFrame) -> DataFrame:
    """Company-quarters whose latest financial filing is newer than any line loaded for them.

    Loaded ids are aggregated per key before the join (one row per key), so a
    restated filing is listed once, not once per old line.
    """
    latest = latest_filing(filings).select(*KEY, "doc_id", "url")
    loaded = lines.select(*KEY, doc_id_from_url(F.col("url")).alias("_doc_id")).groupBy(*KEY).agg(
        F.max("_doc_id").alias("loaded_id")
    )
    return (
        latest.join(loaded, KEY, "left")
        .where(F.col("doc_id") > F.coalesce(F.col("loaded_id"), F.lit(0)))
        .select(*KEY, "url")
    )


PENDING_FILINGS_SQL = f"""
WITH fin AS (
  SELECT * FROM filings WHERE doc_type IN ({_FIN_TYPES_SQL}) AND period_end IS NOT NULL
), top AS (
  SELECT company, period_end, max(doc_id) AS doc_id FROM fin GROUP BY company, period_end
), latest AS (
  SELECT t.company, t.period_end, t.doc_id, max(f.url) AS url
  FROM top t JOIN fin f USING (company, period_end, doc_id) GROUP BY t.company, t.period_end, t.doc_id
), loaded AS (
  SELECT company, period_end,
         max(TRY_CAST(regexp_extract(url, 'Documento=([0-9]+)', 1) AS BIGINT)) AS loaded_id
  FROM statement_lines GROUP BY company, period_end
)
SELECT l.company, l.period_end, l.url
FROM latest l LEFT JOIN loaded d ON l.company = d.company AND l.period_end = d.period_end
WHERE l.doc_id > coalesce(d.loaded_id, 0)
ORDER BY l.company, l.period_end
"""


def current_lines(lines: DataFrame, filings: DataFrame) -> DataFrame:
    """Lines whose url's doc id is at least the register's highest id for their key.

    The per-key maxima are one row per company-quarter; they are broadcast when
    their count is checked small, so the large line table is never shuffled.
    """
    maxima = broadcast_if_small(max_id_per_period(filings))
    return (
        lines.join(maxima, KEY, "inner")
        .where(doc_id_from_url(F.col("url")) >= F.col("max_id"))
        .select(*LINE_COLUMNS)
    )


_MAX_IDS_SQL = f"""
SELECT company, period_end, max(doc_id) AS max_id FROM filings
WHERE doc_type IN ({_FIN_TYPES_SQL}) AND period_end IS NOT NULL GROUP BY company, period_end
"""

MAX_ID_PER_PERIOD_SQL = _MAX_IDS_SQL

CURRENT_LINES_SQL = f"""
SELECT l.* FROM statement_lines l JOIN ({_MAX_IDS_SQL}) m
  ON l.company = m.company AND l.period_end = m.period_end
WHERE TRY_CAST(regexp_extract(l.url, 'Documento=([0-9]+)', 1) AS BIGINT) >= m.max_id
"""


def distinct_loaded_urls(lines: DataFrame) -> DataFrame:
    """Distinct urls of the line table."""
    return lines.select("url").distinct()


DISTINCT_LOADED_URLS_SQL = "SELECT DISTINCT url FROM statement_lines"


def loaded_doc_ids(lines: DataFrame) -> DataFrame:
    """One row per distinct url of the line table with the document id it carries.

    Urls are deduplicated first (a map-side partial distinct), so the regular
    expression runs once per url rather than once per line.
    """
    return distinct_loaded_urls(lines).select("url", doc_id_from_url(F.col("url")).alias("doc_id"))


DOC_ID_FROM_URL_SQL = """
SELECT DISTINCT url, TRY_CAST(regexp_extract(url, 'Documento=([0-9]+)', 1) AS BIGINT) AS doc_id
FROM statement_lines
"""


def unloaded_filings(filings: DataFrame, lines: DataFrame) -> DataFrame:
    """Latest financial filings whose url has no current line."""
    urls = distinct_loaded_urls(current_lines(lines, filings))
    return latest_filing(filings).join(urls, "url", "left_anti").select(*KEY, "doc_id", "url")


_LATEST_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY company, period_end ORDER BY doc_id DESC, url DESC) AS rn
  FROM filings WHERE doc_type IN ({_FIN_TYPES_SQL}) AND period_end IS NOT NULL
) WHERE rn = 1
"""

UNLOADED_FILINGS_SQL = f"""
SELECT company, period_end, doc_id, url FROM ({_LATEST_SQL}) lf
WHERE url NOT IN (SELECT DISTINCT url FROM ({CURRENT_LINES_SQL}))
"""

LATEST_FILING_SQL = f"SELECT company, period_end, doc_id, version, submitted_at, url FROM ({_LATEST_SQL})"

LATEST_FILING_BY_URL_SQL = f"""
SELECT company, period_end, doc_id, url FROM (
  SELECT *, row_number() OVER (PARTITION BY company, period_end ORDER BY url DESC, doc_id DESC) AS rn
  FROM filings WHERE doc_type IN ({_FIN_TYPES_SQL}) AND period_end IS NOT NULL
) WHERE rn = 1
"""

FILTER_FINANCIAL_FILINGS_SQL = f"""
SELECT doc_id, company, period_end, doc_type, url FROM filings WHERE doc_type IN ({_FIN_TYPES_SQL})
"""


def reconcile_filings(lines: DataFrame, filings: DataFrame) -> DataFrame:
    """Full comparison of loaded keys and latest register filings, tagged by side."""
    loaded = loaded_ids(lines).select(*KEY, "loaded_id", F.lit(True).alias("_left"))
    latest = latest_filing(filings).select(
        *KEY, F.col("doc_id").alias("latest_id"), F.col("url").alias("latest_url"), F.lit(True).alias("_right")
    )
    joined = loaded.join(latest, KEY, "full")
    side = (
        F.when(F.col("_left") & F.col("_right"), "both")
        .when(F.col("_left"), "left_only")
        .otherwise("right_only")
    )
    return joined.select(*KEY, "loaded_id", "latest_id", "latest_url", side.alias("side"))


_LOADED_SQL = """
SELECT company, period_end,
       max(TRY_CAST(regexp_extract(url, 'Documento=([0-9]+)', 1) AS BIGINT)) AS loaded_id
FROM statement_lines GROUP BY company, period_end
"""

RECONCILE_FILINGS_SQL = f"""
SELECT coalesce(a.company, b.company) AS company, coalesce(a.period_end, b.period_end) AS period_end,
       a.loaded_id, b.doc_id AS latest_id, b.url AS latest_url,
       CASE WHEN a.company IS NOT NULL AND b.company IS NOT NULL THEN 'both'
            WHEN a.company IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS side
FROM ({_LOADED_SQL}) a FULL OUTER JOIN ({_LATEST_SQL}) b
  ON a.company = b.company AND a.period_end = b.period_end
"""


def restated_periods(lines: DataFrame, filings: DataFrame) -> DataFrame:
    """Loaded keys whose register holds a newer filing: old and new ids and urls.

    Both sides are dealt by key and merged.  A register that is small on disk can be
    many times larger in memory, where a broadcast would give every task all of it.
    """
    loaded = loaded_ids(lines)
    latest = latest_filing(filings).select(*KEY, F.col("doc_id").alias("new_id"), F.col("url").alias("new_url"))
    return (
        loaded.join(latest.hint("merge"), KEY, "inner")
        .where(F.col("new_id") > F.col("loaded_id"))
        .select(*KEY, F.col("loaded_id").alias("old_id"), F.col("loaded_url").alias("old_url"), "new_id", "new_url")
    )


RESTATED_PERIODS_SQL = f"""
WITH ids AS (
  SELECT company, period_end, url,
         TRY_CAST(regexp_extract(url, 'Documento=([0-9]+)', 1) AS BIGINT) AS doc_id
  FROM statement_lines
), loaded AS (
  SELECT company, period_end, max(doc_id) AS old_id FROM ids GROUP BY company, period_end
), old AS (
  SELECT l.company, l.period_end, l.old_id, max(i.url) AS old_url
  FROM loaded l JOIN ids i ON i.company = l.company AND i.period_end = l.period_end AND i.doc_id = l.old_id
  GROUP BY l.company, l.period_end, l.old_id
)
SELECT o.company, o.period_end, o.old_id, o.old_url, n.doc_id AS new_id, n.url AS new_url
FROM old o JOIN ({_LATEST_SQL}) n ON o.company = n.company AND o.period_end = n.period_end
WHERE n.doc_id > o.old_id
"""


def evict_stale_lines(lines: DataFrame, filings: DataFrame) -> DataFrame:
    """Lines of keys without a newer register filing; restated keys lose all their lines.

    Most lines belong to no restated key, which a small table of marks tells
    where they are read; only the others take part in the join.
    """
    stale = restated_periods(lines, filings).select(*KEY)
    flagged = flag_met(lines, stale, KEY)
    return flagged.where("not _met").drop("_met").union(flagged.where("_met").drop("_met").join(stale, KEY, "left_anti").select(*lines.columns))


EVICT_STALE_LINES_SQL = f"""
SELECT {', '.join(LINE_COLUMNS)} FROM statement_lines l
WHERE NOT EXISTS (
  SELECT 1 FROM ({RESTATED_PERIODS_SQL}) r WHERE r.company = l.company AND r.period_end = l.period_end
)
"""


def attach_replacement_url(lines: DataFrame, filings: DataFrame) -> DataFrame:
    """Every line plus ``replacement_url``: the newer filing's url when its key was restated."""
    updates = restated_periods(lines, filings).select(*KEY, F.col("new_url").alias("replacement_url"))
    return lines.join(updates, KEY, "left")


ATTACH_REPLACEMENT_URL_SQL = f"""
SELECT l.company, l.period_end, l.account, l.amount, l.url, r.new_url AS replacement_url
FROM statement_lines l LEFT JOIN ({RESTATED_PERIODS_SQL}) r
  ON r.company = l.company AND r.period_end = l.period_end
"""


def restatement_counts(filings: DataFrame) -> DataFrame:
    """Per company: periods filed, periods restated (more than one id) and distinct ids."""
    per_period = financial_filings(filings).groupBy(*KEY).agg(F.count_distinct("doc_id").alias("_n"))
    return per_period.groupBy("company").agg(
        F.count(F.lit(1)).alias("periods"),
        F.count_if(F.col("_n") > 1).alias("restated"),
        F.sum("_n").cast("bigint").alias("versions"),
    )


RESTATEMENT_COUNTS_SQL = f"""
WITH p AS (
  SELECT company, period_end, count(DISTINCT doc_id) AS n FROM filings
  WHERE doc_type IN ({_FIN_TYPES_SQL}) AND period_end IS NOT NULL GROUP BY company, period_end
)
SELECT company, count(*) AS periods, count(*) FILTER (WHERE n > 1) AS restated,
       CAST(sum(n) AS BIGINT) AS versions
FROM p GROUP BY company
"""


def restatement_lag(filings: DataFrame) -> DataFrame:
    """Restated company-quarters: first and latest filing, how many versions, and the days between.

    Versions are the distinct financial doc ids of a key, in id order (ids rise
    with submission).  ``lag_days`` runs from the first filing's submission date
    to the latest one's (null when either time is missing); ``latest_reason`` is
    the reason the latest filing gives.  One partially aggregated grouping.
    """
    per_key = financial_filings(filings).groupBy(*KEY).agg(
        F.count_distinct("doc_id").alias("n_versions"),
        F.min(F.struct("doc_id", "submitted_at")).alias("_first"),
        F.max(F.struct("doc_id", "submitted_at", "restatement_reason")).alias("_latest"),
    )
    return per_key.where(F.col("n_versions") > 1).select(
        *KEY, "n_versions",
        F.col("_first.doc_id").alias("first_doc_id"), F.col("_first.submitted_at").alias("first_submitted_at"),
        F.col("_latest.doc_id").alias("latest_doc_id"), F.col("_latest.submitted_at").alias("latest_submitted_at"),
        F.datediff(F.to_date("_latest.submitted_at"), F.to_date("_first.submitted_at")).alias("lag_days"),
        F.col("_latest.restatement_reason").alias("latest_reason"),
    )


RESTATEMENT_LAG_SQL = f"""
WITH f AS (
  SELECT DISTINCT company, period_end, doc_id, submitted_at, restatement_reason FROM filings
  WHERE doc_type IN ({_FIN_TYPES_SQL}) AND company IS NOT NULL AND period_end IS NOT NULL
), k AS (
  SELECT company, period_end, count(DISTINCT doc_id) AS n, min(doc_id) AS d0, max(doc_id) AS d1
  FROM f GROUP BY company, period_end HAVING count(DISTINCT doc_id) > 1
)
SELECT k.company, k.period_end, k.n AS n_versions, k.d0 AS first_doc_id, a.submitted_at AS first_submitted_at,
       k.d1 AS latest_doc_id, b.submitted_at AS latest_submitted_at,
       CAST(date_diff('day', CAST(a.submitted_at AS DATE), CAST(b.submitted_at AS DATE)) AS INTEGER) AS lag_days,
       b.restatement_reason AS latest_reason
FROM k
JOIN f a ON a.company = k.company AND a.period_end = k.period_end AND a.doc_id = k.d0
JOIN f b ON b.company = k.company AND b.period_end = k.period_end AND b.doc_id = k.d1
"""


def auditor_changes(filings: DataFrame) -> DataFrame:
    """Periods where a company's auditor differs from the one of its previous audited period.

    Each company-quarter is represented by its latest financial filing; filings
    naming no auditor (empty text) are skipped, so a period without an auditor
    neither starts nor ends a change.  The window holds one company's periods.
    """
    audited = latest_filing(filings).where(F.coalesce(F.col("auditor"), F.lit("")) != "")
    w = Window.partitionBy("company").orderBy("period_end")
    return (
        audited.select(*KEY, "auditor", F.lag("period_end").over(w).alias("prev_period_end"),
                       F.lag("auditor").over(w).alias("prev_auditor"))
        .where(F.col("prev_auditor").isNotNull() & (F.col("prev_auditor") != F.col("auditor")))
    )


AUDITOR_CHANGES_SQL = f"""
WITH a AS (
  SELECT company, period_end, auditor FROM ({_LATEST_SQL}) WHERE coalesce(auditor, '') <> ''
), g AS (
  SELECT *, lag(period_end) OVER w AS prev_period_end, lag(auditor) OVER w AS prev_auditor
  FROM a WINDOW w AS (PARTITION BY company ORDER BY period_end)
)
SELECT company, period_end, auditor, prev_period_end, prev_auditor FROM g
WHERE prev_auditor IS NOT NULL AND prev_auditor <> auditor
"""


def restatement_line_changes(lines: DataFrame) -> DataFrame:
    """Accounts whose amount differs between the two latest loaded versions of a key.

    Versions are the urls of a key ranked by doc id; only the top two per key
    are kept (a small table), then the lines of those two urls are aggregated.
    """
    versions = lines.select(*KEY, "url").distinct().withColumn("_doc_id", doc_id_from_url(F.col("url")))
    w = Window.partitionBy(*KEY).orderBy(F.col("_doc_id").desc_nulls_last(), F.col("url").desc())
    top2 = (
        versions.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= 2)
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*KEY)))
        .where(F.col("_n") == 2)
        .select(*KEY, "url", F.when(F.col("_rank") == 1, "new").otherwise("old").alias("_side"))
    )
    picked = lines.where(F.col("account").isNotNull()).join(top2, [*KEY, "url"], "inner")
    compared = picked.groupBy(*KEY, "scope", "account").agg(
        F.max(F.when(F.col("_side") == "old", F.col("amount"))).alias("old_amount"),
        F.max(F.when(F.col("_side") == "new", F.col("amount"))).alias("new_amount"),
    )
    return compared.where(~F.col("old_amount").eqNullSafe(F.col("new_amount")))


RESTATEMENT_LINE_CHANGES_SQL = """
WITH v AS (
  SELECT DISTINCT company, period_end, url,
         TRY_CAST(regexp_extract(url, 'Documento=([0-9]+)', 1) AS BIGINT) AS doc_id
  FROM statement_lines
), r AS (
  SELECT *, row_number() OVER (PARTITION BY company, period_end ORDER BY doc_id DESC NULLS LAST, url DESC) AS rk,
         count(*) OVER (PARTITION BY company, period_end) AS n
  FROM v
), t AS (
  SELECT company, period_end, url, CASE WHEN rk = 1 THEN 'new' ELSE 'old' END AS side
  FROM r WHERE rk <= 2 AND n >= 2
), c AS (
  SELECT l.company, l.period_end, l.scope, l.account,
         max(CASE WHEN side = 'old' THEN amount END) AS old_amount,
         max(CASE WHEN side = 'new' THEN amount END) AS new_amount
  FROM statement_lines l JOIN t ON l.company = t.company AND l.period_end = t.period_end AND l.url = t.url
  WHERE l.account IS NOT NULL
  GROUP BY l.company, l.period_end, l.scope, l.account
)
SELECT * FROM c WHERE old_amount IS DISTINCT FROM new_amount
"""


SORT_COMPANY_PERIOD_SQL = f"""
SELECT row_number() OVER (ORDER BY company, period_end) AS pos, company, period_end, url
FROM ({PENDING_FILINGS_SQL})
"""

NEXT_WORK_BATCH_SQL = f"SELECT * FROM ({SORT_COMPANY_PERIOD_SQL}) WHERE pos <= 501"
