"""The regulator's yearly statement files: typed lines, changes between downloads, and accounts over the years.

A file holds the periods of one calendar year, and each download brings all of it
again.  Companies number some accounts themselves, anew each year, so an account is
followed from year to year by its description and amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import normalize_names

LINE_KEY = ["regulator_code", "period_end", "scope", "statement", "account", "amount_from", "amount_to"]
STATEMENT = ["regulator_code", "scope", "statement"]

_AMOUNT = r"^(-?[0-9]+)(?:\.(?=[0-9])([0-9]*?)0*)?\z"


def file_amount(text: Column, scale: Column) -> Column:
    """Whole amount of a file's text in units; null unless it is one and fits into 64 bits.

    The text is taken apart instead of computed with, so every digit counts.
    """
    places = F.when(scale == "MIL", 3).otherwise(0)
    fraction = F.regexp_extract(text, _AMOUNT, 2)
    digits = F.concat(F.regexp_extract(text, _AMOUNT, 1), F.rpad(fraction, places, F.lit("0")))
    return F.when(text.rlike(_AMOUNT) & (F.length(fraction) <= places), digits.try_cast("bigint"))


def _with_downloads(files: DataFrame, newest: int) -> DataFrame:
    """Rows of the ``newest`` downloads of each year: ``_age`` (1 for the newest) and ``_downloads`` of the year."""
    year = F.year("period_end").alias("_year")
    by_year = Window.partitionBy("_year")
    downloads = (files.select(year, F.col("downloaded_on").alias("_on")).distinct()
                 .withColumns({"_age": F.row_number().over(by_year.orderBy(F.desc("_on"))), "_downloads": F.count(F.lit(1)).over(by_year)})
                 .where(F.col("_age") <= newest))
    # a row or two for each calendar year
    return files.join(F.broadcast(downloads), (year == F.col("_year")) & (F.col("downloaded_on") == F.col("_on")))


def _read(files: DataFrame, newest: int) -> DataFrame:
    rows = _with_downloads(files, newest).withColumnRenamed("amount", "_text")
    return rows.withColumn("amount", file_amount(F.col("_text"), F.col("scale")))


def _taken() -> Column:
    """Of several rows of a line: one with an amount, then the highest version, amount and description."""
    return F.struct(F.col("amount").isNotNull().alias("readable"), "version", "amount", "description")


def latest_file_rows(files: DataFrame) -> DataFrame:
    """Rows of each year's newest download with ``amount``, and a ``reason`` where it can't be read."""
    text = F.col("_text")
    reason = F.when(text.isNull(), "no_amount").when(~text.rlike(_AMOUNT), "bad_amount").otherwise("no_whole_number")
    return _read(files, 1).withColumn("reason", F.when(F.col("amount").isNull(), reason)).select(
        *LINE_KEY, "version", "description", F.col("_text").alias("amount_text"), "scale", "amount", "reason")


def file_lines(rows: DataFrame) -> DataFrame:
    """One line for each key of the readable ``latest_file_rows``."""
    taken = rows.where(F.col("amount").isNotNull()).groupBy(*LINE_KEY).agg(F.max(_taken()).alias("_taken"))
    return taken.select(*LINE_KEY, "_taken.description", "_taken.amount")


def with_quarter_amounts(lines: DataFrame) -> DataFrame:
    """Add ``quarter_amount``: the quarter's own part of a running total.

    A total that starts earlier in the year is reduced by the same total of the
    preceding quarter; without that it stays null, as for balances and
    comparative figures.
    """
    running = (F.col("amount_to") == F.col("period_end")) & F.col("amount_from").isNotNull()
    before = lines.where(running).select(
        *STATEMENT, "account", "amount_from", F.col("period_end").alias("_before"), F.col("amount").alias("_amount_before"))
    quarter = F.trunc("amount_to", "quarter")
    needed = F.when(running & (F.trunc("amount_from", "quarter") != quarter), F.date_sub(quarter, 1))
    own = F.when(running, F.when(F.col("_before").isNull(), F.col("amount")).otherwise(F.col("amount") - F.col("_amount_before")))
    return (lines.withColumn("_before", needed).join(before, [*STATEMENT, "account", "amount_from", "_before"], "left")
            .select(*LINE_KEY, "description", "amount", own.alias("quarter_amount")))


IMPORT_YEARLY_FILES_SQL = """
WITH latest AS (
  SELECT *, max(downloaded_on) OVER (PARTITION BY year(period_end)) AS newest FROM yearly_files
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?')
                 THEN TRY_CAST(amount AS DECIMAL(38, 10)) * (CASE WHEN scale = 'MIL' THEN 1000 ELSE 1 END) END AS v
  FROM latest WHERE downloaded_on = newest
), best AS (
  SELECT regulator_code, period_end, scope, statement, account, amount_from, amount_to, description, CAST(v AS BIGINT) AS amount,
         row_number() OVER (PARTITION BY regulator_code, period_end, scope, statement, account, amount_from, amount_to
                            ORDER BY version DESC, v DESC, description DESC) AS rn
  FROM parsed WHERE v = trunc(v)
)
SELECT b.* EXCLUDE (rn), CASE
  WHEN b.amount_to <> b.period_end OR b.amount_from IS NULL THEN NULL
  WHEN date_trunc('quarter', b.amount_from) = date_trunc('quarter', b.amount_to) THEN b.amount
  ELSE b.amount - p.amount END AS quarter_amount
FROM best b LEFT JOIN best p ON p.rn = 1 AND p.regulator_code = b.regulator_code AND p.scope = b.scope AND p.statement = b.statement
  AND p.account = b.account AND p.amount_from = b.amount_from AND p.amount_to = p.period_end
  AND p.period_end = date_trunc('quarter', b.amount_to) - INTERVAL 1 DAY
WHERE b.rn = 1
"""


def changed_file_rows(files: DataFrame) -> DataFrame:
    """What each year's latest download added, removed or changed against the one before.

    Both downloads meet in one aggregation by line.  Years with one download have
    no row; neither have lines whose amount stays, or stays unreadable.
    """
    rows = _read(files, 2).where("_downloads > 1")
    sides = rows.groupBy(*LINE_KEY).agg(*[F.max(F.when(F.col("_age") == age, _taken())).alias(side) for age, side in ((2, "old"), (1, "new"))])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(
        ~F.col("old.amount").eqNullSafe(F.col("new.amount")), "changed")
    return sides.withColumn("change", change).where("change is not null").select(
        *LINE_KEY, "change", F.col("old.amount").alias("old_amount"), F.col("new.amount").alias("new_amount"))


def _pair(rows: DataFrame, same: list[str], kind: str, usable: Column) -> DataFrame:
    """Match accounts without a ``partner`` that are equal in ``same``: equal codes first, then in the order of the codes.

    All that are equal in ``same`` could match each other, so matching the first
    with the first gives what trying all pairs in order would.
    """
    rows = rows.withColumn("_open", F.col("partner").isNull() & usable)
    group = [*STATEMENT, "year_end", *same, "_open"]
    code = Window.partitionBy(*group, "account")
    rows = rows.withColumn("_kept", F.min("newer").over(code) != F.max("newer").over(code))
    place = F.row_number().over(Window.partitionBy(*group, "_kept", "newer").orderBy("account"))
    rows = rows.withColumn("_place", F.when(F.col("_kept"), F.col("account")).otherwise(place.cast("string")))
    pair = Window.partitionBy(*group, "_kept", "_place")
    old, new = (F.max(F.when(side, F.struct("account", "amount"))).over(pair) for side in (~F.col("newer"), F.col("newer")))
    rows = rows.withColumn("_found", F.when(F.col("_open"), F.when(F.col("newer"), old).otherwise(new)))
    return rows.withColumns({
        "matched_by": F.when(F.col("_found").isNotNull(), kind).otherwise(F.col("matched_by")),
        "partner": F.coalesce("_found", "partner"),
    })


def matched_accounts(lines: DataFrame) -> DataFrame:
    """Accounts of a year's annual figures with their ``new_account`` in the next year's files.

    Annual figures stand in the files twice: under the codes of their own year,
    and a year later, for comparison, under the codes of that year.  Accounts
    match by description and amount, then by description, then by amount unless
    it is 0; each has one match at most.  Windows hold the accounts of one
    statement of a company, which are brought together once.
    """
    year_end = (F.month("amount_to") == 12) & (F.dayofmonth("amount_to") == 31)
    newer = F.col("period_end") == F.add_months("amount_to", 12)
    rows = (lines.where(year_end & (newer | (F.col("period_end") == F.col("amount_to"))))
            .groupBy(*STATEMENT, F.col("amount_to").alias("year_end"), "account", newer.alias("newer"))
            .agg(F.max(F.struct("amount", "description")).alias("_line"))
            .select(*STATEMENT, "year_end", "account", "newer", "_line.amount", normalize_names(F.col("_line.description")).alias("name"),
                    F.lit(None).cast("struct<account:string,amount:bigint>").alias("partner"), F.lit(None).cast("string").alias("matched_by"))
            .repartition(*STATEMENT, "year_end"))
    any_amount = F.lit(True)
    for same, kind, usable in ((["name", "amount"], "both", any_amount), (["name"], "description", any_amount), (["amount"], "amount", F.col("amount") != 0)):
        rows = _pair(rows, same, kind, usable)
    return rows.where(~F.col("newer") & F.col("partner").isNotNull()).select(
        *STATEMENT, "year_end", F.col("account").alias("old_account"), F.col("partner.account").alias("new_account"),
        F.col("amount").alias("old_amount"), F.col("partner.amount").alias("new_amount"), "matched_by")


def moved_accounts(lines: DataFrame) -> DataFrame:
    """``matched_accounts`` whose code changed."""
    return matched_accounts(lines).where("old_account <> new_account")


def account_history(lines: DataFrame) -> DataFrame:
    """Annual amount of each account, with the latest account that it leads to over all changes of its code.

    ``last_year_end`` and ``last_account`` are equal for all rows of a series.  Each
    round doubles the years that a row looks ahead, so a few rounds reach the end
    of any series; each is checkpointed, so the session needs a checkpoint folder.
    """
    day = F.col("amount_to")
    rows = (lines.where((day == F.col("period_end")) & (F.month(day) == 12) & (F.dayofmonth(day) == 31))
            .groupBy(*STATEMENT, day.alias("year_end"), "account").agg(F.max("amount").alias("amount")))
    at = [*STATEMENT, "year_end", "account"]
    steps = matched_accounts(lines).select(
        *STATEMENT, "year_end", F.col("old_account").alias("account"), F.add_months("year_end", 12).alias("to_year"), F.col("new_account").alias("to_account"))
    there = rows.select(*STATEMENT, F.col("year_end").alias("to_year"), F.col("account").alias("to_account"))
    ahead = steps.join(there, [*STATEMENT, "to_year", "to_account"], "left_semi")
    seen = (rows.join(ahead, at, "left")
            .withColumns({"to_account": F.coalesce("to_account", "account"), "to_year": F.coalesce("to_year", "year_end")}).checkpoint())
    years = seen.agg(F.max(F.year("year_end")) - F.min(F.year("year_end"))).first()[0] or 0
    for _ in range(years.bit_length()):
        further = seen.select(*STATEMENT, F.col("year_end").alias("to_year"), F.col("account").alias("to_account"),
                              F.col("to_year").alias("_year"), F.col("to_account").alias("_account"))
        seen = seen.join(further, [*STATEMENT, "to_year", "to_account"]).select(
            *at, "amount", F.col("_year").alias("to_year"), F.col("_account").alias("to_account")).checkpoint()
    return seen.select(*at, "amount", F.col("to_year").alias("last_year_end"), F.col("to_account").alias("last_account"))
