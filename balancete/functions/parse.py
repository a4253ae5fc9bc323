"""Parsing of page texts and urls into typed values.

Every parser returns null for text it cannot read instead of raising, so one bad
cell never fails a job running with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first submission time: day/month/year hour:minute:second, one or two digits each.
_SUBMISSION_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"

# Whole-word 'Mil' (thousands) in a unit; 'Milhões' does not match.
_THOUSANDS = r"\bMil\b"


def doc_id_from_url(url: Column) -> Column:
    """The integer right after 'Documento=' in a filing url; null when absent or over 64 bits."""
    return F.regexp_extract(url, r"Documento=([0-9]+)", 1).try_cast("bigint")


def split_part(text: Column, index: int) -> Column:
    """Part ``index`` (1-based, negative counts from the end) of text split on ' - '."""
    return F.try_element_at(F.split(text, " - "), F.lit(index))


def parse_period_end(text: Column) -> Column:
    """Period end from header text: 'yyyy' is 31 December, else day-month-year digits.

    '2010' gives 2010-12-31, '30/06/2011' gives 2011-06-30 and '31/02/2011' gives null.
    """
    text = F.trim(text)
    digits = F.regexp_replace(text, r"\p{Punct}", "")
    return F.when(F.length(text) == 4, F.try_to_date(F.concat(F.lit("3112"), text), "ddMMyyyy")).otherwise(
        F.when(digits.rlike(r"^[0-9]{8}$"), F.try_to_date(digits, "ddMMyyyy"))
    )


def parse_submission_time(text: Column) -> Column:
    """Day-first 'd/M/yyyy H:m:s' text as a zone-less timestamp; null when unreadable."""
    text = F.trim(text)
    part = [F.regexp_extract(text, _SUBMISSION_TIME, i).try_cast("int") for i in range(1, 7)]
    day, month, year, hour, minute, second = part
    return F.when(
        text.rlike(_SUBMISSION_TIME),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def parse_statement_value(text: Column) -> Column:
    """Statement cell: dots are thousands separators; blank is 0; anything else not integral is null."""
    cleaned = F.replace(F.trim(text), F.lit("."), F.lit(""))
    return F.when(cleaned == "", F.lit(0).cast("bigint")).otherwise(cleaned.try_cast("bigint"))


def parse_share_count(text: Column) -> Column:
    """Share-count cell: dots and commas deleted, then an integer; blank or bad text is null."""
    cleaned = F.translate(F.trim(text), ".,", "")
    return F.when(cleaned != "", cleaned.try_cast("bigint"))


def extract_unit(title: Column) -> Column:
    """Text inside the first pair of parentheses of a title, else 'UNIDADE'."""
    return F.when(title.rlike(r"\([^)]*\)"), F.regexp_extract(title, r"\(([^)]*)\)", 1)).otherwise(F.lit("UNIDADE"))


def reported_in_thousands(unit: Column) -> Column:
    """True when the unit says thousands ('Mil' as a whole word, case-sensitive)."""
    return unit.rlike(_THOUSANDS)


def scale_units(amount: Column, unit: Column) -> tuple[Column, Column]:
    """(amount, unit) scaled to units when reported in thousands, else unchanged; null when it gets too large."""
    thousands = F.coalesce(reported_in_thousands(unit), F.lit(False))
    return (
        F.when(thousands, F.try_multiply(amount, F.lit(1000))).otherwise(amount),
        F.when(thousands, F.lit("UNIDADE")).otherwise(unit),
    )
