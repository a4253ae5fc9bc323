"""Display formats: Brazilian number and date notation, lookup links and hierarchy labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_number_br(value: Column, decimals: int = 0) -> Column:
    """Number with '.' for thousands and ',' for decimals: 1234567.891 -> '1.234.567,89'."""
    return F.translate(F.format_number(value, decimals), ",.", ".,")


def format_date_br(day: Column) -> Column:
    """Date as dd/MM/yyyy."""
    return F.date_format(day, "dd/MM/yyyy")


def tax_digits(tax_id: Column) -> Column:
    """Tax id with every non-digit removed; null stays null."""
    return F.regexp_replace(tax_id, r"[^0-9]", "")


def search_query(name: Column) -> Column:
    """Search text for investor-relations pages: 'RI+' and the name with '+' for spaces."""
    return F.concat(F.lit("RI+"), F.replace(name, F.lit(" "), F.lit("+")))


def hierarchy_path(*levels: Column) -> Column:
    """Non-null levels joined with ' - '; empty when the deepest level is unset."""
    return F.when(levels[-1].isNull(), F.lit("")).otherwise(F.concat_ws(" - ", *levels))
