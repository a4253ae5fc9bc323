"""Column-level helpers: every function takes and returns ``pyspark.sql.Column``.

They are pure JVM expressions (no Python UDF), so they stay inside whole-stage
code generation wherever they are used.
"""

from balancete.functions.text import (
    collapse_spaces,
    decode_entities,
    expand_listing_tier,
    fold_accents,
    fold_letters,
    normalize_names,
    strip_legal_status,
)
from balancete.functions.parse import (
    doc_id_from_url,
    extract_unit,
    parse_period_end,
    parse_share_count,
    parse_statement_value,
    parse_submission_time,
    reported_in_thousands,
    scale_units,
    split_part,
)
from balancete.functions.display import format_date_br, format_number_br, hierarchy_path, search_query, tax_digits

__all__ = [
    "collapse_spaces", "decode_entities", "expand_listing_tier", "fold_accents", "fold_letters",
    "normalize_names", "strip_legal_status", "doc_id_from_url", "extract_unit",
    "parse_period_end", "parse_share_count", "parse_statement_value", "parse_submission_time",
    "scale_units", "split_part", "format_date_br", "format_number_br", "hierarchy_path",
    "search_query", "tax_digits", "reported_in_thousands",
]
