"""Declared schemas of the stored tables and the domain constants they rely on."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DateType(), T.BooleanType()
TS = T.TimestampNTZType()
DBL = T.DoubleType()
ARR = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


FILINGS = _struct(
    ("doc_id", L), ("company", S), ("period_end", D), ("version", S), ("officer", S),
    ("officer_role", S), ("doc_type", S), ("auditor", S), ("audit_partner", S),
    ("restatement_reason", S), ("protocol", S), ("submitted_at", TS), ("url", S),
)

STATEMENT_LINES = _struct(
    ("company", S), ("period_end", D), ("account", S), ("description", S), ("amount", L),
    ("unit", S), ("statement", S), ("scope", S), ("url", S),
)

RAW_PAGES = _struct(("url", S), ("kind", S), ("scope", S), ("statement", S), ("html", S))

PROBE_LOG = _struct(("doc_id", L), ("found", B), ("probed_at", TS))

COMPANIES = _struct(
    ("regulator_code", L), ("company_name", S), ("trading_name", S), ("listing_tier", S),
    ("tickers", ARR), ("isins", ARR), ("tax_id", S), ("site", S), ("sector", S),
    ("subsector", S), ("segment", S), ("activity", S), ("registrar", S),
    ("stock_holders", ARR), ("url", S),
)

TICKERS = _struct(("ticker", S), ("company_name", S), ("trading_name", S), ("listing_tier", S))

TAXONOMY = _struct(("trading_name", S), ("sector", S), ("subsector", S), ("segment", S))

PRICES = _struct(("company", S), ("day", D), ("adj_close", DBL))

YEARLY_FILES = _struct(
    ("regulator_code", L), ("company_name", S), ("downloaded_on", D), ("period_end", D), ("version", L),
    ("scope", S), ("statement", S), ("amount_from", D), ("amount_to", D), ("account", S), ("description", S),
    ("amount", S), ("scale", S),
)

FILER_NAMES = _struct(("name_id", L), ("name", S), ("first_filed", D), ("last_filed", D))

HOLDINGS = _struct(("regulator_code", L), ("holder_id", L), ("holder", S), ("shares", L))

TABLES: dict[str, T.StructType] = {
    "filings": FILINGS,
    "statement_lines": STATEMENT_LINES,
    "balanced_lines": STATEMENT_LINES,
    "raw_pages": RAW_PAGES,
    "loaded_pages": RAW_PAGES,
    "probe_log": PROBE_LOG,
    "companies": COMPANIES,
    "tickers": TICKERS,
    "taxonomy": TAXONOMY,
    "prices": PRICES,
    "yearly_files": YEARLY_FILES,
    "filer_names": FILER_NAMES,
    "holdings": HOLDINGS,
}

LINE_COLUMNS = [f.name for f in STATEMENT_LINES.fields]
FILING_COLUMNS = [f.name for f in FILINGS.fields]

# Document types that carry financial statements: quarterly and annual filings.
FINANCIAL_DOC_TYPES = ["INFORMACOES TRIMESTRAIS", "DEMONSTRACOES FINANCEIRAS PADRONIZADAS"]

# The key of a filing: company name as stored plus the period end.
KEY = ["company", "period_end"]

CONSOLIDATED = "DFs Consolidadas"
INDIVIDUAL = "DFs Individuais"

# Share-count accounts of a filing: code, description, statement and scope.
SHARE_ACCOUNTS = [
    ("0.01.01", "Ações ON", "Ações", "Ações ON"),
    ("0.01.02", "Ações PN", "Ações", "Ações PN"),
    ("0.02.01", "Ações ON em Tesouraria", "Ações em Tesouraria", "Ações ON"),
    ("0.02.02", "Ações PN em Tesouraria", "Ações em Tesouraria", "Ações PN"),
]

# Statements of changes in equity are never parsed into lines.
EQUITY_CHANGES_PREFIX = "Demonstração das Mutações"
