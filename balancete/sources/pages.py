"""Typed rows from landed HTML pages.

Pages are parsed with native regular-expression and array functions, one page
per row, so extraction runs inside the scan stage with no shuffle and no Python.
Tables are split on their opening ``<tr>`` / ``<td>`` tags, which tolerates
missing closing tags; class names are matched as whole tokens, so
``card-title`` never matches ``card-title2``.  A page that cannot be read gives
no rows and, where the job keeps one, a reject row with the reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions import (
    collapse_spaces,
    decode_entities,
    doc_id_from_url,
    expand_listing_tier,
    extract_unit,
    normalize_names,
    parse_period_end,
    parse_share_count,
    parse_statement_value,
    parse_submission_time,
    scale_units,
    split_part,
    strip_legal_status,
)
from balancete.operators.common import broadcast_if_small
from balancete.schemas import EQUITY_CHANGES_PREFIX, LINE_COLUMNS, SHARE_ACCOUNTS
from balancete.sources.tables import scan_table

# Span ids of a filing header page, in the order they appear.
HEADER_SPANS = [
    "lblNomeCompanhia", "lblNomeDRI", "lblDescricaoCategoria", "lblAuditor", "lblResponsavelTecnico",
    "lblProtocolo", "lblDataDocumento", "lblDataEnvio", "lblMotivoCancelamentoReapresentacao",
]
STATEMENT_TABLE_ID = "ctl00_cphPopUp_tbDados"
STATEMENT_TITLE_ID = "TituloTabelaSemBorda"
CAPITAL_DIV_ID = "UltimaTabela"
# Capital table rows (zero-based) holding common, preferred, and each in treasury.
CAPITAL_ROWS = [2, 3, 6, 7]
CAPITAL_MIN_ROWS, CAPITAL_MIN_COLS = 8, 2


# ---------------------------------------------------------------- text helpers

_PARTING_TAG = r"(?i)</?(?:br|hr|p|div|h[1-6]|ul|ol|li|dl|dt|dd|table|thead|tbody|tfoot|tr|td|th|section|article|pre)\b[^>]*>"


def element_text(inner: Column) -> Column:
    """Visible text of an HTML fragment: tags removed, entities decoded, spaces collapsed.

    Line breaks and block elements part words; inline elements such as ``<b>`` do not.
    """
    parted = F.regexp_replace(inner, _PARTING_TAG, " ")
    return collapse_spaces(decode_entities(F.regexp_replace(parted, r"<[^>]*>", "")))


def _by_id_pattern(tag: str, element_id: str) -> str:
    return rf"(?is)<{tag}\b[^>]*\bid\s*=\s*[\"']{element_id}[\"'][^>]*>(.*?)</{tag}\s*>"


def _by_class_pattern(tag: str, class_name: str) -> str:
    return rf"(?is)<{tag}\b[^>]*\bclass\s*=\s*[\"'](?:[^\"']*\s)?{class_name}(?:\s[^\"']*)?[\"'][^>]*>(.*?)</{tag}\s*>"


def _present(html: Column, pattern: str) -> Column:
    return F.coalesce(html.rlike(pattern), F.lit(False))


def _extract(html: Column, pattern: str) -> Column:
    """First capture of ``pattern`` in ``html``, null when it does not occur (one regex pass)."""
    return F.try_element_at(F.regexp_extract_all(html, F.lit(pattern), 1), F.lit(1))


def computed_once(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` through a one-row generator so later filters cannot inline (and repeat) them.

    Without the generator the optimizer pushes filters on derived columns below
    the projection and evaluates the whole parsing expression again.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*keep, F.inline(F.array(row)))


# ---------------------------------------------------------------- tables

# Slice length meaning "to the end": more elements than any row or cell array holds, and small
# enough that start + length cannot overflow an int in the interpreted slice.
_REST = 1 << 30


def _table_inner(html: Column, opening: str) -> Column:
    """Inner markup of the first table whose opening tag matches ``opening`` (null if none)."""
    return _extract(html, rf"(?is){opening}(.*?)(?:</table\s*>|$)")


def _after_first(parts: Column) -> Column:
    return F.slice(parts, 2, F.lit(_REST))


def raw_rows(inner: Column) -> Column:
    """Markup of each row of a table, split on opening row tags (text before the first row dropped)."""
    return _after_first(F.split(inner, r"(?i)<tr\b[^>]*>"))


def raw_cells(row: Column) -> Column:
    """Markup of each cell of a row, split on opening cell tags (missing closing tags are fine)."""
    return _after_first(F.split(row, r"(?i)<t[dh]\b[^>]*>"))


def table_rows(inner: Column) -> Column:
    """Array of rows, each an array of raw cell markup; ``cell_text`` turns a cell into text.

    Cells stay raw so that only the cells a job reads are cleaned.
    """
    return F.transform(raw_rows(inner), raw_cells)


def cell_text(cells: Column | str, index: int) -> Column:
    """Visible text of the 1-based ``index``-th cell of an array of raw cells (null if absent)."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    return element_text(F.try_element_at(cells, F.lit(index)))


def table_cell_text(rows: Column | str, row: int, col: int) -> Column:
    """Visible text of cell (``row``, ``col``), both 1-based, of a ``table_rows`` array."""
    rows = F.col(rows) if isinstance(rows, str) else rows
    return cell_text(F.try_element_at(rows, F.lit(row)), col)


def exploded_rows(df: DataFrame, keep: list[str], inner: Column) -> DataFrame:
    """One row per table row: ``keep`` columns, ``row_pos`` (0-based) and ``_cells`` (raw cell markup).

    The outer explode keeps the optimizer from adding a ``size(...) > 0`` filter
    that would inline and repeat the table split; pages without a table give a
    null row that is dropped here.
    """
    rows = df.select(*keep, F.posexplode_outer(raw_rows(inner)).alias("row_pos", "_row"))
    return rows.where(F.col("row_pos").isNotNull()).select(*keep, "row_pos", raw_cells(F.col("_row")).alias("_cells"))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the input has fewer partitions than cores.

    Parsing is CPU-bound per page; a landed table stored as a few large row
    groups would otherwise be parsed by a few tasks.  A table that already
    comes in enough partitions is left as it is, so no shuffle is added at scale.
    Meant for plain scans: asking a join for its partitions would run it.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def scan_pages(spark: SparkSession, root: str, name: str = "raw_pages") -> DataFrame:
    """A landed table of pages, spread for parsing; filters on it still reach the scan."""
    return spread(scan_table(spark, root, name))


def _of_kind(pages: DataFrame, *kinds: str) -> DataFrame:
    return pages.where(F.col("kind").isin(*kinds))


def statement_pages(pages: DataFrame) -> DataFrame:
    return _of_kind(pages, "statement")


def capital_pages(pages: DataFrame) -> DataFrame:
    return _of_kind(pages, "capital")


def header_pages(pages: DataFrame) -> DataFrame:
    return _of_kind(pages, "header")


def listing_pages(pages: DataFrame) -> DataFrame:
    return _of_kind(pages, "listing")


def extract_html_table(pages: DataFrame) -> DataFrame:
    """One row per cell of the first table of each statement and capital page."""
    pages = _of_kind(pages, "statement", "capital")
    rows = exploded_rows(pages, ["url", "scope", "statement"], _table_inner(F.col("html"), r"<table\b[^>]*>"))
    cells = rows.select("url", "scope", "statement", "row_pos", F.posexplode("_cells").alias("cell_pos", "_cell"))
    return cells.select("url", "scope", "statement", "row_pos", "cell_pos", element_text(F.col("_cell")).alias("text"))


def _statement_rows(pages: DataFrame) -> DataFrame:
    """Rows of each statement page's data table with the page's unit: url, scope, statement, _unit, row_pos, _cells.

    ``_cells`` holds raw cell markup; read a cell with ``cell_text``.
    """
    title = element_text(_extract(F.col("html"), _by_id_pattern("span", STATEMENT_TITLE_ID)))
    inner = _table_inner(F.col("html"), rf"<table\b[^>]*\bid\s*=\s*[\"']{STATEMENT_TABLE_ID}[\"'][^>]*>")
    with_unit = statement_pages(pages).select("url", "scope", "statement", "html", extract_unit(title).alias("_unit"))
    return exploded_rows(with_unit, ["url", "scope", "statement", "_unit"], inner)


def _capital_tables(pages: DataFrame) -> DataFrame:
    inner = _table_inner(
        F.col("html"), rf"<div\b[^>]*\bid\s*=\s*[\"']{CAPITAL_DIV_ID}[\"'][^>]*>.*?<table\b[^>]*>"
    )
    return capital_pages(pages).select("url", table_rows(inner).alias("_rows"))


def without_equity_changes(pages: DataFrame) -> DataFrame:
    """Statement pages other than statements of changes in equity (null statements stay)."""
    is_equity = F.coalesce(F.col("statement").startswith(EQUITY_CHANGES_PREFIX), F.lit(False))
    return pages.where(~((F.col("kind") == "statement") & is_equity))


def exclude_statements(pages: DataFrame, prefix: str = "Demonstração das Mutações do Patrimônio Líquido") -> DataFrame:
    """url, scope and statement of each statement page not starting with ``prefix``."""
    keep = ~F.coalesce(F.col("statement").startswith(prefix), F.lit(False))
    return statement_pages(pages).where(keep).select("url", "scope", "statement")


def page_units(pages: DataFrame) -> DataFrame:
    """Unit of each statement page (from its title) and capital page (cell 0,0, upper-cased)."""
    title = element_text(_extract(F.col("html"), _by_id_pattern("span", STATEMENT_TITLE_ID)))
    stmt = statement_pages(pages).select("url", "kind", "scope", "statement", extract_unit(title).alias("unit"))
    cap = _capital_tables(pages).select(
        "url", F.lit("capital").alias("kind"), F.lit(None).cast("string").alias("scope"),
        F.lit(None).cast("string").alias("statement"),
        F.upper(extract_unit(table_cell_text("_rows", 1, 1))).alias("unit"),
    )
    return stmt.unionByName(cap)


def localized_integers(pages: DataFrame) -> DataFrame:
    """Value cells of statement pages (past the header) and column 1 of capital pages, parsed."""
    statement_values = extract_html_table(statement_pages(pages)).where(
        (F.col("row_pos") > 0) & (F.col("cell_pos") == 2)
    ).withColumn("kind", F.lit("statement"))
    capital_values = extract_html_table(capital_pages(pages)).where(F.col("cell_pos") == 1).withColumn(
        "kind", F.lit("capital")
    )
    return statement_values.select(
        "url", "kind", "scope", "statement", "row_pos", "text", parse_statement_value(F.col("text")).alias("value")
    ).unionByName(capital_values.select(
        "url", "kind", "scope", "statement", "row_pos", "text", parse_share_count(F.col("text")).alias("value")
    ))


def scaled_statement_values(pages: DataFrame) -> DataFrame:
    """Each statement line's value scaled to units when the page reports thousands."""
    rows = _statement_rows(pages).where(F.col("row_pos") > 0)
    value = parse_statement_value(cell_text("_cells", 3))
    amount, unit = scale_units(value, F.col("_unit"))
    return rows.select("url", "scope", "statement", "row_pos", amount.alias("amount"), unit.alias("unit"))


def cast_cells(pages: DataFrame) -> DataFrame:
    """Statement rows past the header: account text as is, amount as an integer or null."""
    rows = _statement_rows(pages).where(F.col("row_pos") > 0)
    amount = F.replace(F.trim(cell_text("_cells", 3)), F.lit("."), F.lit("")).try_cast("bigint")
    return rows.select(
        doc_id_from_url(F.col("url")).alias("doc_id"), "scope", "statement", "row_pos",
        cell_text("_cells", 1).alias("account"), amount.alias("amount"),
    )


# ---------------------------------------------------------------- filings and lines

def filing_by_url(filings: DataFrame) -> DataFrame:
    """One (url, company, period_end) per filing url; repeated register rows are copies.

    The register is broadcast when its checked size allows, so extracted lines
    are tagged where they are parsed, without a shuffle.
    """
    return broadcast_if_small(filings.select("url", "company", "period_end").dropDuplicates(["url"]))


def tag_provenance(pages: DataFrame, filings: DataFrame) -> DataFrame:
    """Statement-page rows past the header stamped with their filing's company and period."""
    rows = _statement_rows(pages).where(F.col("row_pos") > 0).select("url", "statement", "scope", "row_pos")
    return rows.join(filing_by_url(filings), "url").select("company", "period_end", "url", "statement", "scope", "row_pos")


def statement_line_candidates(pages: DataFrame) -> DataFrame:
    """Three-cell rows of statement pages (equity changes skipped) with parse status."""
    rows = _statement_rows(without_equity_changes(pages)).where((F.col("row_pos") > 0) & (F.size("_cells") == 3))
    raw_value = cell_text("_cells", 3)
    value = parse_statement_value(raw_value)
    amount, unit = scale_units(value, F.col("_unit"))
    return rows.select(
        "url", "scope", "statement", "row_pos",
        cell_text("_cells", 1).alias("account"),
        cell_text("_cells", 2).alias("description"),
        raw_value.alias("raw_value"), amount.alias("amount"), unit.alias("unit"),
    )


# Columns of an extracted line before it is tagged with its filing's company and period.
UNTAGGED_LINE_COLUMNS = ["url", "account", "description", "amount", "unit", "statement", "scope"]


def _tagged(lines: DataFrame, filings: DataFrame) -> DataFrame:
    """Lines (without company and period) tagged with their filing; lines of unknown urls drop out."""
    return lines.join(filing_by_url(filings), "url").select(*LINE_COLUMNS)


def _good_lines(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.col("amount").isNotNull()).select(*UNTAGGED_LINE_COLUMNS)


def parsed_statement_lines(candidates: DataFrame, filings: DataFrame) -> DataFrame:
    """Lines of ``statement_line_candidates`` output that parsed, tagged with their filing."""
    return _tagged(_good_lines(candidates), filings)


def line_rejects(candidates: DataFrame) -> DataFrame:
    """Lines of ``statement_line_candidates`` output whose value is not an integer, with the reason."""
    bad = candidates.where(F.col("amount").isNull())
    return bad.select("url", "scope", "statement", "row_pos", "account", "raw_value",
                      F.lit("bad_value").alias("reason"))


def extract_statement_lines(pages: DataFrame, filings: DataFrame) -> DataFrame:
    """Account lines of every statement page, scaled to units; lines that do not parse are left out."""
    return parsed_statement_lines(statement_line_candidates(pages), filings)


def statement_line_rejects(pages: DataFrame) -> DataFrame:
    """Statement lines whose value is not an integer, with the reason."""
    return line_rejects(statement_line_candidates(pages))


def share_lines(pages: DataFrame) -> DataFrame:
    """Four share-count lines per capital page, not yet tagged with the filing."""
    tables = _capital_tables(pages)
    ok = (F.size("_rows") >= CAPITAL_MIN_ROWS) & (
        F.aggregate(F.transform("_rows", lambda r: F.size(r)), F.lit(0), lambda a, b: F.greatest(a, b)) >= CAPITAL_MIN_COLS
    )
    unit = F.upper(extract_unit(table_cell_text("_rows", 1, 1)))
    shares = F.array(*[
        F.struct(
            F.lit(code).alias("account"), F.lit(description).alias("description"),
            parse_share_count(table_cell_text("_rows", row + 1, 2)).alias("amount"),
            F.lit(statement).alias("statement"), F.lit(scope).alias("scope"),
        )
        for (code, description, statement, scope), row in zip(SHARE_ACCOUNTS, CAPITAL_ROWS)
    ])
    return tables.where(ok).select("url", unit.alias("unit"), F.inline(shares)).select(*UNTAGGED_LINE_COLUMNS)


def extract_share_capital(pages: DataFrame, filings: DataFrame) -> DataFrame:
    """Four share-count lines per capital page (amounts as reported, unit upper-cased)."""
    return _tagged(share_lines(pages), filings)


def unparsed_pages(pages: DataFrame, candidates: DataFrame) -> DataFrame:
    """Statement and capital pages that yield no line, with the reason.

    A statement page (equity changes aside) whose table gives no parseable line
    is 'no_lines'; a capital page without a usable share table is
    'short_table'.  Statement pages are matched against ``candidates`` (the
    parsed rows), so their HTML is not parsed again.
    """
    keys = ["url", "scope", "statement"]
    parsed = _good_lines(candidates).select(*keys).distinct()
    statements = without_equity_changes(statement_pages(pages)).select(*keys)
    same = [statements[k].eqNullSafe(parsed[k]) for k in keys]
    empty_statements = statements.join(parsed, same[0] & same[1] & same[2], "left_anti").select(
        *keys, F.lit("statement").alias("kind"), F.lit("no_lines").alias("reason"))
    shares = share_lines(pages).select("url").distinct()
    empty_capital = capital_pages(pages).select(*keys).join(shares, "url", "left_anti").select(
        *keys, F.lit("capital").alias("kind"), F.lit("short_table").alias("reason"))
    return empty_statements.unionByName(empty_capital)


def assemble_filing_lines(pages: DataFrame, filings: DataFrame) -> DataFrame:
    """All lines of every landed filing: share counts plus every statement but equity changes.

    Both kinds of lines are unioned before they meet the register, so the
    register is checked and joined once.
    """
    return filing_lines(pages, statement_line_candidates(pages), filings)


def filing_lines(pages: DataFrame, candidates: DataFrame, filings: DataFrame) -> DataFrame:
    """Share lines of ``pages`` plus the parsed lines of ``candidates``, tagged with one register join."""
    return _tagged(share_lines(pages).unionByName(_good_lines(candidates)), filings)


def recheck_lines(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """Differences between the lines that landed pages give and the loaded lines of the same urls.

    One row per url, scope, statement and account that one side lacks
    ('not_loaded', 'not_on_page') or whose amounts differ ('different').  Of
    repeats the largest amount counts.  Both sides meet in one aggregation.
    """
    key = ["url", "scope", "statement", "account"]
    on_page = share_lines(pages).unionByName(_good_lines(statement_line_candidates(pages)))
    loaded = lines.join(broadcast_if_small(pages.select("url").distinct()), "url", "left_semi")
    sides = on_page.select(*key, F.col("amount").alias("page_amount")).unionByName(
        loaded.select(*key, F.col("amount").alias("loaded_amount")), allowMissingColumns=True)
    both = sides.where(F.col("account").isNotNull()).groupBy(*key).agg(
        F.max("page_amount").alias("page_amount"), F.max("loaded_amount").alias("loaded_amount"))
    page, stored = F.col("page_amount"), F.col("loaded_amount")
    problem = F.when(page.isNull(), "not_on_page").when(stored.isNull(), "not_loaded").otherwise("different")
    return both.where(~page.eqNullSafe(stored)).withColumn("problem", problem)


# ---------------------------------------------------------------- headers

def header_spans(pages: DataFrame, keep: Sequence[str] = ("url",)) -> DataFrame:
    """Columns ``keep`` of header pages with one text column per span (null when the span is absent)."""
    fragments = F.array(*[_extract(F.col("html"), _by_id_pattern("span", span)) for span in HEADER_SPANS])
    texts = computed_once(header_pages(pages), list(keep), {"_texts": F.transform(fragments, element_text)})
    return texts.select(*keep, *[F.get("_texts", F.lit(i)).alias(span) for i, span in enumerate(HEADER_SPANS)],
                        (~F.exists("_texts", F.isnull)).alias("_all_spans"))


def split_header_fields(pages: DataFrame) -> DataFrame:
    """Raw header fields split on ' - ': type, period text, version, officer, role and auditor.

    One row per header page; one without any of the spans has only its url.
    """
    spans = header_spans(pages)
    cat, dri, aud = F.col("lblDescricaoCategoria"), F.col("lblNomeDRI"), F.col("lblAuditor")
    return spans.select(
        "url",
        F.trim(split_part(cat, 1)).alias("doc_type_text"),
        F.trim(split_part(cat, 2)).alias("period_text"),
        F.trim(split_part(cat, -1)).alias("version"),
        F.trim(split_part(dri, 1)).alias("officer_name"),
        F.trim(split_part(dri, -1)).alias("officer_role"),
        F.trim(split_part(aud, 1)).alias("auditor"),
    )


def parsed_periods(pages: DataFrame) -> DataFrame:
    fields = split_header_fields(pages)
    return fields.select("url", "period_text", parse_period_end(F.col("period_text")).alias("period_end"))


def parsed_submission_times(pages: DataFrame) -> DataFrame:
    spans = header_spans(pages)
    text = F.trim(F.col("lblDataEnvio"))
    return spans.select("url", text.alias("submitted_text"), parse_submission_time(text).alias("submitted_at"))


def header_rows(pages: DataFrame, keep: Sequence[str] = ("url",)) -> DataFrame:
    """Every header page with its parsed register columns and a reject reason (null when fine)."""
    spans = header_spans(pages, keep)
    cat = F.col("lblDescricaoCategoria")
    parsed = computed_once(spans, [*keep, "_all_spans"], {
        "doc_id": doc_id_from_url(F.col("url")),
        "company": strip_legal_status(normalize_names(F.col("lblNomeCompanhia"))),
        "period_end": parse_period_end(split_part(cat, 2)),
        "version": F.trim(split_part(cat, -1)),
        "officer": normalize_names(split_part(F.col("lblNomeDRI"), 1)),
        "officer_role": normalize_names(split_part(F.col("lblNomeDRI"), -1)),
        "doc_type": normalize_names(split_part(cat, 1)),
        "auditor": normalize_names(split_part(F.col("lblAuditor"), 1)),
        "audit_partner": normalize_names(F.col("lblResponsavelTecnico")),
        "restatement_reason": normalize_names(F.col("lblMotivoCancelamentoReapresentacao")),
        "protocol": normalize_names(F.col("lblProtocolo")),
        "submitted_at": parse_submission_time(F.col("lblDataEnvio")),
    })
    reason = (
        F.when(~F.col("_all_spans"), "missing_span")
        .when(F.col("submitted_at").isNull(), "bad_time")
        .when(F.col("period_end").isNull(), "bad_period")
    )
    return parsed.withColumn("reason", reason)


HEADER_COLUMNS = ["doc_id", "company", "period_end", "version", "officer", "officer_role", "doc_type", "auditor",
                  "audit_partner", "restatement_reason", "protocol", "submitted_at", "url"]


def accepted_headers(rows: DataFrame) -> DataFrame:
    """Register rows of ``header_rows`` output: every span and a valid time (null period kept)."""
    return rows.where(F.col("reason").isNull() | (F.col("reason") == "bad_period")).select(*HEADER_COLUMNS)


def header_rejects(rows: DataFrame) -> DataFrame:
    """Pages of ``header_rows`` output that cannot become complete register rows, with the reason."""
    return rows.where(F.col("reason").isNotNull()).select("url", "reason")


def extract_filing_headers(pages: DataFrame) -> DataFrame:
    """One register row per header page with every span and a valid time (null period kept)."""
    return accepted_headers(header_rows(pages))


def page_rejects(pages: DataFrame) -> DataFrame:
    """Header pages that cannot become complete register rows, with the reason."""
    return header_rejects(header_rows(pages))


# ---------------------------------------------------------------- listings

_CARD = r"(?is)<div\b[^>]*\bclass\s*=\s*[\"'](?:[^\"']*\s)?card-body(?:\s[^\"']*)?[\"'][^>]*>(.*?)</div\s*>"
_TICKER = _by_class_pattern("h5", "card-title2")
_NAME = _by_class_pattern("p", "card-title")
_TRADING = _by_class_pattern("p", "card-text")
_TIER = _by_class_pattern("p", "card-nome")


def extract_listing_cards(pages: DataFrame) -> DataFrame:
    """Distinct (ticker, company_name, trading_name, listing_tier) of every complete listing card."""
    cards = listing_pages(pages).select(F.explode(F.regexp_extract_all(F.col("html"), F.lit(_CARD), 1)).alias("card"))
    card = F.col("card")
    complete = _present(card, _TICKER) & _present(card, _NAME) & _present(card, _TRADING) & _present(card, _TIER)

    def text(pattern: str) -> Column:
        return element_text(F.regexp_extract(card, pattern, 1))

    return cards.where(complete).select(
        text(_TICKER).alias("ticker"),
        normalize_names(text(_NAME)).alias("company_name"),
        normalize_names(text(_TRADING)).alias("trading_name"),
        expand_listing_tier(normalize_names(text(_TIER))).alias("listing_tier"),
    ).distinct()
