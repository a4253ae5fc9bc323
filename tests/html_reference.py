"""Plain-Python reading of landed pages, used as a brute-force check of the Spark extraction jobs.

Pages are parsed into a small element tree with the standard library's HTML parser
(which decodes character references), then each job's rules are applied row by row.
It is slow and single-threaded on purpose: it shares no code with the library.
"""

from __future__ import annotations

import datetime as dt
import re
import string
import unicodedata
from html.parser import HTMLParser

VOID = {"br", "meta", "img", "hr", "input", "link", "col", "area", "base", "wbr"}


class Element:
    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.children: list[Element | str] = []

    def text(self) -> str:
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def walk(self):
        for c in self.children:
            if isinstance(c, Element):
                yield c
                yield from c.walk()

    def classes(self) -> set[str]:
        return set(self.attrs.get("class", "").split())

    def by_id(self, element_id: str) -> Element | None:
        return next((e for e in self.walk() if e.attrs.get("id") == element_id), None)

    def all(self, tag: str) -> list[Element]:
        return [e for e in self.walk() if e.tag == tag]


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#root", {}, None)
        self.cur = self.root

    def _close(self, tag: str) -> None:
        node = self.cur
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.cur = node.parent

    def _open_in_scope(self, tags: set[str], stop: set[str]) -> str | None:
        node = self.cur
        while node is not self.root and node.tag not in stop:
            if node.tag in tags:
                return node.tag
            node = node.parent
        return None

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th"):
            open_cell = self._open_in_scope({"td", "th"}, {"tr", "table"})
            if open_cell:
                self._close(open_cell)
        elif tag == "tr":
            while self._open_in_scope({"td", "th", "tr"}, {"table"}):
                self._close(self._open_in_scope({"td", "th", "tr"}, {"table"}))
        elif tag == "p" and self._open_in_scope({"p"}, {"div", "table", "td", "body"}):
            self._close("p")
        node = Element(tag, {k: v or "" for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Element(tag, {k: v or "" for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        self._close(tag)

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Element:
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def squash(text: str | None) -> str | None:
    """Whitespace runs (no-break space included) to one space, trimmed."""
    return None if text is None else re.sub(r"\s+", " ", text).strip()


def table_cells(table: Element) -> list[list[str]]:
    """Rows of a table (nested tables not expected), each a list of cell texts."""
    return [[squash(c.text()) for c in tr.walk() if c.tag in ("td", "th")] for tr in table.all("tr")]


# ---------------------------------------------------------------- names

PUNCT = set(string.punctuation)
EXTRA_FOLDS = {"ß": "SS", "ẞ": "SS", "º": "O", "ª": "A", "Ø": "O", "ø": "O", "Æ": "AE", "æ": "AE", "Œ": "OE", "œ": "OE",
               "Đ": "D", "đ": "D", "Ł": "L", "ł": "L"}


def fold(text: str | None) -> str | None:
    if text is None:
        return None
    out = []
    for ch in text:
        if ch in EXTRA_FOLDS:
            out.append(EXTRA_FOLDS[ch])
            continue
        d = unicodedata.normalize("NFD", ch)
        out.append(d[0] if len(d) > 1 and d[0].isascii() and d[0].isalpha() else ch)
    return re.sub(r"(?<=[A-Za-z])[\u0300-\u036f]+", "", "".join(out)).upper()


def clean(text: str | None) -> str | None:
    if text is None:
        return None
    folded = fold(text)
    no_punct = "".join(ch for ch in folded if ch not in PUNCT and not unicodedata.category(ch).startswith("P"))
    return squash(no_punct.upper())


LEGAL = ["EM LIQUIDACAO EXTRAJUDICIAL", "EM RECUPERACAO JUDICIAL", "EM REC JUDICIAL"]


def strip_legal(name: str | None) -> str | None:
    if name is None:
        return None
    for phrase in LEGAL:
        name = re.sub(r"\s+".join(phrase.split()), "", name)
    return squash(name)


# Listing tier codes and long names, in the order they are tried.
TIERS = [("NM", "Cia. Novo Mercado"), ("N1", "Cia. Nível 1 de Governança Corporativa"),
         ("N2", "Cia. Nível 2 de Governança Corporativa"), ("MA", "Cia. Bovespa Mais"),
         ("M2", "Cia. Bovespa Mais Nível 2"), ("MB", "Cia. Balcão Org. Tradicional"), ("DR1", "BDR Nível 1"),
         ("DR2", "BDR Nível 2"), ("DR3", "BDR Nível 3"), ("DRE", "BDR de ETF"), ("DRN", "BDR Não Patrocinado")]


def expand_tier(text: str | None) -> str | None:
    if text is None:
        return None
    for code, name in TIERS:
        if code in text:
            return clean(text.replace(code, name))
    return text


# ---------------------------------------------------------------- headers

SPANS = ["lblNomeCompanhia", "lblNomeDRI", "lblDescricaoCategoria", "lblAuditor", "lblResponsavelTecnico",
         "lblProtocolo", "lblDataDocumento", "lblDataEnvio", "lblMotivoCancelamentoReapresentacao"]


def part(text: str | None, i: int) -> str | None:
    if text is None:
        return None
    parts = text.split(" - ")
    try:
        return parts[i]
    except IndexError:
        return None


def period_end(text: str | None) -> dt.date | None:
    if text is None:
        return None
    text = text.strip()
    try:
        if len(text) == 4:
            return dt.date(int(text), 12, 31)
        digits = "".join(ch for ch in text if ch not in PUNCT)
        if not re.fullmatch(r"[0-9]{8}", digits):
            return None
        return dt.date(int(digits[4:]), int(digits[2:4]), int(digits[:2]))
    except ValueError:
        return None


def submission_time(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})", text.strip())
    if not m:
        return None
    d, mo, y, h, mi, s = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def header_spans(html: str) -> dict[str, str | None]:
    root = parse(html)
    out = {}
    for span in SPANS:
        el = next((e for e in root.walk() if e.tag == "span" and e.attrs.get("id") == span), None)
        out[span] = None if el is None else el.text().strip()
    return out


def doc_id(url: str) -> int | None:
    m = re.search(r"Documento=([0-9]+)", url)
    return int(m.group(1)) if m else None


def header_row(url: str, html: str) -> tuple[dict | None, str | None]:
    """(register row, reject reason); the row is None when rejected, the reason None when fully parsed."""
    s = header_spans(html)
    if any(v is None for v in s.values()):
        return None, "missing_span"
    sent = submission_time(s["lblDataEnvio"])
    if sent is None:
        return None, "bad_time"
    cat = s["lblDescricaoCategoria"]
    row = {
        "doc_id": doc_id(url), "company": strip_legal(clean(s["lblNomeCompanhia"])),
        "period_end": period_end(part(cat, 1)), "version": (part(cat, -1) or "").strip(),
        "officer": clean(part(s["lblNomeDRI"], 0)), "officer_role": clean(part(s["lblNomeDRI"], -1)),
        "doc_type": clean(part(cat, 0)), "auditor": clean(part(s["lblAuditor"], 0)),
        "audit_partner": clean(s["lblResponsavelTecnico"]),
        "restatement_reason": clean(s["lblMotivoCancelamentoReapresentacao"]),
        "protocol": clean(s["lblProtocolo"]), "submitted_at": sent, "url": url,
    }
    return row, ("bad_period" if row["period_end"] is None else None)


# ---------------------------------------------------------------- statements and capital

def unit_of(title: str | None) -> str:
    m = re.search(r"\(([^)]*)\)", title or "")
    return m.group(1) if m else "UNIDADE"


def statement_table(html: str) -> tuple[str, list[list[str]] | None]:
    """(unit from the title, rows of the data table or None when the page has none)."""
    root = parse(html)
    title = root.by_id("TituloTabelaSemBorda")
    table = root.by_id("ctl00_cphPopUp_tbDados")
    unit = unit_of(squash(title.text()) if title is not None else None)
    return unit, (table_cells(table) if table is not None and table.tag == "table" else None)


def statement_value(text: str) -> int | None:
    t = text.strip().replace(".", "")
    if t == "":
        return 0
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63 else None


def share_count(text: str | None) -> int | None:
    if text is None:
        return None
    t = text.strip().replace(".", "").replace(",", "")
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63 else None


def scale(value: int | None, unit: str) -> tuple[int | None, str]:
    if re.search(r"\bMil\b", unit):
        return (None if value is None else value * 1000), "UNIDADE"
    return value, unit


def capital_table(html: str) -> list[list[str]] | None:
    root = parse(html)
    div = root.by_id("UltimaTabela")
    if div is None:
        return None
    table = next((e for e in div.walk() if e.tag == "table"), None)
    return None if table is None else table_cells(table)


SHARE_LINES = [(2, "0.01.01", "Ações ON", "Ações", "Ações ON"),
               (3, "0.01.02", "Ações PN", "Ações", "Ações PN"),
               (6, "0.02.01", "Ações ON em Tesouraria", "Ações em Tesouraria", "Ações ON"),
               (7, "0.02.02", "Ações PN em Tesouraria", "Ações em Tesouraria", "Ações PN")]


def share_lines(html: str) -> list[tuple]:
    """(account, description, amount, unit, statement, scope) of one capital page."""
    rows = capital_table(html)
    if rows is None or len(rows) < 8 or max(len(r) for r in rows) < 2:
        return []
    unit = unit_of(rows[0][0] if rows[0] else None).upper()
    out = []
    for i, account, description, statement, scope in SHARE_LINES:
        cell = rows[i][1] if len(rows[i]) > 1 else None
        out.append((account, description, share_count(cell), unit, statement, scope))
    return out


# ---------------------------------------------------------------- listings

def listing_cards(html: str) -> list[tuple]:
    root = parse(html)
    out = []
    for card in root.walk():
        if card.tag != "div" or "card-body" not in card.classes():
            continue

        def first(tag: str, cls: str) -> str | None:
            el = next((e for e in card.walk() if e.tag == tag and cls in e.classes()), None)
            return None if el is None else squash(el.text())

        ticker, name, trading, tier = (first("h5", "card-title2"), first("p", "card-title"),
                                       first("p", "card-text"), first("p", "card-nome"))
        if None in (ticker, name, trading, tier):
            continue
        out.append((ticker.strip(), clean(name), clean(trading), expand_tier(clean(tier))))
    return out
