"""Extraction from landed HTML pages: hand-written messy pages and a render-and-extract round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from balancete.schemas import FILINGS, RAW_PAGES
from balancete.sources import pages as P

URL = "https://filings.example.org/doc?Documento={}&tipo=1"

# All pages below are made up for the tests.


def _header(doc_id, name="Açúcar &amp; Álcool  S.A. - Em Liquidação Extrajudicial", category="Informações Trimestrais - 30/06/2011 - V2",
            sent="9/5/2011 16:57:49", drop=None):
    spans = {
        "lblNomeCompanhia": name, "lblNomeDRI": "Carla Queiroz - Diretoria", "lblDescricaoCategoria": category,
        "lblAuditor": "Quadrante Auditores - 12.345.678/0001-29", "lblResponsavelTecnico": "Nádia Rangel",
        "lblProtocolo": "001206ITR03", "lblDataDocumento": "30/06/2011", "lblDataEnvio": sent,
        "lblMotivoCancelamentoReapresentacao": "",
    }
    body = "".join(f'<tr><td><span id="{k}" class="lbl">{v}</span><br></td></tr>\n' for k, v in spans.items() if k != drop)
    return (URL.format(doc_id), "header", None, None, f"<html><body><table>{body}</table></body></html>")


def test_header_pages_and_rejects(spark):
    pages = spark.createDataFrame([
        _header(1), _header(2, drop="lblAuditor"), _header(3, sent="data indisponível"),
        _header(4, category="Formulário de Referência - 31/02/2012 - V1"),
        _header(5, category="Formulário Cadastral - 2010 - V1", name="Norte-Sul&nbsp;S/A"),
        (URL.format(6), "header", None, None, "<html><body><div class='erro'>Documento não encontrado.</div></body></html>"),
    ], RAW_PAGES)
    rows = {r.doc_id: r for r in P.extract_filing_headers(pages).collect()}
    assert set(rows) == {1, 4, 5}
    one = rows[1]
    assert one.company == "ACUCAR ALCOOL SA"
    assert (one.doc_type, one.period_end, one.version) == ("INFORMACOES TRIMESTRAIS", dt.date(2011, 6, 30), "V2")
    assert (one.officer, one.officer_role, one.auditor) == ("CARLA QUEIROZ", "DIRETORIA", "QUADRANTE AUDITORES")
    assert one.submitted_at == dt.datetime(2011, 5, 9, 16, 57, 49)
    assert one.restatement_reason == ""
    assert rows[4].period_end is None
    assert (rows[5].company, rows[5].period_end) == ("NORTESUL SA", dt.date(2010, 12, 31))
    rejects = {r.url: r.reason for r in P.page_rejects(pages).collect()}
    assert rejects == {URL.format(2): "missing_span", URL.format(3): "bad_time", URL.format(4): "bad_period",
                       URL.format(6): "missing_span"}


def _filing(doc_id, company="ALFA SA", period=dt.date(2020, 3, 31)):
    return (doc_id, company, period, "V1", "", "", "INFORMACOES TRIMESTRAIS", "", "", "", "", None, URL.format(doc_id))


def _statement_page(doc_id, scope, statement, unit, rows):
    body = "".join(f"<tr><td>{a}</td><td>{d}</td><td>{v}</td></tr>\n" for a, d, v in rows)
    html = (f'<html><body><span id="TituloTabelaSemBorda">{statement} ({unit})</span>'
            f'<table id="ctl00_cphPopUp_tbDados"><tr><td>Conta</td><td>Descrição</td><td>Valor</td></tr>\n{body}</table></body></html>')
    return (URL.format(doc_id), "statement", scope, statement, html)


def test_statement_round_trip(spark):
    source = [("1", "Ativo Total", 1571827000), ("1.01", "Ativo Circulante", -628730000), ("1.10", "Outros", 0)]
    rendered = [(a, d, f"{v // 1000:,}".replace(",", ".")) for a, d, v in source]
    pages = spark.createDataFrame([
        _statement_page(7, "DFs Individuais", "Balanço Patrimonial Ativo", "Reais Mil", rendered),
        _statement_page(7, "DFs Consolidadas", "Demonstração das Mutações do Patrimônio Líquido", "Reais Mil", rendered),
    ], RAW_PAGES)
    filings = spark.createDataFrame([_filing(7), _filing(7)], FILINGS)
    got = sorted((r.account, r.description, r.amount, r.unit, r.scope) for r in P.extract_statement_lines(pages, filings).collect())
    assert got == sorted((a, d, v, "UNIDADE", "DFs Individuais") for a, d, v in source)


def test_messy_statement_lines(spark):
    rows = [("3.01", "Receita e&#47;ou Serviços", "1.234,5"), ("3.02", "  Custo  ", ""), ("3.03", "Lucro", "-1.234.567"),
            ("3.04", "Sem valor", None)]
    html_rows = "".join(
        f"<tr><td>{a}</td><td>{d}</td>" + (f"<td>{v}</td>" if v is not None else "") + "</tr>" for a, d, v in rows
    )
    html = ('<html><body><span id="TituloTabelaSemBorda">Demonstração do Resultado (Reais Milhões)</span>'
            f'<table id="ctl00_cphPopUp_tbDados"><tr><td>Conta</td><td>Descrição</td><td>Valor</td></tr>{html_rows}</table>')
    pages = spark.createDataFrame([(URL.format(8), "statement", "DFs Individuais", "Demonstração do Resultado", html),
                                   (URL.format(8), "statement", "DFs Consolidadas", "Demonstração do Resultado",
                                    "<html><body><p>Erro ao carregar a demonstração.</p></body></html>")], RAW_PAGES)
    filings = spark.createDataFrame([_filing(8)], FILINGS)
    got = {r.account: (r.description, r.amount, r.unit) for r in P.extract_statement_lines(pages, filings).collect()}
    assert got == {"3.02": ("Custo", 0, "Reais Milhões"), "3.03": ("Lucro", -1234567, "Reais Milhões")}
    rejects = [(r.account, r.raw_value, r.reason) for r in P.statement_line_rejects(pages).collect()]
    assert rejects == [("3.01", "1.234,5", "bad_value")]


def _capital_page(doc_id, values, title="Número de Ações (Mil)"):
    labels = ["Do Capital Integralizado", "Ordinárias", "Preferenciais", "Total", "Em Tesouraria", "Ordinárias",
              "Preferenciais", "Total"]
    body = "".join(f"<tr><td>{lab}</td><td>{val}</td></tr>" for lab, val in zip(labels, values))
    return (URL.format(doc_id), "capital", None, None,
            f'<html><body><div id="UltimaTabela"><table><tr><td>{title}</td><td>Último</td></tr>{body}</table></div></body></html>')


def test_share_capital(spark):
    pages = spark.createDataFrame([
        _capital_page(9, ["", "471.548", "314.365", "785.913", "", "7.859", "bad", "12.574"]),
        _capital_page(10, ["", "1", "2", "3"]),
    ], RAW_PAGES)
    filings = spark.createDataFrame([_filing(9), _filing(10)], FILINGS)
    got = {r.account: (r.description, r.amount, r.unit, r.statement, r.scope)
           for r in P.extract_share_capital(pages, filings).collect()}
    assert got == {
        "0.01.01": ("Ações ON", 471548, "MIL", "Ações", "Ações ON"),
        "0.01.02": ("Ações PN", 314365, "MIL", "Ações", "Ações PN"),
        "0.02.01": ("Ações ON em Tesouraria", 7859, "MIL", "Ações em Tesouraria", "Ações ON"),
        "0.02.02": ("Ações PN em Tesouraria", None, "MIL", "Ações em Tesouraria", "Ações PN"),
    }


def test_listing_cards(spark):
    cards = (
        '<div class="card-body"><h5 class="card-title2">ABCD</h5><p class="card-title">Beta &amp; Filhos S.A.</p>'
        '<p class="card-text">BETA</p><p class="card-nome">NM</p></div>'
        '<div class="card-body"><h5 class="card-title2">ABCD</h5><p class="card-title">Beta &amp; Filhos S.A.</p>'
        '<p class="card-text">BETA</p><p class="card-nome">NM</p></div>'
        '<div class="card-body"><h5 class="card-title2">EFGH</h5><p class="card-title2">No name</p>'
        '<p class="card-text">X</p><p class="card-nome">N1</p></div>'
        '<div class="card-body extra"><h5 class="card-title2"> IJKL </h5><p class="card-title">Gama S/A<br></p>'
        '<p class="card-text">GAMA</p><p class="card-nome">Tradicional</p></div>'
    )
    pages = spark.createDataFrame([("https://listings.example.org/p1", "listing", None, None, f"<html><body>{cards}</body></html>")],
                                  RAW_PAGES)
    got = sorted(tuple(r) for r in P.extract_listing_cards(pages).collect())
    assert got == [("ABCD", "BETA FILHOS SA", "BETA", "CIA NOVO MERCADO"), ("IJKL", "GAMA SA", "GAMA", "TRADICIONAL")]


def test_html_table_cells(spark):
    html = "<table><tr><td>a</td><td> b &nbsp;c </td></tr><tr><td>d<td>e</tr></table>"
    pages = spark.createDataFrame([(URL.format(11), "statement", "S", "T", html),
                                   (URL.format(12), "statement", "S", "T", "<p>no table</p>")], RAW_PAGES)
    got = sorted((r.row_pos, r.cell_pos, r.text) for r in P.extract_html_table(pages).collect())
    assert got == [(0, 0, "a"), (0, 1, "b c"), (1, 0, "d"), (1, 1, "e")]


def test_unparsed_pages(spark):
    good = [("1", "Ativo Total", "1.000")]
    bad_only = [("1", "Ativo Total", "1.000,5")]
    pages = spark.createDataFrame([
        _statement_page(20, "DFs Individuais", "Balanço Patrimonial Ativo", "Reais Mil", good),
        _statement_page(20, "DFs Consolidadas", "Balanço Patrimonial Ativo", "Reais Mil", bad_only),
        (URL.format(20), "statement", "DFs Individuais", "Demonstração do Resultado",
         "<html><body><p>Erro ao carregar a demonstração.</p></body></html>"),
        _statement_page(20, "DFs Individuais", "Demonstração das Mutações do Patrimônio Líquido", "Reais Mil", []),
        _capital_page(20, ["", "1", "2", "3", "", "4", "5", "6"]),
        _capital_page(21, ["", "1", "2"]),
    ], RAW_PAGES)
    got = sorted(tuple(r) for r in P.unparsed_pages(pages, P.statement_line_candidates(pages)).collect())
    assert got == [
        (URL.format(20), "DFs Consolidadas", "Balanço Patrimonial Ativo", "statement", "no_lines"),
        (URL.format(20), "DFs Individuais", "Demonstração do Resultado", "statement", "no_lines"),
        (URL.format(21), None, None, "capital", "short_table"),
    ]


def test_text_of_inline_tags_and_named_entities(spark):
    rows = [("<b>1</b>.234", "1.234"), ("A&ccedil;&uacute;car<br>S.A.", "Açúcar S.A."), ("a &amp;lt; &unknown; &frac12;", "a &lt; &unknown; ½")]
    df = spark.createDataFrame(rows, "html string, expected string")
    assert [r.text for r in df.select(P.element_text(F.col("html")).alias("text")).collect()] == [e for _, e in rows]
