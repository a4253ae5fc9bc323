"""Url rules, and blocks that links spread to other addresses.  All urls and pages are made up."""

from __future__ import annotations

import pytest

from balancete.llm.groups import connected_components
from balancete.llm.urls import judge_urls, page_links

RULES = [("org/", "allow"), ("bad.org/es/", "block"), ("com/de/", "block"), ("spam.net/", "block"), ("spam.net/fine", "allow")]


def _judge(spark, urls, links=()):
    pages = spark.createDataFrame([(i, u, "x", "x") for i, u in enumerate(urls)], "page_id long, url string, host string, address string")
    edges = spark.createDataFrame(list(links), "url string, target string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES, edges).collect()}


def test_longest_rule_decides(spark):
    got = _judge(spark, ["http://A.Bad.ORG/es/1?q=/de/#x", "https://bad.org/en", "http://notbad.org/es/", "x://org", "https://x.com/de/1",
                         "https://x.com/dev", "http://spam.net/fine/1", "http://spam.net/", None, "no address", "http://É.com?/de/", ""])
    assert got == {
        0: ("a.bad.org", "/es/1", "bad.org/es/", "block"), 1: ("bad.org", "/en", "org/", "allow"),
        2: ("notbad.org", "/es/", "org/", "allow"), 3: ("org", "", None, "allow"), 4: ("x.com", "/de/1", "com/de/", "block"),
        5: ("x.com", "/dev", None, "allow"), 6: ("spam.net", "/fine/1", "spam.net/fine", "allow"),
        7: ("spam.net", "/", "spam.net/", "block"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"),
        10: ("É.com", "", None, "allow"), 11: ("", "", None, "allow")}


def test_blocks_spread_over_links_unless_a_member_is_allowed(spark):
    chain = [(f"http://c{i}.net/", f"http://c{i + 1}.net/#top") for i in range(20)]
    hub = [(f"http://h{i}.net/", "http://hub.net/") for i in range(300)]
    links = [*chain, ("http://c20.net", "http://spam.net/x"), *hub, ("http://hub.net/", "http://x.com/de/1"),
             ("http://a.net/1", "http://spam.net/2"), ("http://a.net/1", "http://good.org/"), ("http://b.net/", None), (None, None)]
    urls = ["https://www.c0.net/", "http://c7.net", "http://h9.net/", "http://h9.net/", "http://a.net/1", "http://b.net/", "http://free.net/",
            "http://x.com/de", "http://good.org/"]
    assert [v[3] for _, v in sorted(_judge(spark, urls, links).items())] == [
        "block", "block", "block", "block", "allow", "allow", "allow", "allow", "allow"]
    # a closing slash makes no other address, so a page takes the block of its own spelling
    assert _judge(spark, ["http://x.com/de", "http://x.com/de/"])[0][3] == "block"


def test_links_that_pages_declare(spark):
    base = "https://a.net/x/y.html?p=1"
    pages = spark.createDataFrame([
        (base, '<head><LINK href="http://b.net/1?a=1&amp;b=2" data-x rel="canonical"><link rel=stylesheet href="/s.css"></head>'),
        (base, "<link rel='canonical' href='/z'/><link rel=canonical href=//c.net/q/>"),
        (base, '<meta http-equiv="Refresh" content="0; url=next.html"><meta name="x" content="0; url=no">'),
        (base, '<link rel="canonical" href="javascript:go()"><link rel="canonical" href=""> canonical'),
        (None, None), (base, ""), (base, "text " * 100_000 + "canonical"),
    ], "url string, html string")
    assert sorted(r.target for r in page_links(pages).collect()) == [
        "http://a.net/x/next.html", "http://a.net/z", "http://b.net/1?a=1&b=2", "http://c.net/q"]


def test_no_pages(spark):
    assert _judge(spark, []) == {}


def test_unfinished_groups_are_no_result(spark):
    chain = spark.range(200).selectExpr("id as a", "id + 1 as b")
    assert connected_components(chain).select("component").distinct().count() == 1
    with pytest.raises(RuntimeError):
        connected_components(chain, max_rounds=2)
