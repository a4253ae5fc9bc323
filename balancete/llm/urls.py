"""Decide which urls may enter a corpus, with DataFrame operations only.

Rules name a host and the start of a path.  A page can be reached under several
addresses, so that a rule alone is easily evaded: pages name their canonical
address or redirect to it.  Such links connect addresses into groups, and a block
of one address holds for its whole group, unless a rule allows a member.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions import decode_entities
from balancete.llm.groups import connected_components
from balancete.llm.storage import stored

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
_HREF = r"""\bhref\s*=\s*(["']?)\s*(.*?)\s*\1(?=\s|/?>)"""
_CANONICAL = rf"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?[^"'>]*\bcanonical\b)[^>]*?{_HREF}"""
_REFRESH = (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?"""
            r"""\bcontent\s*=\s*(["']?)\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?(.*?)['"]?\s*\1(?=\s|/?>)""")


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, group), F.lit(""))


def url_host(url: Column) -> Column:
    """Host after the first ``://``, with A to Z in lower case; empty for null and for text without ``://``."""
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path of a url, without query and fragment; empty for null and for text without ``://``."""
    return _part(url, 2)


def url_address(url: Column) -> Column:
    """Hash of what tells addresses apart: host without ``www.``, path without closing slashes, and query.

    Null for text that names no host.
    """
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    return F.when(host != "", F.xxhash64(host, F.rtrim(url_path(url), F.lit("/")), _part(url, 3)))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest of ``rules`` that fits, else null.

    A rule is a text like ``example.org/en/`` and its verdict.  It fits its host
    and all subdomains, where the path starts with the rule's.  Of rules of equal
    length one that allows counts, then the first in alphabetical order.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[1] != "allow", r[0]), reverse=True):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``url`` and ``target`` for each canonical link and each redirect that a page declares.

    Relative targets are completed from the page's url.  Null pages and targets
    that are no web address give no row.
    """
    url, html, target = F.col(url_col), F.col(html_col), F.col("target")
    declared = F.flatten(F.array(*[F.regexp_extract_all(html, F.lit(tag), F.lit(2)) for tag in (_CANONICAL, _REFRESH)]))
    links = (pages.where(html.rlike(r"(?i)canonical|http-equiv")).select(url.alias("url"), F.explode(declared).alias("target"))
             .withColumn("target", decode_entities(target)).where(target != ""))
    site = F.concat(F.lit("http://"), url_host(F.col("url")))
    folder = F.regexp_replace(url_path(F.col("url")), r"[^/]*$", "")
    full = (F.when(target.rlike(r"(?i)^https?://"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(~target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.concat(site, F.when(folder == "", "/").otherwise(folder), target)))
    return links.select("url", full.alias("target")).where(target.isNotNull())


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], links: DataFrame, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """The id, ``host``, ``path``, ``rule`` and ``verdict`` of each row of ``pages``.

    The longest rule that fits decides (see ``matching_rule``).  Where none fits,
    the group of the address decides: addresses connected by ``links`` (``url``,
    ``target``), over any number of steps.  A group is blocked if a rule blocks a
    member and none allows one; linked addresses count whether or not they are
    in ``pages``.  All other pages are allowed, also those with a null or
    unreadable url.  Each row is judged by itself, so repeated rows stay.  Other
    columns of ``pages`` play no part.
    """
    links = stored(links.select("url", "target"), "page-links")

    def judged(url: Column) -> list[Column]:
        return [url_address(url).alias("address"), matching_rule(url_host(url), url_path(url), rules).alias("found")]

    url = F.col(url_col)
    rows = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"), *judged(url))
    ends = links.select(F.explode(F.array("url", "target")).alias("url")).select(*judged(F.col("url")))
    decided = rows.select("address", "found").union(ends).where("found is not null and address is not null")

    edges = links.select(url_address(F.col("url")).alias("a"), url_address(F.col("target")).alias("b")).dropna()
    members = connected_components(edges).withColumnRenamed("id", "address")
    verdicts = decided.groupBy("address").agg(F.min("found.verdict").alias("verdict"))  # 'allow' before 'block'
    groups = (verdicts.join(members, "address", "left").groupBy(F.coalesce("component", "address").alias("component"))
              .agg(F.min("verdict").alias("verdict")).where("verdict = 'block'").select("component"))
    linked = members.join(groups, "component").select("address")
    blocked = linked.union(groups).distinct().withColumn("blocked", F.lit(True))

    verdict = F.coalesce("found.verdict", F.when(F.col("blocked"), "block").otherwise("allow"))
    return rows.join(blocked, "address", "left").select(id_col, "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
