"""URL filtering by rules, with decisions carried over to aliases.

Rules name a host and a path prefix, such as ``block net/es/``. A rule fits its
host and all subdomains; the longest that fits decides. URLs that no rule fits
take the decision of the pages they are the same as: redirects and canonical
links join URLs into components, and a block anywhere in a component spreads to
its undecided members, unless a rule explicitly allows one of the component.

Links come from the pages (``<link rel=canonical>``, ``<meta refresh>``) and
from redirects that web servers commonly answer with: to https, without ``www.``
or ``m.``, without fragment, tracking parameters or closing slash.

Defined cases: a null url or one without ``://`` has an empty host and path and
no aliases, and is allowed; a null or empty page gives no links; repeated urls
share their verdict; without rules everything is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockweave.llm.components import connected_components
from stockweave.llm.text import ascii_lower

MAX_BROADCAST_RULES = 500_000
_TRACKING = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&#]*&?"
_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def redirect_target(url: Column) -> Column:
    """Where a server that unifies its addresses would send ``url``."""
    rest = F.regexp_replace(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^#]*)", 1), _TRACKING, "")
    rest = F.regexp_replace(F.regexp_replace(rest, r"[?&]+$", ""), r"/+(?=\?|$)", "")
    return F.concat(F.lit("https://"), F.regexp_replace(url_host(url), r"^(?:www|m)\.", ""), rest)


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Edges (a, b) between urls that lead to the same page."""
    url, html = F.col(url_col), F.col(html_col)
    named = F.array(F.regexp_extract(html, _CANONICAL, 1), F.regexp_extract(html, _REFRESH, 1))
    origin = F.regexp_extract(url, r"^((?s:.*?)://[^/?#]*)", 1)
    whole = lambda t: F.when(t.startswith("/") & ~t.startswith("//"), F.concat(origin, t)).otherwise(t)
    targets = F.filter(F.transform(named, whole), lambda t: t.contains("://"))
    known = pages.filter(url.contains("://"))
    found = known.select(url.alias("a"), F.explode(F.concat(F.array(redirect_target(url)), F.coalesce(targets, F.array()))).alias("b"))
    # A link's target is unified as well, so that it meets the page it names.
    return found.unionAll(found.select("b", redirect_target(F.col("b")))).filter("a <> b").distinct()


def with_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``rule`` (host and path as one text) and ``ruling`` (its verdict)
    to rows with host and path. Rules are matched once per host."""
    hosts = urls.select("host").distinct().filter("host <> ''")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = rules.select(F.substring_index("rule", "/", 1).alias("rule_host"),
                        F.struct(F.length("rule").alias("length"), "rule", F.expr("substring(rule, instr(rule, '/'))").alias("prefix"),
                                 "verdict").alias("r"))
    small = rules.limit(MAX_BROADCAST_RULES + 1).count() <= MAX_BROADCAST_RULES
    fitting = (hosts.select("host", F.explode(suffixes).alias("rule_host")).join(F.broadcast(rule) if small else rule, "rule_host")
                    .groupBy("host").agg(F.collect_list("r").alias("rules")))
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["prefix"])))
    return (urls.join(fitting, "host", "left").withColumn("best", best)
                .withColumns({"rule": F.col("best.rule"), "ruling": F.col("best.verdict")}).drop("rules", "best"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], links: DataFrame | None = None, id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, host, path, the rule that fits, and the verdict.

    ``rules`` are (verdict, rule) pairs; ``links`` adds edges (a, b) between
    urls, such as a crawl's redirect log."""
    spark = pages.sparkSession
    table = spark.createDataFrame(rules, "verdict string, rule string")
    edges = page_links(pages, url_col, html_col)
    groups = connected_components(edges if links is None else edges.unionAll(links.select("a", "b")))
    url = F.col("url")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    ruled = with_rules(rows.withColumns({"host": url_host(url), "path": url_path(url)}), table)
    # Rules also speak for aliases that are no page of their own.
    members = with_rules(groups.withColumns({"host": url_host(F.col("node")), "path": url_path(F.col("node"))}), table)
    spread = (members.groupBy("component").agg(F.max(F.col("ruling") == "allow").alias("allowed"), F.max(F.col("ruling") == "block").alias("blocked"))
                     .filter("blocked AND NOT coalesce(allowed, false)").select("component"))
    blocked = groups.join(spread, "component").select(F.col("node").alias("url"), F.lit("block").alias("alias"))
    return (ruled.join(blocked, "url", "left")
                 .select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruling", "alias", F.lit("allow")).alias("verdict")))
