"""URL rules by hand-worked cases, and decisions carried over to aliases."""

from stockweave.llm.urls import judge_urls

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def judged(spark, pages, links=None, rules=RULES):
    table = spark.createDataFrame([(i, u, h, "clash") for i, (u, h) in enumerate(pages)], "page_id int, url string, html string, host string")
    edges = links and spark.createDataFrame(links, "a string, b string")
    return {r.page_id: tuple(r)[1:] for r in judge_urls(table, rules, edges).collect()}


def test_longest_rule_decides(spark):
    got = judged(spark, [("http://Example.COM/en/1?x#y", None), ("https://www.example.com/en/1", ""), ("x://a.example.com/fr", None),
                         ("http://myexample.com", None), ("http://a.NET/es/", None), (None, None), ("no url", "x"), ("http://com/", None)])
    assert got == {0: ("example.com", "/en/1", "example.com/en/", "block"), 1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
                   2: ("a.example.com", "/fr", "com/", "allow"), 3: ("myexample.com", "", None, "allow"), 4: ("a.net", "/es/", "net/es/", "block"),
                   5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("com", "/", "com/", "allow")}


def test_blocks_reach_aliases_and_explicit_allows_win(spark):
    # Made-up pages whose links name each other.
    canonical = '<head><link rel="canonical" href="{}"></head>'.format
    pages = [("https://a.org/x", canonical("http://spam.net/es/1")),   # canonical link to a blocked page
             ("http://www.a.org/x/?utm_source=f#top", ""),             # redirects to the page above
             ("https://b.org/y", canonical("http://good.com/1")),      # linked to an allowed and, below, a blocked page
             ("https://c.org/z", "<meta http-equiv='refresh' content='0; url=/moved'>"),
             ("https://c.org/moved", None), ("https://d.org/", None)]
    got = judged(spark, pages, links=[("https://b.org/y", "http://spam.net/es/2"), ("https://c.org/moved", "http://spam.net/es/3")])
    assert {i: v[3] for i, v in got.items()} == {0: "block", 1: "block", 2: "allow", 3: "block", 4: "block", 5: "allow"}


def test_empty_table(spark):
    assert judged(spark, []) == {}
