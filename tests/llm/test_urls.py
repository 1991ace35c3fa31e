"""URL verdicts against a plain reading of the rules."""

from __future__ import annotations

import re

from tillcast.llm.urls import RULES, filter_urls, worthless_pages

URLS = [None, "", "org", "http://Example.ORG/es/1?x", "https://example.org", "https://blog.example.org/en/12#a",
        "https://example.org/en/2", "http://a.b.com/de/x", "http://com/fr/", "http://x.com/frx", "http://notorg/",
        "http://org/", "HTTP://U.COM/FR/", "ftp://www.bad.net/page/", "http://bad.net/page?q=1", "http://bad.net/pages",
        "http://é.org/é://x", "http://xcom/de/", "://?://a.org/", "http://example.org/en/1", "http://bad.net/page"]


def expected(url, blocked):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    plain = host.removeprefix("www.") + path.rstrip("/")
    return host, path, None, "block" if host and plain in blocked else "allow"


def test_rules_and_list(spark):
    rules = spark.createDataFrame(RULES + [(None, "/", "block")], "host string, path string, verdict string")
    blocked = spark.createDataFrame([("http://bad.net/page",), (None,), ("nothing",)], "url string")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, rule string")
    got = filter_urls(pages, rules, blocked).collect()
    want = [(i, *expected(u, {"bad.net/page"})) for i, u in enumerate(URLS * 2)]
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got) == want


def test_empty_tables(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    none = spark.createDataFrame([], "url string")
    assert filter_urls(none, rules, none).count() == 0
    one = spark.createDataFrame([("http://a.b/c",)], "url string")
    assert [r.verdict for r in filter_urls(one, rules, none).collect()] == ["allow"]


def test_thin_page_bars_other_spellings_of_its_address(spark):
    full, thin = "<p>" + "word " * 60 + "</p>", "<script>" + "x " * 99 + "</script><nav>home</nav><p>Soon.</p>"
    rows = [(1, "http://a.net/one/", thin), (2, "https://www.a.net/one?ref=x", full), (3, "http://a.net/two", full),
            (4, "http://a.net/none", None), (5, None, thin), (6, "http://best-casino.net/", full)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    got = filter_urls(pages.select("page_id", "url"), rules, worthless_pages(pages)).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {1, 2, 4, 6}
