"""Url verdicts against plain string handling, and decisions passed on to aliases.  All urls are made up."""

import os

import pytest

from postmart.llm.url_rules import ALLOW, BLOCK, RULES, Rule, judge, run_url_rules
from tests.helpers import spark_rows


def _judged(url):
    _, found, rest = (url or "").partition("://")
    before = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:before]) if found else ""
    path = rest[before:].partition("?")[0].partition("#")[0] if found else ""
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_on_all_pages(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    urls = {r.page_id: r.url for r in spark.read.parquet(os.path.join(tables, "pages.parquet")).collect()}
    rows = spark_rows(run_url_rules(spark, tables))
    assert len(rows) == len(urls)
    for page_id, host, path, rule, verdict in rows:
        want = _judged(urls[page_id])
        assert (host, path, rule) == want[:3]
        assert verdict == (want[3] or ALLOW)


POLICY = (Rule(BLOCK, "bad.test", "/"), Rule(ALLOW, "good.test", "/"))


def _page(page_id, url, html=""):
    return page_id, url, html, "x"


def _verdicts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    return sorted((r.page_id or 0, r.verdict) for r in judge(pages, POLICY).collect())


def test_decisions_reach_aliases_of_aliases(spark):
    canonical = '<head><LINK class=x rel="canonical" href="{}"></head>'
    refresh = "<meta http-equiv='refresh' content='0; url={}'>"
    assert _verdicts(spark, [
        _page(1, "http://a.test/one", canonical.format("https://b.test/one")),
        _page(2, "http://b.test/one/?utm_source=feed#top", refresh.format("http://BAD.test/two")),
        _page(3, "https://www.b.test/one"),
        _page(4, "http://b.test/other"),
        _page(5, "http://c.test/x", canonical.format("http://bad.test/x")),
        _page(6, "http://c.test/x/", canonical.format("//good.test/x")),
        _page(7, "http://good.test/y", canonical.format("http://bad.test/y")),
        _page(8, "http://d.test/f/page", canonical.format("/f/main?a=1&amp;b=2")),
        _page(9, "http://d.test/f/main?a=1&b=2", refresh.format("http://bad.test/")),
        _page(10, "http://bad.test"),
    ]) == [(1, BLOCK), (2, BLOCK), (3, BLOCK), (4, ALLOW), (5, ALLOW), (6, ALLOW), (7, ALLOW), (8, BLOCK), (9, BLOCK), (10, ALLOW)]


def test_a_page_that_very_many_name_as_canonical(spark):
    link = '<link rel=canonical href="http://hub.test/">'
    rows = [_page(n, f"http://h{n}.test/p", link) for n in range(500)] + [_page(500, "http://bad.test/p", link)]
    assert {verdict for _, verdict in _verdicts(spark, rows)} == {BLOCK}


def test_odd_urls(spark):
    rows = [_page(1, None), _page(2, ""), _page(3, "bad.test/"), _page(None, "http://bad.test/"), _page(4, "http://bad.test/" + "x" * 100_000),
            _page(4, "http://bad.test/"), _page(4, "http://bad.test/"), (5, "http:///x", None, None), _page(6, "x://y.bad.test/?a://b")]
    assert _verdicts(spark, rows) == [(0, BLOCK), (1, ALLOW), (2, ALLOW), (3, ALLOW), (4, BLOCK), (4, BLOCK), (4, BLOCK), (5, ALLOW), (6, BLOCK)]
    assert _verdicts(spark, []) == []
