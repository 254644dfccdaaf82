"""Relative targets of canonical links and refresh redirects; all pages are made up for the tests."""

from gridledger.llm.url_aliases import UrlRule, declared_links, judge_urls

LINK = '<link rel="canonical" href="{}">'


def test_relative_targets(spark):
    page = "http://a.test/x/y/z.html?q=1#top"
    expected = {
        "page.html": "http://a.test/x/y/page.html", "../x": "http://a.test/x/x", "?id=1": "http://a.test/x/y/z.html?id=1",
        "./": "http://a.test/x/y/", "..": "http://a.test/x/", "../../../../g": "http://a.test/g", "/b/../c": "http://a.test/c",
        "//b.test/c": "http://b.test/c", "https://c.test/?u=../d": "https://c.test/?u=../d", "#end": "http://a.test/x/y/z.html?q=1#end",
        "go?to=http://d.test/": "http://a.test/x/y/go?to=http://d.test/", "mailto:someone": None}
    rows = [(f"{page}{i}", LINK.format(target)) for i, target in enumerate(expected)]
    rows += [("http://e.test", LINK.format("f")), ("http://e.test/1", '<base href="/deep/er/">' + LINK.format("../f")),
             ("http://e.test/2/", '<meta http-equiv="refresh" content="0; url=next">'), ("no address", LINK.format("f"))]
    found = {r.url: r.target for r in declared_links(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert [found.get(f"{page}{i}") for i in range(len(expected))] == list(expected.values())
    assert {k: v for k, v in found.items() if "a.test" not in k} == {
        "http://e.test": "http://e.test/f", "http://e.test/1": "http://e.test/deep/f", "http://e.test/2/": "http://e.test/2/next"}


def test_a_block_reaches_relative_aliases(spark):
    rows = [(1, "http://a.test/old/1", LINK.format("../bad/1")), (2, "http://a.test/new", "")]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [UrlRule("a.test", "/bad/", "block")])
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "block", 2: "allow"}
