"""Rules that reach a page by its redirects and canonical links.  All addresses are made up."""

from __future__ import annotations

from urllib.parse import urljoin

from effectlab.llm import url_rules

CANONICAL = '<link rel="canonical" href="{}">'
REFRESH = '<meta http-equiv="refresh" content="0; url={}">'


def verdicts(spark, pages, rules):
    table = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    return [r["verdict"] for r in url_rules.judge_urls(table, rules).orderBy("page_id").collect()]


def test_rules_hold_for_targets_that_are_no_pages(spark):
    pages = [("http://a.net/1", CANONICAL.format("http://www.bad.com/x.html")), ("http://a.net/2", REFRESH.format("http://bad.com/y")),
             ("http://a.net/3", CANONICAL.format("http://fine.com/x"))]
    assert verdicts(spark, pages, [url_rules.Rule("block", "bad.com/")]) == ["block", "block", "allow"]


def test_an_address_inside_a_query_or_path_is_no_alias(spark):
    pages = [("http://share.net/go?u=http://shop.com/de/x", None), ("http://share.net/http://shop.com/de/x", None)]
    assert verdicts(spark, pages, [url_rules.Rule("block", "com/de/")]) == ["allow", "allow"]


def test_links_are_read_from_their_page(spark):
    pages = ["http://a.net", "https://a.net/", "http://a.net/x/y?q=/1/2#f", "http://a.net/x/y/"]
    links = ["/en/1", "//b.org/p", "z", "z/", "./z", "../z", "../../../z", "/a/./b/../c", "a/..", ".", "..", "?p=1", "#top",
             "go?u=http://c.com/../d", "HTTP://b.org/y", "http://b.org", "/a//b/.c"]
    table = spark.createDataFrame([(p, link) for p in pages for link in links], "page string, link string")
    for r in table.withColumn("to", url_rules.link_target(table["link"], table["page"])).collect():
        assert r["to"].lower() == urljoin(r["page"], r["link"]).lower(), r


def test_rules_reach_pages_by_links_without_a_scheme_or_host(spark):
    pages = [("http://a.net/old/1", CANONICAL.format("/en/1")), ("http://a.net/old/2", REFRESH.format("../en/2")),
             ("http://b.net/3", CANONICAL.format("//a.net/en/3")), ("http://a.net/old/4", CANONICAL.format("/fr/4"))]
    assert verdicts(spark, pages, [url_rules.Rule("block", "a.net/en/")]) == ["block", "block", "block", "allow"]
