"""Url rules against a test of every rule on every page."""

from __future__ import annotations

import itertools
import random

from tillroll.llm import url_rules

RULES = "host string, path string, verdict string"


def split(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    return host, rest[end:].split("?")[0].split("#")[0]


def expected(url: str | None, rules: list[tuple]) -> tuple:
    host, path = split(url)
    fits = [(len(h + (p or "")), h + (p or ""), v) for h, p, v in rules if h and v and host and ("." + host).endswith("." + h) and path.startswith(p or "")]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_every_page_gets_its_longest_rule(spark):
    random.seed(1)
    hosts = ["org", "a.org", "b.a.org", "com", "Xa.com", "a.com", "example.org", "é.org", "", "org.", "1.2.3.4:80"]
    paths = ["", "/", "/a", "/a/", "/a/b", "/ab?x=/a", "?q", "#f", "/é/\n", "//"]
    urls = [None, "", "mailto:x", "://", "http://a.org://b"] + [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)]
    urls += ["https://a.org/hot"] * 200
    rules = [(h, p, random.choice(["allow", "block"])) for h, p in itertools.product(hosts[:8], ["/", "/a", "/a/b"]) if h == h.lower()]
    rules = random.sample(rules, 14) + [("a.org", None, "block"), ("", "/", "block"), (None, "/", "block"), ("com", "/a", None)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(None, urls[9], "x"), (3, urls[12], "x")], "page_id long, url string, rule string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, RULES)).collect()
    assert len(got) == len(urls) + 2
    by_id = {i: u for i, u in enumerate(urls)}
    for r in got:
        options = [expected(by_id.get(r.page_id, urls[9]), rules)] + ([expected(urls[12], rules)] if r.page_id == 3 else [])
        assert tuple(r[1:]) in options, r


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    none = spark.createDataFrame([], RULES)
    assert [tuple(r) for r in url_rules.judge_urls(pages, none).collect()] == [(1, "a.org", "/", None, "allow")]
    assert url_rules.judge_urls(pages.limit(0), none).count() == 0
