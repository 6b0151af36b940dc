"""URL verdicts against trying every rule on every URL."""

from __future__ import annotations

import re

from liftlens.llm.queries import URL_RULES
from liftlens.llm.url_filter import UrlRule, judge_urls


def parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    tail = rest[cut:]
    end = min([tail.find(c) for c in "?#" if c in tail], default=len(tail))
    return "".join(c.lower() if c.isascii() else c for c in rest[:cut]), tail[:end]


def pattern_fits(pattern, target):
    """The registered patterns are a plain part or a whole word anywhere in the address."""
    part = pattern.strip("*").lower()
    return part.strip("^") in re.findall("[a-z0-9]+", target) if part.startswith("^") else part in target


def expected(url):
    host, path = parts(url)
    fits = []
    for rule in URL_RULES:
        own, _, prefix = rule.pattern.partition("/")
        if not rule.glob and (host == own or host.endswith("." + own)) and path.startswith("/" + prefix):
            fits.append((len(rule.pattern), rule.pattern, rule.verdict))
    return (host, path, max(fits)[1], max(fits)[2]) if fits else (host, path, None, None)


def compare(pages):
    rows = judge_urls(pages, URL_RULES).collect()
    assert len(rows) == pages.count()
    for r in rows:
        host, path, rule, verdict = expected(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        junk = any(rule_.glob and pattern_fits(rule_.pattern, (host + path).lower()) for rule_ in URL_RULES)
        assert r.verdict == (verdict if rule else "block" if junk else "allow")
    return {r.page_id: r for r in rows}


def test_landed_pages(spark, data_root):
    found = compare(spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").select("page_id", "url"))
    assert any(r.pattern for r in found.values())


def test_odd_urls(spark):
    urls = [None, "", "no scheme/org/", "http://ORG/", "http://org", "http://notorg/x", "http://a.example.org/en/17", "http://example.org/ES/", "http://example.org/es/?u=://b.com/de/",
            "https://x.com/de/1#top", "https://x.com\n/de/", "http://a.com?x=/de/", "http://big-casino.example.net/a", "x" * 100_000 + "://y.org/", "http://É.org/ü", "http://example.org/es/?u=://b.com/de/",
            "http://a.net/Online/POKER", "http://a.net/pokers", "http://poker", "http://a.net/x\n/cgi-bin/y", "http://a.net/wp-LOGIN.php"]
    found = compare(spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, word string, verdict string"))
    assert found[12].verdict == "block" and found[12].pattern and found[0].verdict == "allow"
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), URL_RULES).count() == 0


def test_literals_stand_whole_in_every_match():
    assert UrlRule("example.org/en/1", "block").literals() == ["en", "example", "org"]
    assert UrlRule("*casino-win.*", "block", glob=True).literals() == ["win"]
    assert UrlRule("*casino*", "block", glob=True).literals() == []
    assert UrlRule("*^casino^*", "block", glob=True).literals() == ["casino"]
