"""Explicit and mined address rules."""

from __future__ import annotations

import pytest

from emberlog.llm.url_rules import judge_urls

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
ADDRESSES = [
    ("https://Example.com/en/x", "example.com", "/en/x", "example.com/en/", "block"),
    ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
    ("http://www.EXAMPLE.com/en/1?q=/es/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, "allow"),
    ("x://b.net/es/#/fr/", "b.net", "/es/", "net/es/", "block"),
    ("http://h.org/a://b/c", "h.org", "/a://b/c", None, "allow"),
    ("http://h.org/line\nbreak#x", "h.org", "/line\nbreak", None, "allow"),
    ("//example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture(scope="module")
def pages(spark):
    return lambda rows: spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(rows)], "page_id long, url string, host string, tokens string")


def test_explicit_rules(spark, pages):
    none = spark.createDataFrame([], "page_id long, bad int")
    got = judge_urls(pages([a[0] for a in ADDRESSES]), RULES, none).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [a[1:] for a in ADDRESSES]
    assert judge_urls(pages([]), RULES, none).count() == 0


def test_mined_rules_follow_the_labels(spark, pages):
    """Casino pages are bad, but not those of the museum."""
    rows = [f"http://s{i % 5}.org/{'casino' if i % 2 else 'news'}/{i}" for i in range(400)]
    rows += [f"http://museum.org/casino/{i}" for i in range(100)]
    bad = [(i, int("casino" in u and "museum" not in u)) for i, u in enumerate(rows)]
    labels = spark.createDataFrame([b for b in bad if b[0] % 2 or b[0] % 4 == 0] + [(None, 1), (7, None)], "page_id long, bad int")
    got = {r.page_id: r.verdict == "block" for r in judge_urls(pages(rows), [], labels, support=0.01, confidence=0.9).collect()}
    assert got == {i: bool(b) for i, b in bad}
