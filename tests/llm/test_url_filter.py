"""Address rules and vocabulary on addresses written for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from armature.llm import url_filter
from armature.llm.url_filter import Rule

RULES = [Rule("allow", "org"), Rule("block", "shop.org", "/es/"), Rule("block", "shop.org", "/en/1"), Rule("block", "com", "/de/")]

ADDRESSES = [
    # address, host, path, rule, verdict
    ("https://www.Shop.org/es/7?x=1#top", "www.shop.org", "/es/7", "shop.org/es/", "block"),
    ("https://shop.org/en/12", "shop.org", "/en/12", "shop.org/en/1", "block"),
    ("https://shop.org/en/2", "shop.org", "/en/2", "org/", "allow"),
    ("https://myshop.org/es/7", "myshop.org", "/es/7", "org/", "allow"),
    ("https://casino.org/", "casino.org", "/", "org/", "allow"),
    ("https://shop.org", "shop.org", "", None, "allow"),
    ("https://shop.org?es/", "shop.org", "", None, "allow"),
    ("https://a.com/DE/1", "a.com", "/DE/1", None, "allow"),
    ("https://a.com/de/1", "a.com", "/de/1", "com/de/", "block"),
    ("http://Casino-win.net/x", "casino-win.net", "/x", None, "block"),
    ("http://news.net/a#casino", "news.net", "/a", None, "allow"),
    ("http://casinos.net/", "casinos.net", "/", None, "allow"),
    ("http://free.net/free/FREE", "free.net", "/free/FREE", None, "allow"),
    ("http://free.net/pills", "free.net", "/pills", None, "block"),
    ("//a.com/de/1", "", "", None, "allow"),
    ("x://y://a.com/de/", "y:", "//a.com/de/", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://" + "a." * 30_000 + "com/de/" + "b" * 100_000, "a." * 30_000 + "com", "/de/" + "b" * 100_000, "com/de/", "block"),
]


def test_rules_then_vocabulary_decide(spark):
    rows = [(i, a[0], "x", "y") for i, a in enumerate(ADDRESSES * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string")
    found = pages.select("page_id", url_filter.judge(F.col("url"), RULES).alias("v")).select("page_id", "v.host", "v.path", "v.rule", "v.verdict")
    assert {r["page_id"]: tuple(r)[1:] for r in found.collect()} == {i: a[1:] for i, a in enumerate(ADDRESSES * 2)}
    assert pages.limit(0).select(url_filter.judge(F.col("url"), RULES)).count() == 0


@pytest.mark.parametrize("text", ["casinoxxx", "xxx", "a-xxx.b", "xxx1", "éxxx", "sexx-x", "free bets, bet", "", "winner win"])
def test_terms_equal_a_search_one_by_one(text):
    padded = f" {text} "
    alone = {
        term
        for term in url_filter.VOCABULARY
        for i in range(1, len(padded) - len(term))
        if padded.startswith(term, i) and not padded[i - 1].isalpha() and not padded[i + len(term)].isalpha()
    }
    assert url_filter.bounded_terms(url_filter.automaton(url_filter.VOCABULARY), text) == sorted(alone)


def test_without_vocabulary_or_rules_all_is_allowed(spark):
    pages = spark.createDataFrame([("http://casino.com/",)], "url string")
    assert pages.select(url_filter.judge(F.col("url"), (), {})["verdict"]).first()[0] == "allow"
