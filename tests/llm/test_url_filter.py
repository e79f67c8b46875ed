"""Rules against Python's string functions, and what the trees learn. All addresses are made up for the test."""

import random
import re

import pytest

from shoplake.llm.url_filter import ALLOW, BLOCK, Rule, entropy, judge_urls
from pyspark.sql import functions as F

RULES = [Rule(ALLOW, "com"), Rule(BLOCK, "shop.com", "/en/"), Rule(ALLOW, "www.shop.com", "/en/"), Rule(BLOCK, "net", "/es/")]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = "".join(c.lower() if c < "\x80" else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_the_longest_rule_decides(spark):
    urls = [
        "http://SHOP.com/en/1?q=/es/", "https://www.shop.com/en/", "https://m.www.shop.com/en/x", "http://shop.com/EN/1", "http://shop.com", "http://shop.com?x=/en/",
        "http://myshop.com/en/1", "http://a.net/es/1#top", "http://a.net/esx", "http://net/es/", "ftp://a://b.net/es/", "shop.com/en/", "", None, "://", "http://ÄB.COM/é", "http://a.org/es/\n", "http://a.com:80/en/", "x" * 100_000,
    ]
    pages = spark.createDataFrame(list(enumerate(urls * 2)), "page_id long, url string").selectExpr("*", "1 host", "2 found")
    got = judge_urls(pages, RULES).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        host, path, rule, verdict = plain(urls[r.page_id % len(urls)])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in (ALLOW, BLOCK)


def test_trees_learn_what_labelled_addresses_look_like(spark):
    rng = random.Random(5)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    good = lambda: f"https://{rng.choice(['news', 'blog'])}.site{rng.randrange(9)}.org/{rng.choice(['a', 'b'])}/story-{digits(2)}"
    bad = lambda: f"http://x{digits(6)}.win{rng.randrange(9)}.org/{digits(8)}?id={digits(5)}&ref={digits(4)}"
    labelled = spark.createDataFrame([(f(), b) for _ in range(400) for f, b in ((good, 0), (bad, 1))] + [(None, 0), ("x", None)], "url string, blocked int")
    pages = spark.createDataFrame([(i, (bad if i % 2 else good)()) for i in range(400)], "page_id long, url string")
    got = judge_urls(pages, RULES, labelled).collect()
    assert sum((r.verdict == BLOCK) == (r.page_id % 2 == 1) for r in got) >= 0.95 * len(got)


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, None)], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, RULES).collect()] == [ALLOW, ALLOW]
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_entropy(spark):
    got = spark.range(1).select(*[entropy(F.lit(t)) for t in ("aabb", "", "abcd.+*$", "aaaa")]).first()
    assert list(got) == pytest.approx([1.0, 0.0, 3.0, 0.0])
