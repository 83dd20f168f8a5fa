"""The URL filter: parts and rules against plain Python, the learned filter on examples it has not seen."""

import re

import pytest
from pyspark.sql import functions as F

from loanbook.llm import url_filter

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"))
URLS = [
    None, "", "no scheme", "https://", "HTTPS://WWW.Example.COM/en/A?b#c", "http://example.com", "http://example.com?x=/en/", "http://example.com#/en/",
    "http://badexample.com/en/1", "http://a.b.example.com/en/1", "http://example.com/en", "http://\u00c9cole.example.net/es/", "x://net/es/", "http://a/b://c.net/es/",
    "://com/", "http://host.net/es/" + "z" * 200_000, "http://a.com\n/en/\n?", "http://user@example.com:80/en/", "http://example.com/en/1", "http://example.com/en/1",
]


def plain(url):
    """(host, path, rule, verdict) by cutting the text."""
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rule in RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.learned(url_filter.examples(spark))


def test_parts_and_rules(spark, model):
    pages = spark.createDataFrame([(i, u, "clash", 0.5) for i, u in enumerate(URLS)], "page_id long, url string, host string, score double")
    found = url_filter.judged(pages, "page_id", model, RULES)
    for r in found.collect():
        host, path, rule, verdict = plain(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or ("block" if r.score >= 0.5 else "allow"))
    assert found.count() == len(URLS) and url_filter.judged(pages.limit(0), "page_id", model).count() == 0
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


def test_filter_on_unseen_examples(spark):
    known = url_filter.examples(spark).withColumn("fold", F.crc32(F.col("url").cast("binary")) % 3)
    right = total = 0
    for fold in range(3):
        seen = url_filter.learned(known.where(F.col("fold") != fold))
        held = known.where(F.col("fold") == fold)
        verdicts = url_filter.judged(held.withColumn("key", F.col("unwanted")), "key", seen)
        right += verdicts.where("key = (verdict = 'block')").count()
        total += held.count()
    assert right >= 0.9 * total and total == known.count()
