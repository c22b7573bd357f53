import os

import pytest
from pyspark.sql import functions as F

from lobbylens.llm.url_filter import PAGE_RULES, best_threshold, filter_urls, judged_pages_job, learn


def test_hosts_paths_and_the_longest_rule(spark):
    urls = {
        "http://A.com/x?q#f": ("a.com", "/x", "com/", "allow"), "https://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://b.example.com/en/": ("b.example.com", "/en/", "example.com/en/", "block"), "https://example.com/en": ("example.com", "/en", "com/", "allow"),
        "https://m.www.example.com/en/#a": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"), "x://net/es/": ("net", "/es/", "net/es/", "block"),
        "x://internet/es/": ("internet", "/es/", None, None), "http://a.com": ("a.com", "", None, None), "http://a.org?u=http://b.com/": ("a.org", "", None, None),
        "no address": ("", "", None, None), "": ("", "", None, None), "http://É.com/\nx": ("É.com", "/\nx", "com/", "allow"),
    }
    frame = spark.createDataFrame([(k, url, "x") for k, url in enumerate([*urls, None])], "page_id long, url string, host string")
    for row in filter_urls(frame, PAGE_RULES).collect():
        host, path, rule, verdict = urls.get(row.url, ("", "", None, None))
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ((verdict,) if verdict else ("allow", "block"))
    assert filter_urls(frame.limit(0), PAGE_RULES).count() == 0


def test_models_tell_addresses_apart_that_no_rule_fits(spark):
    good = [f"http://garden{k}.com/flowers/rose-{k}" for k in range(300)]
    bad = [f"http://casino{k}.net/es/win-cash-{k * 7}" for k in range(300)]
    new = [f"http://garden{k}.org/flowers/tulip-{k}" for k in range(40)] + [f"http://casino{k}.org/win-cash-{k}" for k in range(40)]
    frame = spark.createDataFrame([(k, url) for k, url in enumerate(good + bad + new)], "page_id long, url string")
    found = {r.url: r.verdict for r in filter_urls(frame, PAGE_RULES).collect()}
    assert sum(found[url] == ("allow" if "garden" in url else "block") for url in new) >= 76


def test_every_given_page_is_judged(spark, sf001):
    rows = judged_pages_job(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(os.path.join(sf001, "pages.parquet")).count() and {r.verdict for r in rows} == {"allow", "block"}


def test_an_address_scores_the_same_in_any_batch(spark):
    urls = [f"http://garden{k}.com/rose-{k}" for k in range(50)] + [f"http://casino{k}.net/es/cash-{k}" for k in range(50)] + ["http://a.org/new"]
    frame = spark.createDataFrame([(k, url) for k, url in enumerate(urls)], "page_id long, url string")
    together = {r.url: r.score for r in filter_urls(frame.coalesce(1), PAGE_RULES).collect()}
    apart = {r.url: r.score for r in filter_urls(frame.repartition(40), PAGE_RULES).collect()}
    assert together == pytest.approx(apart, abs=1e-12)


def test_the_threshold_counts_rows():
    assert best_threshold([(3.0, True, 1), (2.0, False, 9), (1.0, True, 5), (0.0, False, 1)]) == 2.5
    assert best_threshold([(3.0, True, 1), (2.0, False, 1), (1.0, True, 5), (0.0, False, 9)]) == 0.5


def test_the_models_count_every_address(spark):
    known = spark.range(0, 100_000, 1, 8).select(F.lit("a.com/x").alias("address"), F.when(F.col("id") % 10 == 0, "block").otherwise("allow").alias("verdict"))
    accepted, rejected = learn(known)
    assert (accepted[0].sum(), rejected[0].sum()) == (7 * 90_000, 7 * 10_000)
    assert not learn(known.where("verdict = 'allow'")).size
