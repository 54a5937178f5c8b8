"""Operators on web pages and token files, on small made-up rows."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightspark.llm import html_text, token_files, url_filter

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1><p>First   <b>bold</b> text that is long enough to read.
<p>Second part, with a <a href="/x">link</a> &eacute;. It goes on for a while, as articles do.</article>
<section class="comments"><p>Nice article, thanks for this.</p></section><footer>&copy; me</footer>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, "")], "page_id long, html string")
    trees = html_text.train(pages, layouts=300)
    found = {r.page_id: r.text for r in pages.select("page_id", html_text.main_text(F.col("html"), trees).alias("text")).collect()}
    assert found[1] == ("A & B\nFirst bold text that is long enough to read.\n"
                        "Second part, with a link é. It goes on for a while, as articles do.")
    assert found[2] == found[3] == ""


@pytest.mark.parametrize("url, want", [
    ("http://www.Example.com/en/a", ("www.example.com", "/en/a", "www.example.com/en/", "allow")),
    ("http://m.example.com/en/a?q", ("m.example.com", "/en/a", "example.com/en/", "block")),
    ("https://badexample.com/en/", ("badexample.com", "/en/", "com/", "allow")),
    ("https://x.net/es/1#top", ("x.net", "/es/1", "net/es/", "block")),
    ("https://x.com", ("x.com", "", None, "allow")), ("x.com/en/", ("", "", None, "allow")), (None, ("", "", None, "allow")),
])
def test_rules(spark, url, want):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    outcomes = spark.createDataFrame([], "host string, bad int")
    row = url_filter.judge_urls(pages, outcomes).first()
    assert (row.host, row.path, row.rule, row.verdict) == want


def test_many_rules_equal_a_plain_loop(spark):
    rules = tuple((("allow", "block")[i % 2], f"{'a.' * (i % 3)}h{i % 20}.com", "/" + "p/" * (i % 4)) for i in range(100))
    urls = [f"http://{'a.' * (i % 4)}h{i % 23}.com/{'p/' * (i % 5)}x" for i in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    started = time.time()
    found = pages.select("url", url_filter.fitting_rule(url_filter.url_host(F.col("url")), url_filter.url_path(F.col("url")), rules).alias("r")).collect()
    assert time.time() - started < 30
    for url, rule in found:
        host, path = url[7:].split("/", 1)
        fits = [(len(h + p), h + p, v) for v, h, p in rules if f".{host}".endswith(f".{h}") and f"/{path}".startswith(p)]
        assert (rule and tuple(rule)) == max(fits, default=None)


def test_reputation_shrinks_small_hosts(spark):
    rows = [("bad.a.org", 1)] * 40 + [("good.b.org", 0)] * 60 + [("new.b.org", 1)]
    found = {r.host: r for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert found["bad.a.org"].lower_bound > 0.5 > found["new.b.org"].lower_bound and found["good.b.org"].bad_rate < 0.2


@pytest.mark.parametrize("host, suffix, domain", [
    ("a.site.co.uk", "co.uk", "site.co.uk"), ("site.co.uk", "co.uk", "site.co.uk"), ("co.uk", "co.uk", "co.uk"),
    ("a.b.example.com", "com", "example.com"), ("notco.uk", "uk", "notco.uk"), ("localhost", "localhost", "localhost"), ("", "", ""),
    ("a.b.c.ck", "c.ck", "b.c.ck"), ("a.www.ck", "ck", "www.ck"),
])
def test_registered_domains(spark, host, suffix, domain):
    assert url_filter.with_domain(spark.createDataFrame([(host,)], "host string")).first() == (host, suffix, domain)


def test_sites_below_one_suffix_have_their_own_prior(spark):
    rows = [(f"h{i}.bad.co.uk", 1) for i in range(40)] + [(f"h{i}.good.co.uk", 0) for i in range(40)]
    found = {r.host: r.bad_rate for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert found["h1.bad.co.uk"] > 0.9 and found["h1.good.co.uk"] < 0.1


def test_documents_across_blocks(spark, scratch):
    files = {"a": [1, 2, 0, 0, 3, 4, 5, 6, 7, 0, 8], "b": [0], "c": [], "d": [9, 9, 9, 9]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(f"{scratch}/{name}.bin")
    found = token_files.scan_documents(spark, scratch, 0, block_tokens=3).collect()
    got = sorted((r.file[-5], r.start, r.n_tokens, r.closed) for r in found)
    assert got == [("a", 0, 2, True), ("a", 3, 0, True), ("a", 4, 5, True), ("a", 10, 1, False), ("b", 0, 0, True), ("d", 0, 4, False)]
