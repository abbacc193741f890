"""URL parts, rules, word splits and verdicts."""

from __future__ import annotations

import math

import pytest

from txnwatch.llm.urls import SMOOTHING, best_split, judge_urls, split_names

COUNTS = [("the", 90), ("there", 30), ("rest", 20), ("cheap", 5), ("pills", 5), ("in", 80), ("win", 9), ("casino", 3), ("s", 4), ("book", 9)]
# Made-up addresses.
URLS = {
    "https://WWW.Example.com/en/1?x=1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "http://m.example.com/en/2#top": ("m.example.com", "/en/2", "example.com/en/", "block"),
    "http://example.com/fr/://x": ("example.com", "/fr/://x", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
    "http://a.com": ("a.com", "", None, "allow"),
    "http://cheappills.org/x": ("cheappills.org", "/x", None, "block"),
    "http://books.org/x\ny?z": ("books.org", "/x\ny", None, "allow"),
    "no address": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_verdicts(spark):
    counts = spark.createDataFrame(COUNTS, "word string, n bigint")
    urls = spark.createDataFrame([(u, "h", 1) for u in URLS for _ in range(2)], "url string, host string, words int")
    rows = judge_urls(urls, counts).collect()
    assert len(rows) == 2 * len(URLS)
    assert {r.row["url"]: (r.host, r.path, r.rule, r.verdict) for r in rows} == URLS
    assert judge_urls(urls.limit(0), counts).count() == 0


def test_names_split_into_known_words(spark):
    counts, names = spark.createDataFrame(COUNTS, "word string, n bigint"), ["cheappills", "therest", "casinowin", "zzz", "books"]
    words = {r.name: r.words for r in split_names(spark.createDataFrame([(n,) for n in names], "name string"), counts).collect()}
    assert words == {n: best_split(n, dict(COUNTS), sum(n for _, n in COUNTS)) for n in names}
    assert words["cheappills"] == ["cheap", "pills"] and words["casinowin"] == ["casino", "win"] and words["therest"] == ["the", "rest"]


def test_each_word_has_counts_of_its_own(spark):
    # Made-up addresses. xxhash64 of "item44961" and "casino" agree in their last 18 bits.
    paths = ["casino"] * 30 + ["garden"] * 30 + ["item44961"]
    urls = spark.createDataFrame([(f"http://host.org/{p}",) for p in paths], "url string")
    rows = {r.row["url"].rsplit("/")[-1]: r for r in judge_urls(urls, spark.createDataFrame([("host", 1), ("org", 1)], "word string, n bigint")).collect()}
    assert {p: r.verdict for p, r in rows.items()} == {"casino": "block", "garden": "allow", "item44961": "allow"}
    bad, good = {"host": 30, "org": 30, "casino": 30}, {"host": 31, "org": 31, "garden": 30, "item44961": 1}
    share = lambda seen, word: (seen.get(word, 0) + SMOOTHING) / (sum(seen.values()) + SMOOTHING * 5)
    for path, r in rows.items():
        assert r.log_odds == pytest.approx(math.log(31 / 32) + sum(math.log(share(bad, w) / share(good, w)) for w in ("host", "org", path)))
