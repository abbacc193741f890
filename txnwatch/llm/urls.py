"""URL filter: host and path rules first, then naive Bayes over the words of host and path."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.common import read_table, save

#: Verdict, host and path of each rule.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/"))
#: Words in hosts and paths of sites that a corpus shouldn't have; URLs with one of them teach what else such URLs hold.
UNWANTED = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "loans", "pharmacy", "pills", "poker", "porn", "replica", "sex", "slots", "spam", "track", "tracker", "viagra", "warez", "xxx")
LONGEST_WORD = 20
#: What each token is taken to have been seen besides its true count.
SMOOTHING = 0.1


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, both empty if it is null or has no ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, else null. A rule fits its host and all subdomains."""
    names, verdicts = [], []
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        names.append(F.when(fits, rule_host + rule_path))
        verdicts.append(F.when(fits, verdict))
    return F.coalesce(*names, F.lit(None).cast("string")), F.coalesce(*verdicts, F.lit(None).cast("string"))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` for the lower-cased words of a to z in ``text``, without what stands in tags."""
    plain = F.lower(F.regexp_replace("text", "<[^>]*>", " "))
    words = texts.select(F.explode(F.regexp_extract_all(plain, F.lit(rf"\b[a-z]{{1,{LONGEST_WORD}}}\b"), 0)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def best_split(name: str, known: dict[str, int], total: int) -> list[str]:
    """The most likely words that spell a name, by the Viterbi algorithm over single word counts.

    An unknown word of n letters is taken to be 10 ** n times rarer than one seen once.
    """
    best, cut = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = known.get(name[start:end], 0)
            cost = math.log((total + 1) / n) if n else math.log(total + 1) + (end - start) * math.log(10)
            options.append((best[start] + cost, start))
        cost, start = min(options)
        best.append(cost)
        cut.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[cut[end] : end])
        end = cut[end]
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name, words`` for each distinct ``name``, given ``word, n`` counts.

    Only the counts of words that a name can contain are looked up, by a join, so the word
    list is never held in one place.
    """
    names = names.select("name").distinct()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    piece = lambda start: F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - start + 1)), lambda n: F.substring("name", start, n))
    pieces = names.where("name <> ''").select("name", F.explode(F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.length("name")), piece)))).alias("word"))
    known = pieces.join(counts, "word").groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            words = [best_split(name, dict(known or ()), total) for name, known in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True)]
            yield pa.record_batch([rows.column(0), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return names.join(known, "name", "left").mapInArrow(run, "name string, words array<string>")


def naive_bayes_weights(urls: DataFrame, unwanted: Sequence[str]) -> tuple[float, DataFrame]:
    """The log odds of a URL to be unwanted, and ``word, weight``: what each word adds.

    ``urls`` has ``words``. URLs with an unwanted word are the one class, the rest the other.
    Weights are decimals, so their sums don't depend on the order of rows.
    """
    marked = urls.select("words", F.arrays_overlap("words", F.array(*map(F.lit, unwanted))).alias("bad"))
    n = {row["bad"]: row["n"] for row in marked.groupBy("bad").agg(F.count("*").alias("n")).collect()}
    counts = save(marked.select("bad", F.explode("words").alias("word")).groupBy("word").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")))
    total = counts.agg(F.count("*").alias("words"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("bad", "good"))).first()
    log_share = lambda c: F.log((F.col(c) + SMOOTHING) / (total[c] + SMOOTHING * max(1, total["words"])))
    weights = counts.select("word", (log_share("bad") - log_share("good")).cast("decimal(18,12)").alias("weight"))
    return math.log((n.get(True, 0) + 1) / (n.get(False, 0) + 1)), weights


def judge_urls(urls: DataFrame, counts: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """``row, host, path, rule, verdict, words, log_odds`` for each row of ``urls`` (``url`` and any others).

    The longest rule that fits decides. Where none does, names in the host are split into
    words by ``counts`` (``word, n``), and naive Bayes over the words of host and path blocks
    the URL if its odds to be unwanted are above one. A null URL and one without ``://``
    have empty host and path, fit no rule and have no words. No URLs give no rows.
    """
    host, path = host_and_path(F.col("url"))
    rows = urls.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    names = F.regexp_extract_all("host", F.lit("[a-z]+"), 0)
    hosts = rows.select("host").distinct()
    parts = hosts.select("host", F.posexplode_outer(names).alias("at", "name"))
    split = parts.join(split_names(parts.where("name IS NOT NULL"), counts), "name", "left")
    host_words = split.groupBy("host").agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("at", "words"))), lambda x: F.coalesce(x["words"], F.array().cast("array<string>")))).alias("host_words"))
    path_words = F.regexp_extract_all(F.lower("path"), F.lit(r"[\p{L}\p{N}]+"), 0)
    words = F.concat("host_words", path_words)
    worded = save(rows.join(save(host_words), "host").select("row", "host", "path", words.alias("words"), F.monotonically_increasing_id().alias("at")))
    prior, weights = naive_bayes_weights(worded, unwanted)
    sums = worded.select("at", F.explode("words").alias("word")).join(weights, "word").groupBy("at").agg(F.sum("weight").cast("double").alias("added"))
    scored = worded.join(sums, "at", "left").withColumn("log_odds", F.lit(prior) + F.coalesce("added", F.lit(0.0)))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    own = F.when((F.size("words") > 0) & (F.col("log_odds") > 0), "block").otherwise("allow")
    return scored.select("row", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "words", "log_odds")


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every URL of ``pages``; words are counted in the pages themselves."""
    pages = read_table(spark, folder, "pages")
    judged = judge_urls(pages.select("page_id", "url"), word_counts(pages.select(F.col("html").alias("text"))))
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "log_odds")
