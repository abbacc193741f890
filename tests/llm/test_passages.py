"""Repeated passages against a plain count of all windows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import odd_documents
from txnwatch.llm import passages
from txnwatch.llm.passages import remove_repeated_passages


def plain_removal(texts: list[str | None], window: int) -> list[tuple[int, list[str]]]:
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(words), [w for i, w in enumerate(words) if i not in gone]))
    return out


@pytest.mark.parametrize(("window", "common"), [(35, 10_000), (35, 2), (5, 10_000), (2, 3)])
def test_removal_equals_plain_count(spark, window, common, monkeypatch):
    monkeypatch.setattr(passages, "COMMON", common)
    docs = odd_documents(spark)
    got = remove_repeated_passages(docs, window).collect()
    want = plain_removal([r.text for r in docs.collect()], window)
    words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")
    assert sorted((r.n_words, r.n_words - r.n_removed, words(r.text)) for r in got) == sorted((n, len(kept), kept) for n, kept in want)
    assert {r.text for r in got if not r.n_removed} <= {r.text for r in docs.collect()}


def test_short_phrases_repeated_in_one_document(spark):
    # Made-up texts: each repeats a word or phrase of its own, so no other text shares its windows.
    texts = ["one " * 40, "many " * 400, "start here " + "a b c " * 30 + "the end", "w " * 35, " ".join(f"p{i % 28}" for i in range(70)), " ".join(f"q{i}" for i in range(70))]
    got = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.row.doc_id: (r.n_words, (r.text or "").split()) for r in got} == dict(enumerate(plain_removal(texts, 35)))
    assert {r.row.doc_id: r.n_removed for r in got} == {0: 40, 1: 400, 2: 90, 3: 0, 4: 70, 5: 0}


def test_equal_windows_of_a_common_minimiser_are_never_held_together():
    # Made-up hashes: 50,000 copies of one window over many batches, one window alone before and after.
    n, size = 50_000, 1_000
    hashes = [1, *[2] * n, 3]
    columns = {"bucket": hashes, "check": [7] * len(hashes), "minimiser": hashes, "piece": range(len(hashes)), "offset": [4] * len(hashes), "often": [False] * len(hashes), "words": [None] * len(hashes)}
    rows = pa.record_batch([pa.array(columns[c], kind) for c, kind in passages.PACKED.items()], list(passages.PACKED))
    found = list(passages._compare(35)(rows.slice(i, size) for i in range(0, len(hashes), size)))
    assert max(map(len, found)) <= size
    assert [p for batch in found for p in batch.column("piece").to_pylist()] == list(range(1, n + 1))
    assert {c for batch in found for c in batch.column("covers").to_pylist()} == {35}


def test_copies_of_a_window_meet_others_once_for_each_slice():
    # Made-up text of one repeated word, in 50 documents.
    runs = [{"minimiser": 1, "piece": i, "start": 0, "n": 60 + i, "common": True, "often": False} for i in range(50)]
    texts = pa.record_batch([pa.array(["la " * 110] * 50), pa.array([[r] for r in runs])], ["text", "runs"])
    rows = pa.Table.from_batches(passages._pack_runs(35)([texts])).to_pylist()
    assert len(rows) == sum(r["n"] - 34 for r in runs) == len({(r["bucket"], r["check"]) for r in rows})
    assert all(r["often"] for r in rows)


def test_no_documents(spark):
    assert remove_repeated_passages(odd_documents(spark).limit(0)).count() == 0


def test_kept_words_of_texts_that_end_in_rare_line_breaks(spark, scratch):
    """Made-up texts whose last word is a line break outside ASCII, or white space inside it."""
    texts = ["a b \u0085", "a b \u2028", "\u2029 a b\u2029", " a\t\tb \r\n", "a b\x0b\x0c", "", None, " \n"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").write.parquet(f"{scratch}/documents.parquet")
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    want = {i: (len(w), 0, hashlib.sha256(" ".join(w).encode()).hexdigest()) for i, w in enumerate(words)}
    assert {r[0]: tuple(r[1:]) for r in passages.passage_removal(spark, scratch).collect()} == want


def test_a_passage_that_most_documents_share_is_spread(spark):
    """Made-up texts with one passage in common: joins on its minimiser are split, so no task gets all of its rows."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    settings |= {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB"}
    before = {name: spark.conf.get(name, None) for name in settings}
    passage = F.concat_ws(" ", *(F.lit(f"w{i}") for i in range(40)))
    own = F.concat_ws(" ", *(F.concat(F.lit(f"x{i}y"), F.col("doc_id")) for i in range(12)))
    docs = spark.range(6000, numPartitions=16).withColumnRenamed("id", "doc_id").select("doc_id", F.concat_ws(" ", own, passage, F.reverse(own)).alias("text"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        removed = remove_repeated_passages(docs).select("n_removed")
        assert {r.n_removed for r in removed.collect()} == {40}
        plan = removed._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert "SortMergeJoin(skew=true) [minimiser" in plan
