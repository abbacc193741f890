"""Ranked search against a plain loop over all documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import odd_documents, odd_texts
from txnwatch.llm import ranking
from txnwatch.llm.ranking import Postings, joint_tops, rank_documents, search_postings

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(queries: dict[int, str], docs: list[tuple[int, str | None]], k: int) -> list[tuple[int, int, int, int]]:
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in holders.items()}
    out = []
    for item, text in queries.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n_docs // n_terms
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c), i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k]) if s < 0]
    return out


@pytest.mark.parametrize("block, query_bytes", [(1 << 20, 4 << 20), (40, 300)])
def test_ranking_equals_full_scan(spark, block, query_bytes, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(ranking, "QUERY_BYTES", query_bytes)
    texts = odd_texts()
    queries = {i: t for i, t in enumerate(texts[::4] + ["BETA beta, x-y2!", "", "nowhere", "É é"]) if t}
    items = spark.createDataFrame([*queries.items(), (None, "alpha"), (900, None)], "item_id int, text string")
    docs = odd_documents(spark)
    got = [tuple(r) for r in rank_documents(items, docs, 7).collect()]
    rows = [(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None]
    assert sorted(got) == sorted(plain_ranking(queries, rows, 7))


def test_no_queries_or_documents(spark):
    items, docs = spark.createDataFrame([(1, "alpha")], "item_id int, text string"), odd_documents(spark)
    assert rank_documents(items.limit(0), docs).isEmpty() and rank_documents(items, docs.limit(0)).isEmpty()


def test_pairs_tighten_the_bound():
    """Two terms that never meet bound a document by the better one, so their lists are skipped."""
    index = Postings(np.arange(4), np.array([0, 2, 4]), np.array([0, 1, 2, 3]), np.array([5, 4, 6, 3]), np.array([5, 6]))
    joint = joint_tops(index, {(0, 1)})
    assert joint == {(0, 1): 6}
    best = np.array([8, 7]), np.array([10, 11])
    scores, ids = search_postings(index, [0, 1], joint, best, 2)
    assert scores.tolist() == [8, 7] and ids.tolist() == [10, 11]
