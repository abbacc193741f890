"""Source mixing: targets against repeated redistribution, and the promises of the sample."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tests.llm.corpus import odd_documents
from txnwatch.llm.mixing import mix, repeat_documents, source_targets


def plain_targets(sizes: dict, weights: dict, most: float) -> dict:
    target, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else level * weights[s]
            left -= target[s] if full else 0
        open_ -= full or open_
    return target


@pytest.mark.parametrize("most", [0.5, 1.0, 3.0])
@pytest.mark.parametrize("sizes", [[5, 0, 1, 900], [1, 1, 1], [0, 0], [10, 200, 3000, 40000, 1, 2]])
def test_excess_is_shared_again_by_weight(spark, sizes, most):
    rows = [(i, n, i % 3 + 1) for i, n in enumerate(sizes)]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source int, source_size bigint, weight int"), most).collect()}
    assert got == pytest.approx(plain_targets({i: n for i, n, _ in rows}, {i: w for i, _, w in rows}, most))


def test_sources_come_near_their_targets(spark):
    docs = odd_documents(spark)
    rows = mix(docs).collect()
    assert sorted(r["size"] for r in rows) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect())
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        assert 0 <= r.repeats <= 3
        taken[r.row["source"]] += r["size"] * r.repeats
        largest[r.row["source"]] = max(largest[r.row["source"]], r["size"])
    for r in rows:
        assert abs(taken[r.row["source"]] - r.target) <= largest[r.row["source"]]


def test_reruns_agree_and_documents_are_repeated(spark):
    docs = odd_documents(spark)
    once, again = (sorted(map(str, mix(d).collect())) for d in (docs, docs.repartition(2)))
    assert once == again
    mixed = repeat_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.repeats for r in mix(docs).collect())
    assert mix(docs.limit(0)).count() == 0
