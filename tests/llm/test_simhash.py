"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from tests.llm.corpus import odd_documents
from txnwatch.llm.simhash import BUCKET_ROWS, bucket_bits, drop_near_duplicates, near_fingerprints, simhash_groups
from txnwatch.operators.graph import connected_components


def plain_fingerprint(text: str | None, width: int) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes: list, linked) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("bits", [0, 3, 4])
def test_groups_equal_brute_force(spark, bits):
    docs = odd_documents(spark)
    got = sorted((str(r.doc_id), r.fingerprint % 2**64, r.component_id) for r in simhash_groups(docs, 4, bits).collect())
    rows = [(r.doc_id, plain_fingerprint(r.text, 4)) for r in docs.collect()]
    root = plain_components(sorted({p for _, p in rows}), lambda a, b: (a ^ b).bit_count() <= bits)
    first = {}
    for i, p in rows:
        if i is not None:
            first[root[p]] = min(i, first.get(root[p], i))
    assert got == sorted((str(i), p, first.get(root[p])) for i, p in rows)


@pytest.mark.parametrize("bits", [1, 2, 3, 4])
def test_no_link_between_fingerprints_is_lost(spark, bits):
    rng = random.Random(bits)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(6):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6)))
            prints.add(p)
    signed = [p - (p >> 63 << 64) for p in prints]
    links = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), bits)
    roots = {r.node % 2**64: r.root % 2**64 for r in connected_components(links).collect()}
    want = plain_components(sorted(prints), lambda a, b: (a ^ b).bit_count() <= bits)
    group = lambda root: {frozenset(p for p in prints if root.get(p, p) == r) for r in map(lambda p: root.get(p, p), prints)}
    assert group(roots) == group(want)


def test_chains_and_stars_form_components(spark):
    pairs = [(i, i + 1) for i in range(300)] + [(1000, -i) for i in range(1, 50)] + [(7, 7)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert set(roots) == {*range(301), 1000, *(-i for i in range(1, 50))}
    assert len({roots[i] for i in range(301)}) == 1 and len(set(roots.values())) == 2


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len({plain_fingerprint(t, 4) for t in texts}) == len(texts)
    assert "another text with a used id" in texts and "no id here" in texts
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_buckets_stay_small_however_many_fingerprints():
    for n in (0, 1000, 10**6, 10**9):
        bits = bucket_bits(n, 2)
        assert n * (1 + bits + bits * (bits - 1) // 2) / 2**bits <= BUCKET_ROWS
