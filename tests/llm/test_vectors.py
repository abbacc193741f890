"""Vector links and top-k search against plain loops over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.test_simhash import plain_components
from txnwatch.llm import search, vectors
from txnwatch.llm.search import top_k
from txnwatch.llm.vectors import similar_vectors, tile_links


def odd_vectors() -> list[tuple[int | None, list | None, str]]:
    rng = np.random.default_rng(4)
    rows = []
    for center in rng.normal(size=(12, 8)):
        rows += [(center + rng.normal(size=8) * spread).round(3).tolist() for spread in (0, 0, 0.02, 0.1, 0.15, 0.2)]
    rows += [None, [], [0.0] * 8, [1.0, None], [float("nan")] * 8, [float("inf")] * 8, [1e-30] * 8, [3e30] * 8, [1.0, 2.0], [2.0, 4.0, 0.0]]
    return [(i, v, "extra") for i, v in enumerate(rows)] + [(3, rows[3], "extra"), (None, rows[0], "extra")]


def usable(v: list | None) -> bool:
    return bool(v) and None not in v and bool(np.isfinite(v).all()) and any(v)


def cosine(a: list, b: list) -> float:
    a, b = (np.array(v + [0.0] * (8 - len(v))) / np.abs(v).max() for v in (a, b))
    return float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))


@pytest.mark.parametrize("tile", [1 << 20, 160])
def test_links_equal_all_pairs(spark, tile, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_COMPONENTS", tile)
    rows = odd_vectors()
    got = similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, node string")).collect()
    linked = lambda i, j: usable(rows[i][1]) and usable(rows[j][1]) and cosine(rows[i][1], rows[j][1]) >= 0.95
    root = plain_components(list(range(len(rows))), linked)
    first = {r: min((rows[i][0] for i in root if root[i] == r and rows[i][0] is not None), default=None) for r in set(root.values())}
    want = [(rows[i][0], sum(linked(i, j) for j in range(len(rows)) if j != i), first[root[i]]) for i in range(len(rows))]
    assert sorted(map(str, want)) == sorted(str((r.vec_id, r.n_links, r.component_id)) for r in got)
    assert all(r.kept == (r.vec_id is not None and r.vec_id == r.component_id) for r in got)


def test_quantised_products_lose_no_pair(monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 64)
    unit = np.random.default_rng(1).normal(size=(300, 6))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    for threshold in (0.0, 0.8, 0.95, 0.999):
        got = {(int(i), int(j)) for a, b in tile_links(unit, None, threshold) for i, j in zip(a, b, strict=True)}
        assert got == {(i, j) for i in range(300) for j in range(i + 1, 300) if unit[i] @ unit[j] >= threshold}


@pytest.mark.parametrize("sizes", [(16_384, 16 << 20, 128), (30, 200, 5)])
def test_search_equals_full_scan(spark, sizes, monkeypatch):
    for name, value in zip(("SHARD_ROWS", "QUERY_BYTES", "BLOCK_ROWS"), sizes, strict=True):
        monkeypatch.setattr(search, name, value)
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-4, 5, 6).tolist()) for i in range(150)] + [(150, [2**30] * 6), (151, [5]), (152, []), (153, None), (None, [9] * 6)]
    items = spark.createDataFrame(rows + rows[:3], "id bigint, weights array<bigint>")
    got = top_k(items.where("id % 10 = 0"), items, 7).collect()
    known = {i: v + [0] * (6 - len(v)) for i, v in rows if i is not None and v}
    for q in range(0, 151, 10):
        scores = sorted((-sum(map(int.__mul__, known[q], v)), i) for i, v in known.items() if i != q)[:7]
        assert sorted((r.rank, r.item_id, r.score) for r in got if r.query_id == q) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert top_k(items.limit(0), items).count() == 0 and top_k(items.limit(3), items.limit(0)).count() == 0
