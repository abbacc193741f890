"""Near-duplicate embedding vectors by cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.common import read_table, save
from txnwatch.llm.components import local_roots
from txnwatch.operators.graph import connected_components

#: Vector components in a tile. Every vector is sent once for each tile, so tiles are as large as tasks can hold.
TILE_COMPONENTS = 1 << 20
BLOCK_ROWS = 1024
EXACT_PAIRS = 1 << 16


def finite(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, odd), F.lit(False))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; those shorter than the longest end in zeros."""
    rows = vectors.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), max(sizes, default=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = rows.flatten().to_numpy()
    return out


def _quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, with each one's scale and the length of its rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None])
    return whole.astype(np.int8), scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def tile_links(a: np.ndarray, b: np.ndarray | None, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the unit vectors ``a`` and ``b`` with cosine of ``threshold`` or more.

    Without ``b``, pairs within ``a``, each once. Products of 8-bit vectors differ from the
    true ones by e + f + 3ef at most, for rounding errors of length e and f. Only pairs
    that may reach the threshold by that bound are computed in double precision.
    """
    second = a if b is None else b
    # Sums of 8-bit products below 2 ** 24 are exact in single precision.
    kind = np.float32 if a.shape[1] <= 1040 else np.float64
    (p, p_scale, e), (q, q_scale, f) = _quantised(a), _quantised(second)
    for i in range(0, len(a), BLOCK_ROWS):
        left, rows = p[i : i + BLOCK_ROWS].astype(kind), slice(i, i + BLOCK_ROWS)
        for j in range(i if b is None else 0, len(second), BLOCK_ROWS):
            cols = slice(j, j + BLOCK_ROWS)
            product = (left @ q[cols].astype(kind).T) * p_scale[rows, None] * q_scale[cols]
            error = e[rows, None] + f[cols] + 3 * e[rows, None] * f[cols] + 1e-9
            x, y = np.nonzero(product + error >= threshold)
            x, y = x + i, y + j
            if b is None:
                x, y = x[x < y], y[x < y]
            for k in range(0, len(x), EXACT_PAIRS):
                u, v = x[k : k + EXACT_PAIRS], y[k : k + EXACT_PAIRS]
                linked = np.einsum("ij,ij->i", a[u], second[v]) >= threshold
                yield u[linked], v[linked]


def similar_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding``).

    Vectors link if their cosine is ``threshold`` or more. ``n_links`` counts the other rows
    linked to a row, ``component_id`` is the smallest vec_id reachable by links, itself
    included, and ``kept`` marks the vector that has it. Every row is a vector of its own,
    repeated ones too. A vector that is null, empty or zero, or holds a null or a number
    that isn't finite, links with nothing. A shorter vector counts as ending in zeros. No
    vectors give no rows.

    Equal vectors are compared once. The others are dealt into tiles, and each task compares
    two tiles. It returns counts and one pair per vector that hold its components together,
    so large groups never spell out their pairs.
    """
    # Single precision travels as it is, at half the size.
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
    usable = finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    distinct = rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = save(distinct.select(F.monotonically_increasing_id().alias("node"), "*"))
    tiles = -(-distinct.agg(F.coalesce(F.count("*") * F.max(F.size("embedding")), F.lit(0))).first()[0] // TILE_COMPONENTS)

    def compare(table: pa.Table) -> pa.Table:
        node, copies, tile = (table.column(c).to_numpy() for c in ("node", "copies", "tile"))
        unit = _matrix(table.column("embedding"))
        unit /= np.abs(unit).max(axis=1)[:, None]
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        own, other = np.flatnonzero(tile == tile.min()), np.flatnonzero(tile != tile.min())
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        n_links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        if low == high or len(other):
            for a, b in tile_links(unit[own], None if low == high else unit[other], threshold):
                a, b = own[a], (own if low == high else other)[b]
                np.add.at(n_links, a, copies[b])
                np.add.at(n_links, b, copies[a])
                root = local_roots(len(node), np.r_[np.arange(len(node)), a], np.r_[root, b])
        linked = np.flatnonzero(n_links)
        return pa.table({"node": node[linked], "n_links": n_links[linked], "root": node[root[linked]]})

    dealt = distinct.withColumn("tile", F.pmod(F.xxhash64("node"), F.lit(max(tiles, 1))))
    pairs = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(max(tiles, 1) - 1))))
    pairs = pairs.select("node", "copies", "tile", "embedding", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"))
    found = save(pairs.groupBy("low", "high").applyInArrow(compare, "node bigint, n_links bigint, root bigint"))

    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    grouped = distinct.join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    labels = save(grouped.join(names, "root").select("embedding", n_links.alias("n_links"), "component_id"))

    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    every = rows.where(usable).join(labels, "embedding").select("vec_id", "n_links", "component_id").unionByName(alone)
    return every.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``embeddings`` with cosine 0.95 or more."""
    return similar_vectors(read_table(spark, folder, "embeddings"), 0.95)
