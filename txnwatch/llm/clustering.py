"""Exact k-means of whole-number vectors that rescans only vectors whose cluster may have changed."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.common import read_table, save
from txnwatch.llm.vectors import finite

#: What rounding may add to a gap between two distances; such vectors are rescanned.
SLACK = 1e-6


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact squared distance of each vector from each centroid."""
    largest = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if 4 * largest**2 * vectors.shape[1] < 2**53:
        # Products and sums of this size are exact in double precision, which is faster.
        vectors, centroids = vectors.astype(float), centroids.astype(float)
    norms = np.einsum("ij,ij->i", vectors, vectors)[:, None] + np.einsum("ij,ij->i", centroids, centroids)
    return (norms - 2 * (vectors @ centroids.T)).astype(np.int64)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def assign(rows: DataFrame, centroids: np.ndarray, drifted: np.ndarray) -> DataFrame:
    """``vec_id, vector, was, cluster, expires``: the nearest centroid of each row of ``rows`` (``vec_id, vector, cluster``).

    ``was`` is the former cluster. A vector stays nearest to its centroid until that one and
    the others have moved by more than the gap between its best and second-best distance.
    ``expires`` is that gap on the scale of ``drifted``, each cluster's movement so far.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            distances = squared_distances(_matrix(batch.column(1), centroids.shape[1]), centroids)
            cluster = distances.argmin(axis=1)
            near = np.sqrt(np.partition(distances, 1, axis=1)[:, :2]) if len(centroids) > 1 else np.tile([0, np.inf], (len(cluster), 1))
            expires = near[:, 1] - near[:, 0] + drifted[cluster]
            yield pa.record_batch(
                [*batch.columns, pa.array(cluster.astype(np.int32)), pa.array(expires)], ["vec_id", "vector", "was", "cluster", "expires"]
            )

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.select("vec_id", "vector", "cluster").mapInArrow(
        run, f"vec_id {kind}, vector array<bigint>, was int, cluster int, expires double"
    )


def _sums(moved: DataFrame, k: int, size: int) -> np.ndarray:
    """What each cluster gains: number of vectors and sum of each component, less those that left."""
    signed = lambda column, sign: F.struct(F.col(column).alias("cluster"), F.lit(sign).alias("sign"))
    joined = moved.select("vector", F.explode(F.array(signed("cluster", 1), signed("was", -1))).alias("to"))
    change = joined.where("to.cluster IS NOT NULL").groupBy("to.cluster").agg(
        F.sum("to.sign"), *(F.sum(F.col("to.sign") * F.get("vector", F.lit(i))) for i in range(size))
    )
    out = np.zeros((k, size + 1), object)
    for cluster, *sums in change.collect():
        out[cluster] = sums
    return out


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """``k`` vectors drawn by a hash of the seed and their ids, in order of the hash."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    return np.array([row.vector for row in vectors.orderBy(order, "vector").limit(k).collect()], np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of each vector, and the centroids.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers, as many in each row and below
    2 ** 28 in size. Rows with a null take no part; repeated rows are vectors of their own.
    Each of ``rounds`` assigns all vectors to the nearest centroid (ties: the smaller
    number) and moves each centroid to its vectors' mean, rounded down. Centroids without
    vectors stay. ``distance`` is the squared distance after a last assignment. With fewer
    than ``k`` vectors there are as many clusters; no vectors give no rows.

    Each cluster keeps its vectors in order of the drift at which their gap expires. Every
    round takes from the front of that order the vectors due by now, rescans them and puts
    them back with their new gap. The order is a table sorted by cluster and expiry, so Spark reads
    only the front of it; a vector's old entries lie behind the drift and are never read again.
    """
    vectors = save(vectors.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector")).dropna())
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    size = centroids.shape[1]
    totals, drifted = np.zeros((len(centroids), size + 1), object), np.zeros(len(centroids))
    due, queue = vectors.withColumn("cluster", F.lit(None).cast("int")), []
    for i in range(rounds + 1):
        queue.append(save(assign(due, centroids, drifted).sortWithinPartitions("cluster", "expires")))
        if i < rounds:
            totals = totals + _sums(queue[-1].where("NOT cluster <=> was"), len(centroids), size)
            moved = np.array([t[1:] // t[0] if t[0] else c for t, c in zip(totals, centroids, strict=True)]).astype(np.int64)
            steps = np.sqrt(((moved - centroids).astype(float) ** 2).sum(axis=1))
            others = np.array([np.delete(steps, c).max(initial=0) for c in range(len(steps))])
            before, drifted, centroids = drifted, drifted + steps + others + SLACK, moved
            due = reduce(DataFrame.unionByName, (q.where(_between(before, drifted)) for q in queue))
    live = reduce(DataFrame.unionByName, (q.where(_between(drifted, None)) for q in queue[:-1]), queue[-1])
    return _with_distance(live, centroids), centroids


def _between(after: np.ndarray, until: np.ndarray | None) -> str:
    """Whether an entry expires within its cluster's drift from ``after`` up to ``until``, as plain bounds that reach the scan."""
    ends = [""] * len(after) if until is None else [f" AND expires < {x!r}D" for x in until.tolist()]
    return " OR ".join(f"(cluster = {c} AND expires >= {x!r}D{end})" for c, (x, end) in enumerate(zip(after.tolist(), ends, strict=True)))


def _with_distance(live: DataFrame, centroids: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = _matrix(batch.column(2), centroids.shape[1]) - centroids[batch.column(1).to_numpy()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.einsum("ij,ij->i", off, off))], ["vec_id", "cluster", "distance"])

    kind = live.schema["vec_id"].dataType.simpleString()
    return live.select("vec_id", "cluster", "vector").mapInArrow(run, f"vec_id {kind}, cluster int, distance bigint")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of all 64-component ``embeddings``, with each one's spread and centroid digest."""
    rows = read_table(spark, folder, "embeddings").where(finite(F.col("embedding")) & (F.size("embedding") == 64))
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    found, centroids = cluster_vectors(vectors, 16, 3)
    found = save(found)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    digest = spark.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string")
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per cluster.
    spread = spread.withColumn("inertia", spread.agg(F.sum("cluster_inertia")).scalar()).join(digest, "cluster")
    return found.join(F.broadcast(spread), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
