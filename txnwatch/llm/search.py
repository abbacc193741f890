"""Exact top-k search by inner product, with blocks skipped that can't reach the best k."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.llm.common import read_table, save
from txnwatch.llm.vectors import finite

SHARD_ROWS = 16_384
#: Bytes of query weights that a task searches for. Every item is sent once for each such batch.
QUERY_BYTES = 16 << 20
BLOCK_ROWS = 128


def _weights(rows: pa.ChunkedArray, terms: int) -> np.ndarray:
    """Weight lists as rows of ``terms`` numbers, those of shorter lists followed by zeros."""
    lists = rows.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), terms), np.int64)
    out[np.arange(terms) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def search_shard(query: np.ndarray, own_id: int, items: np.ndarray, ids: np.ndarray, tops: np.ndarray, lows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the best ``k`` items for one query, ties to smaller ids.

    ``tops`` and ``lows`` hold each block's greatest and least weight of every term. Summed
    over the query's terms they bound the block's scores. Blocks are scored in order of
    their bounds, until the next bound is below the kth score.
    """
    bounds = tops @ np.maximum(query, 0) + lows @ np.minimum(query, 0)
    scores, found = np.zeros(0, items.dtype), np.zeros(0, np.int64)
    for block in np.argsort(-bounds, kind="stable").tolist():
        if len(scores) == k and bounds[block] < scores[-1]:
            break
        rows = slice(block * BLOCK_ROWS, (block + 1) * BLOCK_ROWS)
        new = items[rows] @ query
        may = ids[rows] != own_id
        if len(scores) == k:
            may &= new >= scores[-1]
        scores, found = np.r_[scores, new[may]], np.r_[found, ids[rows][may]]
        best = np.lexsort((found, -scores))[:k]
        scores, found = scores[best], found[best]
    return scores, found


def top_k(queries: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, item_id, score``: for each query the ``k`` items of highest inner product.

    Both tables have ``id`` and ``weights`` (whole numbers, one per term; missing ones are
    zero). Ties go to smaller ids; fewer than ``k`` items are all returned. An item with the
    query's own id is no candidate. Rows with a null id or null weights take no part, and
    equal rows count once. Scores must fit in 64 bits. No queries or no items give no rows.

    Items are arranged by their strongest term before they are cut into ranges, so the
    bounds of a range stay near its scores. Each task searches one shard of items for one
    batch of queries; a shard's best k are all that leaves it.
    """
    whole = lambda df: df.select("id", F.col("weights").cast("array<bigint>").alias("weights")).dropna().distinct()
    items, queries = whole(items), save(whole(queries))
    size = F.transform("weights", F.abs)
    items = items.withColumn("strongest", F.array_position(size, F.array_max(size)) * F.signum(F.element_at("weights", F.greatest(F.lit(1), F.array_position(size, F.array_max(size))).cast("int"))))
    shards = max(1, -(-items.count() // SHARD_ROWS))
    asked_bytes = queries.agg(F.coalesce(F.count("*") * F.max(F.size("weights")) * 8, F.lit(0))).first()[0]
    batches = max(1, -(-asked_bytes // QUERY_BYTES))
    items = save(items.where(F.size("weights") > 0).repartitionByRange(shards, "strongest", "id").withColumn("shard", F.spark_partition_id()))

    def search(questions: pa.Table, table: pa.Table) -> pa.Table:
        out = []
        if questions.num_rows and table.num_rows:
            table = table.sort_by([("strongest", "ascending"), ("id", "ascending")])
            terms = max(max(map(len, t.column("weights").to_pylist())) for t in (questions, table))
            weights, query_weights = _weights(table.column("weights"), terms), _weights(questions.column("weights"), terms)
            # Products and sums below 2 ** 53 are exact in double precision, which is faster.
            if float(np.abs(weights).max()) * float(np.abs(query_weights).max()) * terms < 2**53:
                weights, query_weights = weights.astype(float), query_weights.astype(float)
            starts, ids = np.arange(0, len(weights), BLOCK_ROWS), table.column("id").to_numpy()
            tops, lows = np.maximum.reduceat(weights, starts), np.minimum.reduceat(weights, starts)
            for own_id, query in zip(questions.column("id").to_pylist(), query_weights, strict=True):
                scores, found = search_shard(query, own_id, weights, ids, tops, lows, k)
                out += zip([own_id] * len(found), found.tolist(), map(int, scores.tolist()), strict=True)
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table({c: pa.array(x, pa.int64()) for c, x in zip(("query_id", "item_id", "score"), columns, strict=True)})

    batch = F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int")
    asked = queries.withColumn("batch", batch).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    offered = items.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    found = asked.groupBy("shard", "batch").cogroup(offered.groupBy("shard", "batch")).applyInArrow(search, "query_id bigint, item_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "item_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all ``embeddings`` for each one whose vec_id is divisible by 100."""
    rows = read_table(spark, folder, "embeddings").where(finite(F.col("embedding")))
    items = rows.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("weights"))
    found = top_k(items.where("id % 100 = 0"), items, 10)
    return found.select("query_id", "rank", F.col("item_id").alias("vec_id"), "score")
