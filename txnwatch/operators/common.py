"""Building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Partitions over which the transactions of one account are spread to sum them up.
ACCOUNT_PARTS = 16


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many partitions as the session has for shuffles.

    Spark would merge partitions whose number isn't given until they are large, and then
    sorting or deduplicating one takes much memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_txns(tx: DataFrame, *columns: str) -> DataFrame:
    """One row per txn_id, projected to ``columns`` (all when none are given).

    Rows with the same txn_id are exact copies, so any copy may stand for the
    transaction. Rows are dealt by txn_id before they are deduplicated: few are copies, so
    a table of those that a scan has seen would fill memory and save no shuffling. Fixed-width projections dedupe on txn_id (a hash aggregate whose txn_id
    partitioning later joins on txn_id reuse); projections with text columns use a
    distinct over all projected columns, which also stays a hash aggregate. Both
    partitionings include txn_id, so they are uniform even when one account holds a
    large share of the rows.
    """
    cols = list(columns) if columns else tx.columns
    if "txn_id" not in cols:
        cols = ["txn_id", *cols]
    projected = deal(tx.select(*cols), "txn_id")
    if any(isinstance(f.dataType, (T.StringType, T.BinaryType)) for f in projected.schema.fields):
        return projected.distinct()
    return projected.dropDuplicates(["txn_id"])


def distinct_near_account(txns: DataFrame) -> DataFrame:
    """``txns`` without copies, each account's in a few partitions.

    So little is left to shuffle once each partition has summed up its part of an account, and
    no partition holds a whole hot account. All columns tell copies apart. Steps that
    start from the same ``txns`` share one shuffle.
    """
    part = F.pmod(F.xxhash64("txn_id"), F.lit(ACCOUNT_PARTS)).cast("int")
    return deal(txns.withColumn("part", part), "account_id", "part").distinct().drop("part")


def crowded_accounts(tx: DataFrame) -> list[int]:
    """The accounts with more transactions than an average shuffle partition, and a few others.

    They are at most as many as there are such partitions.
    """
    parts = int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = tx.select("account_id").freqItems(["account_id"], min(1.0, max(1 / parts, 0.0001))).first()
    return list(found[0] or [])


def top(df: DataFrame, order: Sequence[Column], limit: int | None) -> DataFrame:
    """The first ``limit`` rows in ``order`` (a per-partition top-k then a merge).

    With ``limit=None`` every row is kept and no global sort is paid for.
    """
    if limit is None:
        return df
    return df.orderBy(*order).limit(limit)


def splittable(accounts: DataFrame, *columns: str) -> DataFrame:
    """Account-sized rows for a join on account_id in which Spark can split a hot account.

    Spark splits a join only if both sides come straight from a shuffle. Results of
    aggregates or joins on account_id don't, so they are first dealt by ``columns`` too.
    These must be the same on every run: no floating-point sums.
    """
    return accounts.repartition("account_id", *columns)


def per_account(accounts: DataFrame) -> DataFrame:
    """Account-sized rows for a join on account_id that keeps these in memory, and not the transactions.

    Sorting both sides instead would take memory for all transactions of the largest account.
    """
    return accounts.hint("shuffle_hash")


def account_names(acc: DataFrame) -> DataFrame:
    return acc.select("account_id", "customer_name")
