"""Table upkeep: typing the raw feed, surrogate ids, city fill, sampled flags, derived
alerts, cascading deletes and partitioned appends."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch import schema as S
from txnwatch.functions.hashing import seeded_choice, seeded_hash
from txnwatch.functions.times import whole_second
from txnwatch.operators.common import distinct_txns
from txnwatch.session import checkpoint_root

# A valid feed amount: 1 to 13 digits, optionally a point and 1 or 2 digits, nothing else.
AMOUNT_PATTERN = r"^[0-9]{1,13}(\.[0-9]{1,2})?\z"


def dedupe_transactions(tx: DataFrame) -> DataFrame:
    """One row per txn_id with its values unchanged (copies of a txn_id are identical)."""
    return distinct_txns(tx, *[f.name for f in S.TRANSACTIONS.fields])


def _fits(c: str, n: int) -> Column:
    return F.coalesce(F.char_length(F.col(c)) <= F.lit(n), F.lit(True))


def _feed_reason(known_account: Column | None) -> Column:
    """The first reason a feed line cannot be loaded, or NULL when it can."""
    amount_ok = F.coalesce(F.trim(F.col("amount")).rlike(AMOUNT_PATTERN), F.lit(False))
    lengths = S.MAX_LENGTH["bank_txns"]
    short = _fits("txn_type", lengths["txn_type"]) & _fits("merchant", lengths["merchant"]) & _fits(
        "city", lengths["city"]
    )
    reason = (
        F.when(F.col("account_id").isNull(), F.lit("missing_account"))
        .when(F.col("txn_date").isNull(), F.lit("missing_txn_date"))
        .when(F.col("txn_type").isNull(), F.lit("missing_txn_type"))
        .when(~amount_ok, F.lit("bad_amount"))
        .when(~short, F.lit("too_long"))
    )
    if known_account is not None:
        reason = reason.when(~known_account, F.lit("unknown_account"))
    return reason


def _typed_feed_columns() -> list[Column]:
    return [
        "batch_id",
        "line_no",
        "src_ref",
        "account_id",
        whole_second(F.col("txn_date")).alias("txn_date"),
        F.trim(F.col("amount")).cast(S.MONEY).alias("amount"),
        "txn_type",
        "merchant",
        "city",
        F.lit(0).cast("int").alias("is_flagged"),
    ]


def conform_txn_feed(feed: DataFrame) -> DataFrame:
    """Valid feed lines cast to the declared transaction types, with is_flagged 0.

    Valid means account, time and type present, an amount of at most 13 digits and two
    decimals (spaces around it allowed), and text within the declared lengths. Times are
    cut to the whole second. Lines are not checked against the accounts table here.
    """
    return feed.where(_feed_reason(None).isNull()).select(*_typed_feed_columns())


def _with_home(feed: DataFrame, acc: DataFrame) -> DataFrame:
    home = acc.select("account_id", F.col("city").alias("home_city"), F.lit(True).alias("known"))
    return feed.join(home, "account_id", "left").withColumn("known", F.coalesce(F.col("known"), F.lit(False)))


def classify_feed(feed: DataFrame, acc: DataFrame) -> DataFrame:
    """Every feed line with its account's home city and the first reason it is rejected.

    ``reason`` is NULL for a loadable line: conformed and with a known account.
    """
    j = _with_home(feed, acc)
    return j.withColumn("reason", _feed_reason(F.col("known")))


def feed_quarantine(feed: DataFrame, acc: DataFrame) -> DataFrame:
    """Feed lines that cannot be loaded, each with the first failing reason and the raw amount."""
    return (
        classify_feed(feed, acc)
        .where(F.col("reason").isNotNull())
        .select("batch_id", "line_no", "src_ref", "reason", F.col("amount").alias("raw_amount"))
    )


def loadable_feed(feed: DataFrame, acc: DataFrame) -> DataFrame:
    """Lines that conform and have a known account, typed, with the home city filled in."""
    c = classify_feed(feed, acc).where(F.col("reason").isNull())
    typed = c.select(*_typed_feed_columns(), "home_city")
    return typed.withColumn("city", F.coalesce(F.col("city"), F.col("home_city"))).drop("home_city")


def first_per_source(lines: DataFrame) -> DataFrame:
    """The first line, by (batch_id, line_no), of every src_ref."""
    w = Window.partitionBy("src_ref").orderBy("batch_id", "line_no")
    return lines.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def fill_home_city(feed: DataFrame, acc: DataFrame) -> DataFrame:
    """Each feed line's own city when given (kept as sent), else its account's home city.

    Only lines without a city take part in the accounts join.
    """
    own = feed.where(F.col("city").isNotNull()).select("batch_id", "line_no", "account_id", "city")
    home = acc.select("account_id", F.col("city").alias("home_city"))
    filled = (
        feed.where(F.col("city").isNull())
        .select("batch_id", "line_no", "account_id")
        .join(home, "account_id", "left")
        .select("batch_id", "line_no", "account_id", F.col("home_city").alias("city"))
    )
    return own.unionByName(filled)


def repair_txn_cities(tx: DataFrame, acc: DataFrame) -> DataFrame:
    """Distinct transactions with a missing city filled from the account's home city."""
    d = distinct_txns(tx, "txn_id", "account_id", "city")
    home = acc.select("account_id", F.col("city").alias("home_city"))
    filled = (
        d.where(F.col("city").isNull())
        .join(home, "account_id", "left")
        .select("txn_id", "account_id", F.col("home_city").alias("city"))
    )
    return d.where(F.col("city").isNotNull()).unionByName(filled)


def assign_ids(df: DataFrame, order_by: list[str], start: Column | int, id_col: str) -> DataFrame:
    """Dense surrogate ids ``start, start + 1, ...`` in ``order_by`` order (a total order).

    Rows are range-partitioned and sorted on the order, the result is checkpointed so
    that every later pass sees the same partitions, and each row's id is its position in
    its partition plus the number of rows in earlier partitions. Only one row per
    partition reaches the offsets step; no task ever holds more than its own range.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    pos = ranged.withColumn("_pos", F.monotonically_increasing_id())
    pos = pos.withColumn("_part", F.shiftright("_pos", 33)).withColumn(
        "_local", F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    # One row per partition, so the broadcast is bounded by the partition count.
    out = pos.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (start_col + F.col("_offset") + F.col("_local")).cast("bigint")
    )
    return out.drop("_pos", "_part", "_local", "_offset")


def next_id(df: DataFrame, id_col: str) -> Column:
    """1 + the largest value of ``id_col`` (1 for an empty table), as a scalar column."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0)) + 1).scalar()


def assign_txn_ids(lines: DataFrame, tx: DataFrame) -> DataFrame:
    """New transactions get consecutive txn_ids after the largest existing one, in feed order."""
    return assign_ids(lines, ["batch_id", "line_no"], next_id(tx, "txn_id"), "txn_id")


def sample_flags(keys: DataFrame, key: str, rate: float | Decimal = Decimal("0.05"), seed: int = 42) -> DataFrame:
    """Flag exactly ``floor(n * rate)`` of the distinct ``key`` values, without replacement.

    Each key gets a seeded 64-bit hash; the keys with the smallest (hash, key) are flagged,
    so every key has the same chance and the choice does not depend on partitioning. The
    cut-off is found from two 16-bit histograms of the hash (at most 65,536 rows each
    reach the driver), and only the few keys sharing the boundary histogram cell are
    ranked exactly.
    """
    checkpoint_root(keys.sparkSession)
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    hashed = distinct.withColumn("_h", seeded_hash(seed, F.col(key), salt="flag"))
    hashed = hashed.withColumn("_b1", F.shiftright("_h", 48)).withColumn(
        "_b2", F.shiftright("_h", 32).bitwiseAND(F.lit(0xFFFF))
    )
    # Counted, histogrammed twice and flagged: computed once, read four times.
    hashed = hashed.checkpoint(eager=True)
    n = hashed.count()
    k = int(math.floor(Decimal(n) * Decimal(str(rate))))
    if k <= 0:
        return hashed.select(key, F.lit(0).alias("is_flagged"))
    if k >= n:
        return hashed.select(key, F.lit(1).alias("is_flagged"))
    b1, need = _cut(hashed.groupBy("_b1").count().collect(), k)
    cell = hashed.where(F.col("_b1") == b1)
    b2, need = _cut(cell.groupBy("_b2").count().collect(), need)
    boundary = cell.where(F.col("_b2") == b2)
    chosen = boundary.orderBy("_h", key).limit(need).select(key, F.lit(True).alias("_chosen"))
    # The boundary cell holds about n / 2**32 keys, so this side is small.
    flagged = hashed.join(F.broadcast(chosen), key, "left")
    flag = (
        (F.col("_b1") < b1)
        | ((F.col("_b1") == b1) & (F.col("_b2") < b2))
        | F.coalesce(F.col("_chosen"), F.lit(False))
    )
    return flagged.select(key, flag.cast("int").alias("is_flagged"))


def _cut(hist, k: int) -> tuple[int, int]:
    """The histogram cell holding the k-th smallest item and how many are needed from it."""
    below = 0
    for row in sorted(hist, key=lambda r: r[0]):
        if below + row["count"] >= k:
            return row[0], k - below
        below += row["count"]
    raise ValueError("k exceeds the histogram total")


def derive_alerts(
    tx: DataFrame, existing: DataFrame, rules: DataFrame, seed: int = 42, max_delay: int = 300
) -> DataFrame:
    """One new alert per flagged transaction that has no alert yet.

    The rule label is a seeded choice among the rule table's names, ``flagged_at`` is the
    transaction time cut to the whole second plus a seeded 1 to ``max_delay`` seconds,
    and alert ids continue densely after the largest existing one. Running again with the
    output added to ``existing`` creates nothing.
    """
    flagged = tx.where(F.col("is_flagged") == 1).select("txn_id", "txn_date").dropDuplicates(["txn_id"])
    new = flagged.join(existing.select("txn_id"), "txn_id", "left_anti")
    # The rule table is a fixed, tiny dimension; its position is the draw's target.
    ranked_rules = rules.select(
        (F.row_number().over(Window.orderBy("rule_no")) - 1).alias("_pick"), F.col("rule_name").alias("rule_triggered")
    )
    n_rules = rules.count()
    picked = new.withColumn("_pick", seeded_choice(seed, n_rules, F.col("txn_id"), salt="rule")).join(
        F.broadcast(ranked_rules), "_pick"
    )
    delay = seeded_choice(seed, max_delay, F.col("txn_id"), salt="delay") + 1
    timed = picked.select(
        "txn_id",
        "rule_triggered",
        F.timestamp_add("SECOND", delay, whole_second(F.col("txn_date"))).alias("flagged_at"),
    )
    ided = assign_ids(timed, ["txn_id"], next_id(existing, "alert_id"), "alert_id")
    return ided.select("alert_id", "txn_id", "rule_triggered", "flagged_at")


def _removed(table: str, ids: DataFrame, col: str) -> DataFrame:
    return ids.select(F.lit(table).alias("table_name"), F.col(col).alias("row_id")).distinct()


def delete_accounts(acc: DataFrame, tx: DataFrame, al: DataFrame, account_keys: DataFrame):
    """Remove accounts with all their transactions and those transactions' alerts.

    ``account_keys`` holds an ``account_id`` column. Returns ``(accounts, transactions,
    alerts, removed)``: the three surviving tables and one (table_name, row_id) row per
    removed key.
    """
    doomed = acc.select("account_id").join(account_keys.select("account_id"), "account_id", "left_semi")
    doomed_txns = tx.select("txn_id", "account_id").join(doomed, "account_id", "left_semi").select("txn_id")
    doomed_alerts = al.join(doomed_txns, "txn_id", "left_semi")
    survivors = (
        acc.join(doomed, "account_id", "left_anti"),
        tx.join(doomed, "account_id", "left_anti"),
        al.join(doomed_txns, "txn_id", "left_anti"),
    )
    removed = (
        _removed("bank_accounts", doomed, "account_id")
        .unionByName(_removed("bank_txns", doomed_txns, "txn_id"))
        .unionByName(_removed("fraud_alerts", doomed_alerts, "alert_id"))
    )
    return (*survivors, removed)


def delete_transactions(tx: DataFrame, al: DataFrame, txn_keys: DataFrame):
    """Remove the transactions in ``txn_keys`` (all copies) and every alert on them.

    Alerts on a listed txn_id go even when its transaction row is already missing.
    Returns ``(transactions, alerts, removed)``.
    """
    keys = txn_keys.select("txn_id")
    doomed_txns = tx.select("txn_id").join(keys, "txn_id", "left_semi")
    doomed_alerts = al.join(keys, "txn_id", "left_semi")
    removed = _removed("bank_txns", doomed_txns, "txn_id").unionByName(
        _removed("fraud_alerts", doomed_alerts, "alert_id")
    )
    return tx.join(keys, "txn_id", "left_anti"), al.join(keys, "txn_id", "left_anti"), removed


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast to a table's declared schema; a missing is_flagged becomes 0, other missing columns NULL."""
    cols = []
    for f in S.SCHEMAS[table].fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "is_flagged":
            cols.append(F.lit(0).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def with_txn_month(tx: DataFrame) -> DataFrame:
    """Add txn_month, the first day of the calendar month of txn_date (the partition key)."""
    return tx.withColumn("txn_month", F.trunc(F.to_date("txn_date"), "MM"))


def append_transactions(tx: DataFrame, path: str) -> None:
    """Append transaction rows to a month-partitioned table folder, creating it when absent.

    Each task sorts its rows by month and writes one file per month it holds, so no
    shuffle is needed and a busy month is spread over all tasks; existing files are
    never rewritten.
    """
    rows = with_txn_month(conform(tx, "bank_txns"))
    rows.write.mode("append").partitionBy("txn_month").parquet(path)


def read_transactions_table(spark, path: str) -> DataFrame:
    """Read a month-partitioned transactions folder written by ``append_transactions``."""
    from pyspark.sql import types as T

    full = T.StructType(S.TRANSACTIONS.fields + [T.StructField("txn_month", T.DateType())])
    return spark.read.schema(full).parquet(path)
