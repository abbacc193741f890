"""Streaming queries over the transaction, alert and feed streams.

Each ``*_stream`` function builds and starts a query and returns it; each ``run_*``
function drains the available input into ``out_dir`` and returns the final table.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch import schema as S
from txnwatch.functions.text import fold
from txnwatch.functions.times import epoch_micros, whole_second
from txnwatch.operators import upkeep
from txnwatch.operators.common import per_account
from txnwatch.streaming.core import (
    DEFAULT_LATENESS,
    EpochTable,
    drop_repeats,
    start,
    upsert_writer,
    with_event_time,
)

TXN_COLUMNS = [f.name for f in S.TRANSACTIONS.fields]


def _distinct_stream(txns: DataFrame, lateness: str | None) -> DataFrame:
    return drop_repeats(with_event_time(txns, "txn_date", lateness), "txn_id")


# Stateless detectors: filter, then drop repeats, then append.


def late_night_large_transfers_stream(txns: DataFrame, out_dir: str, lateness: str | None = DEFAULT_LATENESS):
    """Late-night large transfers, repeats dropped, appended to the file sink."""
    hour = F.hour("txn_date")
    hits = txns.where(
        (F.col("txn_type") == "Transfer") & (F.col("amount") >= F.lit(Decimal("100000.00"))) & (hour < 4)
    )
    return start(_distinct_stream(hits, lateness).select(*TXN_COLUMNS), out_dir, "append")


def round_amounts_stream(txns: DataFrame, out_dir: str, lateness: str | None = DEFAULT_LATENESS):
    """Positive multiples of 1,000.00, repeats dropped, appended to the file sink."""
    hits = txns.where((F.col("amount") > 0) & (F.col("amount") % F.lit(Decimal(1000)) == 0))
    return start(_distinct_stream(hits, lateness).select(*TXN_COLUMNS), out_dir, "append")


CITY_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("account_city", T.StringType()),
        T.StructField("txn_city", T.StringType()),
        T.StructField("amount", S.MONEY),
        T.StructField("txn_date", T.TimestampNTZType()),
        T.StructField("is_flagged", T.IntegerType()),
    ]
)
CITY_COLUMNS = CITY_SCHEMA.fieldNames()


def city_mismatch_stream(txns: DataFrame, accounts: DataFrame, out_dir: str, lateness: str | None = DEFAULT_LATENESS):
    """Stream-static join against the accounts table, folded city comparison, append."""
    home = (
        accounts.select("account_id", "customer_name", F.col("city").alias("account_city"))
        .where(F.col("account_city").isNotNull())
        .withColumn("home_key", fold(F.col("account_city")))
    )
    t = txns.where(F.col("city").isNotNull()).withColumnRenamed("city", "txn_city")
    differs = (F.col("txn_city") != F.col("account_city")) & (fold(F.col("txn_city")) != F.col("home_key"))
    hits = t.join(per_account(home), "account_id").where(differs)
    return start(_distinct_stream(hits, lateness).select(*CITY_COLUMNS), out_dir, "append")


# Running aggregates: update mode into an upsert log.


DAILY_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("total", T.LongType()), T.StructField("flagged", T.LongType())]
)


def daily_trend_stream(txns: DataFrame, out_dir: str, lateness: str | None = DEFAULT_LATENESS):
    """Per calendar day: distinct transactions and flagged ones, counting late rows too."""
    d = _distinct_stream(txns, lateness)
    agg = d.groupBy(F.to_date("txn_date").alias("day")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_flagged") == 1).alias("flagged")
    )
    return start(agg, out_dir, "update", upsert_writer(EpochTable(out_dir, "updates")))


HIGH_FREQ_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("txn_day", T.DateType()),
        T.StructField("txns_that_day", T.LongType()),
    ]
)


def high_frequency_stream(
    txns: DataFrame, accounts: DataFrame, out_dir: str, threshold: int = 10, lateness: str | None = DEFAULT_LATENESS
):
    """Account-days of existing accounts as soon as they pass ``threshold`` transactions."""
    t = txns.join(accounts.select("account_id", "customer_name"), "account_id")
    agg = (
        _distinct_stream(t, lateness)
        .groupBy("account_id", "customer_name", F.to_date("txn_date").alias("txn_day"))
        .agg(F.count(F.lit(1)).alias("txns_that_day"))
        .where(F.col("txns_that_day") > threshold)
    )
    return start(agg, out_dir, "update", upsert_writer(EpochTable(out_dir, "updates")))


ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("txn_day", T.DateType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("flagged_count", T.LongType()),
        T.StructField("total_amount", T.DecimalType(25, 2)),
        T.StructField("first_txn_at", T.TimestampNTZType()),
        T.StructField("last_txn_at", T.TimestampNTZType()),
    ]
)


def account_daily_activity_stream(txns: DataFrame, out_dir: str, lateness: str | None = DEFAULT_LATENESS):
    """Per account and day: count, flagged count, exact volume, first and last time, kept current."""
    agg = _distinct_stream(txns, lateness).groupBy("account_id", F.to_date("txn_date").alias("txn_day")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("is_flagged") == 1).alias("flagged_count"),
        F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
        F.min("txn_date").alias("first_txn_at"),
        F.max("txn_date").alias("last_txn_at"),
    )
    return start(agg, out_dir, "update", upsert_writer(EpochTable(out_dir, "updates")))


TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("total", T.DecimalType(25, 2)),
        T.StructField("flagged", T.LongType()),
    ]
)


def txn_totals_stream(txns: DataFrame, accounts: DataFrame, out_dir: str, lateness: str | None = DEFAULT_LATENESS):
    """Running count, exact amount total and flag sum over transactions of existing accounts."""
    t = txns.join(accounts.select("account_id"), "account_id", "left_semi")
    agg = _distinct_stream(t, lateness).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").cast("decimal(25,2)").alias("total"),
        F.sum("is_flagged").alias("flagged"),
    )
    return start(agg, out_dir, "update", upsert_writer(EpochTable(out_dir, "updates")))


ALERT_COUNT_SCHEMA = T.StructType([T.StructField("total_alerts", T.LongType())])


def alert_count_stream(alerts: DataFrame, out_dir: str):
    """Running count of alert rows (alerts are unique, so no dedupe is needed)."""
    agg = alerts.agg(F.count(F.lit(1)).alias("total_alerts"))
    return start(agg, out_dir, "update", upsert_writer(EpochTable(out_dir, "updates")))


RULE_COUNT_SCHEMA = T.StructType(
    [T.StructField("rule_triggered", T.StringType()), T.StructField("total", T.LongType())]
)


def alerts_by_rule_stream(alerts: DataFrame, out_dir: str):
    """Running alert count per exact rule label."""
    agg = alerts.groupBy("rule_triggered").agg(F.count(F.lit(1)).alias("total"))
    return start(agg, out_dir, "update", upsert_writer(EpochTable(out_dir, "updates")))


VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("account_type", T.StringType()),
        T.StructField("total_transactions", T.LongType()),
        T.StructField("total_amount", T.DecimalType(25, 2)),
        T.StructField("total_flagged", T.LongType()),
    ]
)


def volume_by_account_type_stream(
    txns: DataFrame, accounts: DataFrame, out_dir: str, lateness: str | None = DEFAULT_LATENESS
):
    """Running per-type count, exact total and flag sum over transactions of existing accounts."""
    t = txns.join(accounts.select("account_id", "account_type"), "account_id")
    agg = (
        _distinct_stream(t, lateness)
        .groupBy("account_type")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
            F.sum("is_flagged").alias("total_flagged"),
        )
    )
    return start(agg, out_dir, "update", upsert_writer(EpochTable(out_dir, "updates")))


# Successive transactions with late data: state kept as a table of seen rows.


RAPID_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("txn_micros", T.LongType()),
        T.StructField("prev_micros", T.LongType()),
        T.StructField("mins_since_last", T.LongType()),
    ]
)
SEEN_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("micros", T.LongType()),
        T.StructField("is_context", T.BooleanType()),
        T.StructField("week", T.LongType()),
    ]
)


def _slots(rows: DataFrame, horizon_us: int, bucket_us: int) -> DataFrame:
    """Each row in its own time bucket, plus a context copy in the next bucket when near its start."""
    own = F.floor(F.col("micros") / F.lit(bucket_us))
    ahead = F.floor((F.col("micros") + F.lit(horizon_us)) / F.lit(bucket_us))
    slots = F.when(
        ahead != own,
        F.array(
            F.struct(own.alias("bucket"), F.lit(False).alias("is_context")),
            F.struct(ahead.alias("bucket"), F.lit(True).alias("is_context")),
        ),
    ).otherwise(F.array(F.struct(own.alias("bucket"), F.lit(False).alias("is_context"))))
    return rows.select("account_id", "txn_id", "micros", F.explode(slots).alias("s")).select(
        "account_id",
        F.col("s.bucket").cast("long").alias("bucket"),
        "txn_id",
        "micros",
        F.col("s.is_context").alias("is_context"),
        F.floor(F.col("s.bucket") * F.lit(bucket_us) / F.lit(7 * 86_400_000_000)).cast("long").alias("week"),
    )


def rapid_successive_stream(
    txns: DataFrame, out_dir: str, max_minutes: int = 5, bucket_seconds: int = 3600
):
    """Successive transactions at most ``max_minutes`` whole minutes apart, late rows included.

    Rows are slotted by (account, time bucket) with context copies into the next
    bucket, as in the batch detector. Every epoch reads back only the stored rows of
    the buckets it touches (the seen-rows table is partitioned by week, so the read is
    pruned), windows them together with the new rows, and emits each match whose
    transaction or predecessor is new. Repeated rows are recognised against the stored
    rows, so no row is ever dropped for lateness. The sink keeps, per txn_id, the newest
    emission.
    """
    spark = txns.sparkSession
    horizon_us = (max_minutes + 1) * 60 * 1_000_000
    bucket_us = bucket_seconds * 1_000_000
    if horizon_us > bucket_us:
        raise ValueError("the bucket must be at least max_minutes + 1 minutes long")
    seen = EpochTable(out_dir, "seen")
    updates = EpochTable(out_dir, "updates")
    rows = txns.select("account_id", "txn_id", epoch_micros(F.col("txn_date")).alias("micros"))

    def write(batch: DataFrame, epoch: int) -> None:
        fresh = _slots(batch.dropDuplicates(["txn_id"]), horizon_us, bucket_us).withColumn("is_new", F.lit(1)).persist()
        weeks = [r[0] for r in fresh.select("week").distinct().collect()]
        keys = fresh.select("account_id", "bucket").distinct()
        stored = (
            seen.read(spark, SEEN_SCHEMA, before=epoch)
            .where(F.col("week").isin(weeks))
            .drop("epoch")
            .join(keys, ["account_id", "bucket"], "left_semi")
            .withColumn("is_new", F.lit(0))
        )
        merged = stored.unionByName(fresh).groupBy("account_id", "bucket", "txn_id", "micros", "is_context", "week").agg(
            F.min("is_new").alias("is_new")
        )
        w = Window.partitionBy("account_id", "bucket").orderBy("micros", "txn_id")
        lagged = merged.select(
            "*",
            F.lag("micros").over(w).alias("prev_micros"),
            F.lag("is_new").over(w).alias("prev_new"),
        )
        gap = F.col("micros") - F.col("prev_micros")
        hits = lagged.where(
            ~F.col("is_context")
            & F.col("prev_micros").isNotNull()
            & (gap < horizon_us)
            & ((F.col("is_new") == 1) | (F.col("prev_new") == 1))
        ).select(
            "account_id",
            "txn_id",
            F.col("micros").alias("txn_micros"),
            "prev_micros",
            F.floor(gap / F.lit(60_000_000)).cast("long").alias("mins_since_last"),
        ).where(F.col("mins_since_last") <= max_minutes)
        updates.write(hits, epoch)
        news = merged.where(F.col("is_new") == 1).select(*SEEN_SCHEMA.fieldNames())
        seen.write(news.repartition("week"), epoch, partition_by=("week",))
        fresh.unpersist()

    return start(rows, out_dir, "append", write)


# Alerts joined to transactions that may arrive before or after them.


MATCH_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("rule_triggered", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("amount", T.DecimalType(15, 2)),
        T.StructField("txn_type", T.StringType()),
        T.StructField("txn_micros", T.LongType()),
        T.StructField("city", T.StringType()),
    ]
)


ARRIVAL_SCHEMA = T.StructType([*MATCH_SCHEMA.fields, T.StructField("is_alert", T.BooleanType())])
FOUND_SCHEMA = T.StructType([*MATCH_SCHEMA.fields, T.StructField("is_found", T.BooleanType())])


def alert_matches_stream(alerts: DataFrame, txns: DataFrame, out_dir: str, write: Callable[[DataFrame, int], None]):
    """Call ``write`` per epoch with new (alert, its transaction) pairs, whichever of the two arrives first.

    An alert may come any time before or after its transaction. All rows that arrive are kept
    as a table, and alerts without a transaction are carried from epoch to epoch; neither fills
    the memory of the state store. An epoch looks for the transactions of its own alerts in all
    rows so far, within their range of ids, and for those of carried alerts in its own rows. An
    alert that has found its transaction is not looked up again, so repeated rows add nothing.
    """
    spark = alerts.sparkSession
    arrivals, looked_up = EpochTable(out_dir, "arrivals"), EpochTable(out_dir, "alerts")
    of_alert = ["alert_id", "txn_id", "rule_triggered"]
    of_txn = [c for c in MATCH_SCHEMA.fieldNames() if c not in of_alert]

    def match(batch: DataFrame, epoch: int) -> None:
        # Alerts and transactions come in files of their own already: parting them here would sort every row.
        arrivals.write(batch, epoch)
        rows = arrivals.read(spark, ARRIVAL_SCHEMA, before=epoch + 1)
        new = rows.where(F.col("is_alert") & (F.col("epoch") == epoch)).select(*of_alert)
        low, high = new.agg(F.min("txn_id"), F.max("txn_id")).first()
        wanted = F.col("epoch") == epoch
        if low is not None:
            wanted = wanted | F.col("txn_id").between(low, high)
        found = rows.where(~F.col("is_alert") & wanted).select("txn_id", *of_txn)

        prev = looked_up.latest_epoch(spark, epoch)
        if prev is not None:
            carried = looked_up.read_epoch(spark, FOUND_SCHEMA, prev).where(~F.col("is_found"))
            new = new.unionByName(carried.select(*of_alert))
        # Few transactions have an alert: only these are checked for repeated rows.
        found = found.join(new.select("txn_id"), "txn_id", "left_semi").dropDuplicates(["txn_id", "txn_micros"])
        pairs = new.join(found.withColumn("is_found", F.lit(True)), "txn_id", "left")
        pairs = pairs.withColumn("is_found", F.coalesce("is_found", F.lit(False)))
        looked_up.write(pairs.select(*FOUND_SCHEMA.fieldNames()), epoch, partition_by=("is_found",))
        write(looked_up.read_epoch(spark, FOUND_SCHEMA, epoch).where("is_found").select(*MATCH_SCHEMA.fieldNames()), epoch)

    t = txns.select(
        "txn_id", "account_id", "amount", "txn_type", epoch_micros(F.col("txn_date")).alias("txn_micros"), "city", F.lit(False).alias("is_alert")
    )
    a = alerts.select(*of_alert, F.lit(True).alias("is_alert"))
    both = a.unionByName(t, allowMissingColumns=True).select(*ARRIVAL_SCHEMA.fieldNames())
    return start(both, out_dir, "append", match)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("rule_triggered", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("total_alerts", T.LongType()),
        T.StructField("total_flagged_amount", T.DecimalType(25, 2)),
    ]
)


def alert_summary_stream(alerts: DataFrame, txns: DataFrame, accounts: DataFrame, out_dir: str):
    """Running alert summary: each epoch adds its matched alerts to the previous totals."""
    spark = alerts.sparkSession
    table = EpochTable(out_dir, "summary")
    types = accounts.select("account_id", "account_type")

    def write(batch: DataFrame, epoch: int) -> None:
        delta = (
            batch.join(types, "account_id")
            .groupBy("rule_triggered", "account_type")
            .agg(F.count(F.lit(1)).alias("total_alerts"), F.sum("amount").alias("total_flagged_amount"))
        )
        prev = table.latest_epoch(spark, epoch)
        if prev is not None:
            before = table.read(spark, SUMMARY_SCHEMA).where(F.col("epoch") == prev).drop("epoch")
            delta = before.unionByName(delta).groupBy("rule_triggered", "account_type").agg(
                F.sum("total_alerts").alias("total_alerts"), F.sum("total_flagged_amount").alias("total_flagged_amount")
            )
        table.write(
            delta.select(
                "rule_triggered",
                "account_type",
                F.col("total_alerts").cast("bigint"),
                F.col("total_flagged_amount").cast("decimal(25,2)"),
            ),
            epoch,
        )

    return alert_matches_stream(alerts, txns, out_dir, write)


RECENT_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("amount", T.DecimalType(15, 2)),
        T.StructField("txn_type", T.StringType()),
        T.StructField("rule_triggered", T.StringType()),
        T.StructField("txn_micros", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("home_city", T.StringType()),
    ]
)


def recent_alerts_stream(alerts: DataFrame, txns: DataFrame, accounts: DataFrame, out_dir: str, limit: int = 10):
    """The ``limit`` most recent alerted transactions, merged epoch by epoch (state: ``limit`` rows)."""
    spark = alerts.sparkSession
    table = EpochTable(out_dir, "top")
    home = accounts.select("account_id", "customer_name", "account_type", F.col("city").alias("home_city"))
    order = [F.desc("txn_micros"), F.asc("txn_id"), F.asc("alert_id")]

    def write(batch: DataFrame, epoch: int) -> None:
        cand = batch.join(home, "account_id").select(*RECENT_SCHEMA.fieldNames())
        prev = table.latest_epoch(spark, epoch)
        if prev is not None:
            cand = cand.unionByName(table.read(spark, RECENT_SCHEMA).where(F.col("epoch") == prev).drop("epoch"))
        table.write(cand.orderBy(*order).limit(limit), epoch)

    return alert_matches_stream(alerts, txns, out_dir, write)


# Writers of new rows: alerts for flagged transactions, and the typed feed.


def _last_alert_id(table: EpochTable, spark: SparkSession, epoch: int) -> int:
    """The largest alert id before ``epoch``. Ids grow by epoch, so only the newest one with alerts is read."""
    committed = table.committed(spark, before=epoch)
    for earlier in sorted(committed, reverse=True):
        top = spark.read.schema(S.ALERTS).parquet(committed[earlier]).agg(F.max("alert_id")).first()[0]
        if top is not None:
            return top
    return 0


INGEST_SCHEMA = T.StructType(
    [
        T.StructField("src_ref", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("txn_date", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(15, 2)),
        T.StructField("txn_type", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("src_ref", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_amount", T.StringType()),
    ]
)


def feed_quarantine_stream(feed: DataFrame, accounts: DataFrame, out_dir: str):
    """Rejected feed lines with their reason, appended to the file sink."""
    return start(upkeep.feed_quarantine(feed, accounts), out_dir, "append")


def txn_ingest_stream(feed: DataFrame, accounts: DataFrame, out_dir: str):
    """Type the loadable feed lines and load each src_ref once, from its first line by (batch_id, line_no).

    The stream's state knows every src_ref loaded, so written rows are never read again. All
    rows of a micro-batch carry its time; a src_ref whose first and last time are the same is
    new, any other was loaded by an earlier batch.
    """
    clean = EpochTable(out_dir, "bank_txns")
    others = [c for c in INGEST_SCHEMA.fieldNames() if c != "src_ref"]
    lines = upkeep.loadable_feed(feed, accounts).withColumn("arrived", F.current_timestamp())
    first = lines.groupBy("src_ref").agg(
        F.min_by(F.struct(*others), F.struct("batch_id", "line_no")).alias("line"),
        (F.min("arrived") == F.max("arrived")).alias("is_new"),
    )

    def write(batch: DataFrame, epoch: int) -> None:
        clean.write(batch.where("is_new").select("src_ref", "line.*"), epoch)

    return start(first, out_dir, "update", write)
