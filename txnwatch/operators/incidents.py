"""Incidents for investigators: bursts of payments, and merchants where account details leak."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.operators.detect import previous_within


def transaction_bursts(tx: DataFrame, max_minutes: int = 5, bucket_seconds: int = 3600) -> DataFrame:
    """Unbroken runs of at least two transactions of an account, each shortly after the one before.

    A transaction continues a burst if it comes at most ``max_minutes`` whole minutes, cut
    toward zero, after the account's previous one. Bursts may last for hours and cross
    midnight. Each has its first and last time, its transactions, how many of them are
    flagged, and their exact total.

    Runs are first built within (account, time bucket). Only the first and last run of a
    bucket can go on in a neighbouring one, so the step that joins them along an account
    sees two rows per bucket, however many transactions a busy account has.
    """
    horizon = (max_minutes + 1) * 60
    rows = previous_within(tx, horizon, max(bucket_seconds, horizon), carry=("amount", "is_flagged"))
    in_bucket = Window.partitionBy("account_id", "bucket")
    # Run 0 of a bucket continues the last run of the bucket before it.
    number = F.count_if(F.col("prev_txn_date").isNull()).over(in_bucket.orderBy("txn_date", "txn_id"))
    runs = (
        rows.withColumn("run", number)
        .groupBy("account_id", "bucket", "run")
        .agg(
            F.min("txn_date").alias("started_at"),
            F.max("txn_date").alias("ended_at"),
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(F.col("is_flagged") == 1).alias("flagged_count"),
            F.sum("amount").alias("total_amount"),
        )
        .withColumn("last_run", F.max("run").over(in_bucket))
    )
    at_edge = (F.col("run") == 0) | (F.col("run") == F.col("last_run"))
    along = Window.partitionBy("account_id").orderBy("bucket", "run")
    joined = (
        runs.where(at_edge)
        .withColumn("burst", F.count_if(F.col("run") > 0).over(along))
        .groupBy("account_id", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("flagged_count").alias("flagged_count"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    columns = ["account_id", "started_at", "ended_at", "txn_count", "flagged_count"]
    total = F.col("total_amount").cast("decimal(25,2)").alias("total_amount")
    whole = runs.where(~at_edge).select(*columns, total).unionByName(joined.select(*columns, total))
    return whole.where(F.col("txn_count") > 1)


def compromised_merchants(tx: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant, its paying accounts and those with a flagged transaction elsewhere soon after.

    Soon means strictly later than some visit by at most ``days`` times 24 hours; elsewhere
    means at another merchant or at none. Merchants compare exactly, and rows without one
    are no visits. Repeated rows change nothing.

    An account's visits to a merchant on one day look ahead over one unbroken span of time,
    from the first visit until ``days`` after the last one. So transactions are reduced to a row
    per account, merchant and day. Within the span, only the first and the last day need times;
    for the days between it is enough to know the merchants with flagged transactions.
    """
    if days < 2:
        raise ValueError("days must be at least 2")
    flagged_at = F.when(F.col("is_flagged") == 1, F.col("txn_date"))
    day = F.date_diff(F.to_date("txn_date"), F.lit("1970-01-01").cast("date"))
    visits = tx.groupBy("account_id", "merchant", day.alias("day")).agg(
        F.min("txn_date").alias("first_visit"),
        F.max("txn_date").alias("last_visit"),
        F.min(flagged_at).alias("first_flag"),
        F.max(flagged_at).alias("last_flag"),
    )
    same_day = Window.partitionBy("account_id", "day")
    flagged = F.col("first_flag").isNotNull()
    # The day's first and last flagged time, each with its merchant, and those of any other merchant.
    ends = visits.withColumns(
        {
            "first": F.min(F.when(flagged, F.struct("first_flag", "merchant"))).over(same_day),
            "last": F.max(F.when(flagged, F.struct("last_flag", "merchant"))).over(same_day),
        }
    ).withColumns(
        {
            "first_other": F.min(F.when(~F.col("merchant").eqNullSafe(F.col("first.merchant")), F.col("first_flag"))).over(same_day),
            "last_other": F.max(F.when(~F.col("merchant").eqNullSafe(F.col("last.merchant")), F.col("last_flag"))).over(same_day),
        }
    )
    account_days = ends.groupBy("account_id", "day").agg(
        F.min(F.struct("first.first_flag", "first.merchant", "first_other")).alias("first"),
        F.min(F.when(flagged, F.struct("merchant"))).alias("low"),
        F.max(F.when(flagged, F.struct("merchant"))).alias("high"),
    )
    # One row per account and day.
    calendar = Window.partitionBy("account_id").orderBy("day")
    # The last day of a span may be one without any transaction of the account, which has nothing to find.
    ahead = account_days.select(
        "account_id",
        "day",
        F.min("low").over(calendar.rangeBetween(1, days - 1)).alias("low"),
        F.max("high").over(calendar.rangeBetween(1, days - 1)).alias("high"),
        F.min("first").over(calendar.rangeBetween(days, days)).alias("final"),
    )
    merchant = F.col("merchant")
    elsewhere = lambda other: ~merchant.eqNullSafe(other)
    last = F.when(elsewhere(F.col("last.merchant")), F.col("last.last_flag")).otherwise(F.col("last_other"))
    final = F.when(elsewhere(F.col("final.merchant")), F.col("final.first_flag")).otherwise(F.col("final.first_other"))
    leaked = (
        F.coalesce(last > F.col("first_visit"), F.lit(False))
        | (F.col("low").isNotNull() & (elsewhere(F.col("low.merchant")) | elsewhere(F.col("high.merchant"))))
        | F.coalesce(final <= F.timestamp_add("DAY", F.lit(days), F.col("last_visit")), F.lit(False))
    )
    accounts = (
        ends.where(merchant.isNotNull())
        .select("account_id", "day", "merchant", "first_visit", "last_visit", "last", "last_other")
        .join(ahead, ["account_id", "day"])
        .groupBy("merchant", "account_id")
        .agg(F.bool_or(leaked).alias("leaked"))
    )
    counted = accounts.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("leaked").alias("later_flagged_accounts")
    )
    return counted.withColumn("later_flagged_share", F.col("later_flagged_accounts") / F.col("accounts"))
