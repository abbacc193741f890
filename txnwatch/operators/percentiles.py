"""Percentiles of amounts per month and over trailing months, from small summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.operators.common import distinct_txns
from txnwatch.session import save

#: Evenly spaced percentiles that a month's summary holds, and the precision at which they are found.
STEPS, ACCURACY = 1000, 10_000
PERCENTILES = {"p50": 0.50, "p95": 0.95, "p99": 0.99}


def amount_summaries(tx: DataFrame, acc: DataFrame) -> DataFrame:
    """``account_type, month, txn_count, amounts``: per type and month the evenly spaced percentiles of the amounts.

    Tasks summarise their own rows first, so a busy account or month is never held in one place.
    """
    month = F.trunc(F.to_date("txn_date"), "MM").alias("month")
    txns = distinct_txns(tx, "txn_id", "account_id", "txn_date", "amount").select("account_id", month, "amount")
    typed = txns.join(acc.select("account_id", "account_type"), "account_id")
    shares = [(i + 0.5) / STEPS for i in range(STEPS)]
    return typed.groupBy("account_type", "month").agg(
        F.count(F.lit(1)).alias("txn_count"), F.percentile_approx("amount", shares, ACCURACY).alias("amounts")
    )


def _merged(summaries: DataFrame, suffix: str) -> DataFrame:
    """Percentiles of all summaries with the same type and month, each weighing as many amounts as it stands for."""
    points = summaries.select("account_type", "month", "txn_count", F.explode("amounts").alias("amount"))
    points = points.groupBy("account_type", "month", "amount").agg(F.sum("txn_count").alias("weight"))
    group = Window.partitionBy("account_type", "month")
    reached = F.sum("weight").over(group.orderBy("amount")) / F.sum("weight").over(group)
    found = [F.min(F.when(F.col("reached") >= share, F.col("amount"))).alias(name + suffix) for name, share in PERCENTILES.items()]
    return points.withColumn("reached", reached).groupBy("account_type", "month").agg(*found)


def monthly_amount_percentiles(tx: DataFrame, acc: DataFrame, months: int = 12) -> DataFrame:
    """Estimated median, 95th and 99th percentile of amounts per account type, by month and trailing year.

    An estimate is an amount that occurs, and its rank is off by at most half a percent of the
    amounts. Transactions are read once: each month is reduced to a summary of a thousand
    amounts, and a trailing year merges the summaries of its ``months`` months. Months without
    transactions have no row.
    """
    summaries = save(amount_summaries(tx, acc))
    own = summaries.select("account_type", "month", "txn_count")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    spread = summaries.select("*", ahead).withColumn("month", F.add_months("month", F.col("ahead")))
    trailing = spread.join(own.select("account_type", "month"), ["account_type", "month"], "left_semi")
    keys = ["account_type", "month"]
    return own.join(_merged(summaries, ""), keys).join(_merged(trailing, f"_{months}m"), keys)
