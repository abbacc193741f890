"""Reports: per-type volumes, headline figures, daily trends and alert summaries.

Wherever a report groups by an account attribute, transactions are first aggregated
per account (a partial aggregate that also tames hot accounts) and only the
account-sized result is joined to the accounts table.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.money import cents, mean_money, millions, percent, rupees
from txnwatch.functions.times import moment, trailing_start
from txnwatch.operators.common import deal, distinct_txns, top


def per_account_totals(tx: DataFrame) -> DataFrame:
    """Per account_id: distinct transactions, exact amount sum and flag sum (NULL flags ignored)."""
    d = distinct_txns(tx, "txn_id", "account_id", "amount", "is_flagged")
    return d.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("total"),
        F.sum("is_flagged").alias("flagged"),
    )


def volume_by_account_type(tx: DataFrame, acc: DataFrame) -> DataFrame:
    """Transaction count, exact total, mean amount and flag sum per account type."""
    joined = per_account_totals(tx).join(acc.select("account_id", "account_type"), "account_id")
    g = joined.groupBy("account_type").agg(
        F.sum("n").alias("total_transactions"),
        F.sum("total").alias("total_amount"),
        F.sum("flagged").alias("total_flagged"),
    )
    out = g.select(
        "account_type",
        "total_transactions",
        F.col("total_amount").cast("decimal(25,2)").alias("total_amount"),
        mean_money(F.col("total_amount"), F.col("total_transactions")).alias("avg_amount"),
        "total_flagged",
    )
    return out.orderBy(F.desc("total_transactions"), F.asc("account_type"))


def flagged_by_account_type(tx: DataFrame, acc: DataFrame) -> DataFrame:
    """Total and flagged counts per account type (the matching columns of the volume report)."""
    v = volume_by_account_type(tx, acc)
    return v.select("account_type", "total_transactions", F.col("total_flagged").alias("flagged")).orderBy(
        F.desc("total_transactions"), F.asc("account_type")
    )


def alert_summary(al: DataFrame, tx: DataFrame, acc: DataFrame) -> DataFrame:
    """Alert count, exact amount total and mean per exact rule label and account type.

    An alert joins its (deduplicated) transaction, so a transaction with two alerts
    counts twice. Alerts are aggregated per (rule, account) before the account join.
    """
    d = distinct_txns(tx, "txn_id", "account_id", "amount")
    per = (
        al.select("txn_id", "rule_triggered")
        .join(d, "txn_id")
        .groupBy("rule_triggered", "account_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    )
    g = per.join(acc.select("account_id", "account_type"), "account_id").groupBy(
        "rule_triggered", "account_type"
    ).agg(F.sum("n").alias("total_alerts"), F.sum("total").alias("total_flagged_amount"))
    out = g.select(
        "rule_triggered",
        "account_type",
        "total_alerts",
        F.col("total_flagged_amount").cast("decimal(25,2)").alias("total_flagged_amount"),
        mean_money(F.col("total_flagged_amount"), F.col("total_alerts")).alias("avg_flagged_amount"),
    )
    return out.orderBy(F.desc("total_alerts"), F.asc("rule_triggered"), F.asc("account_type"))


def account_types(acc: DataFrame) -> DataFrame:
    """Distinct account types as stored, in binary string order."""
    return acc.select("account_type").distinct().orderBy("account_type")


def _kpi_columns(n, total, flagged, alerts):
    total_txns = F.coalesce(n, F.lit(0)).cast("bigint")
    return [
        total_txns.alias("total_txns"),
        millions(total).alias("vol_m"),
        flagged.cast("bigint").alias("flagged"),
        percent(flagged, total_txns, 2, 7).alias("flag_pct"),
        alerts.alias("total_alerts"),
    ]


def kpi_summary(tx: DataFrame, acc: DataFrame, al: DataFrame, account_type: str | None = None) -> DataFrame:
    """One row: transactions, volume in millions, flagged count and rate, and the alert count.

    The account-type filter reaches the transaction figures only; ``total_alerts`` always
    counts every alert row.
    """
    a = acc.select("account_id", "account_type")
    if account_type is not None:
        a = a.where(F.col("account_type") == F.lit(account_type))
    joined = per_account_totals(tx).join(a.select("account_id"), "account_id")
    alerts = al.agg(F.count(F.lit(1))).scalar()
    g = joined.agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("flagged").alias("flagged"))
    return g.select(*_kpi_columns(F.col("n"), F.col("total"), F.col("flagged"), alerts))


def kpi_by_account_type(tx: DataFrame, acc: DataFrame, al: DataFrame) -> DataFrame:
    """The headline figures for all accounts (account_type NULL) and for every stored type."""
    joined = per_account_totals(tx).join(acc.select("account_id", "account_type"), "account_id")
    sums = lambda *c: [F.sum(x).alias(x) for x in c]
    grouped = joined.groupBy("account_type").agg(*sums("n", "total", "flagged"))
    alerts = al.agg(F.count(F.lit(1))).scalar()
    everything = grouped.agg(*sums("n", "total", "flagged")).select(
        F.lit(None).cast("string").alias("account_type"),
        *_kpi_columns(F.col("n"), F.col("total"), F.col("flagged"), alerts),
    )
    by_type = (
        acc.select("account_type")
        .distinct()
        .join(grouped, "account_type", "left")
        .select("account_type", *_kpi_columns(F.col("n"), F.col("total"), F.col("flagged"), alerts))
    )
    return everything.unionByName(by_type)


def _trend_rows(tx: DataFrame, days: int, as_of: datetime.date | str | None) -> DataFrame:
    start = trailing_start(days, as_of)
    recent = tx.select("txn_id", "account_id", "txn_date", "is_flagged").where(F.col("txn_date") >= start)
    return recent.dropDuplicates(["txn_id"])


def daily_trend(
    tx: DataFrame,
    acc: DataFrame | None = None,
    account_type: str | None = None,
    days: int = 90,
    as_of: datetime.date | str | None = None,
) -> DataFrame:
    """Total and flagged transactions per calendar day since midnight ``days`` before ``as_of``.

    There is no upper bound, so later rows count. The lower bound is a plain predicate on
    txn_date and reaches the Parquet scan. Without a type every transaction counts;
    with a type only those of existing accounts of that type.
    """
    d = _trend_rows(tx, days, as_of)
    if account_type is not None:
        if acc is None:
            raise ValueError("account_type needs the accounts table")
        per = d.groupBy("account_id", F.to_date("txn_date").alias("day")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("is_flagged").alias("f")
        )
        chosen = acc.where(F.col("account_type") == F.lit(account_type)).select("account_id")
        g = per.join(chosen, "account_id").groupBy("day").agg(
            F.sum("n").alias("total"), F.sum("f").alias("flagged")
        )
    else:
        g = d.groupBy(F.to_date("txn_date").alias("day")).agg(
            F.count(F.lit(1)).alias("total"), F.sum("is_flagged").alias("flagged")
        )
    return g.select("day", F.col("total").cast("bigint"), F.col("flagged").cast("bigint")).orderBy("day")


def daily_trend_by_account_type(
    tx: DataFrame, acc: DataFrame, days: int = 90, as_of: datetime.date | str | None = None
) -> DataFrame:
    """The trailing daily trend for all accounts (account_type NULL) and for each type, in one pass."""
    d = _trend_rows(tx, days, as_of)
    per = d.groupBy("account_id", F.to_date("txn_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_flagged").alias("f")
    )
    typed = per.join(acc.select("account_id", "account_type"), "account_id", "left")
    rolled = typed.rollup("day", "account_type").agg(
        F.sum("n").alias("total"), F.sum("f").alias("flagged"), F.grouping_id().alias("gid")
    )
    overall = rolled.where(F.col("gid") == 1).select(
        F.lit(None).cast("string").alias("account_type"), "day", "total", "flagged"
    )
    by_type = rolled.where((F.col("gid") == 0) & F.col("account_type").isNotNull()).select(
        "account_type", "day", "total", "flagged"
    )
    return overall.unionByName(by_type).select(
        "account_type", "day", F.col("total").cast("bigint"), F.col("flagged").cast("bigint")
    )


def alerts_by_rule(al: DataFrame) -> DataFrame:
    """Alert rows per exact rule label."""
    return (
        al.groupBy("rule_triggered")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.asc("rule_triggered"))
    )


def _alerted(tx: DataFrame, acc: DataFrame, al: DataFrame) -> DataFrame:
    """One row per alert on an existing transaction of an existing account.

    Alerts meet the raw rows, and only the matches, a small share, are deduplicated.
    """
    rows = tx.select("txn_id", "account_id", "amount", "txn_type", "txn_date", "city")
    home = acc.select("account_id", "customer_name", "account_type", F.col("city").alias("home_city"))
    hits = rows.join(al.select("alert_id", "txn_id", "rule_triggered"), "txn_id").join(home, "account_id")
    return deal(hits, "txn_id").distinct()


def recent_alerts(
    tx: DataFrame, acc: DataFrame, al: DataFrame, limit: int | None = 10, first_days: int = 2
) -> DataFrame:
    """The most recent alerted transactions with a formatted amount and an exact city check.

    One row per alert (a transaction with two alerts appears twice), ordered by the
    transaction time. ``city_flag`` compares the two cities exactly; both NULL is the same.

    The newest transactions nearly always hold enough alerts, so only those of the last
    ``first_days`` days are read at first, by a bound that reaches the scan. As long as they hold
    too few, the span grows eightfold.
    """
    joined = _alerted(tx, acc, al)
    if limit is not None:
        oldest, newest = tx.agg(F.min("txn_date"), F.max("txn_date")).first()
        span = datetime.timedelta(days=first_days)
        while newest is not None and newest - span > oldest:
            recent = _alerted(tx.where(F.col("txn_date") >= moment(newest - span)), acc, al)
            if recent.limit(limit).count() == limit:
                joined = recent
                break
            span *= 8
    ranked = top(joined, [F.desc("txn_date"), F.asc("txn_id"), F.asc("alert_id")], limit)
    return ranked.select(
        "txn_id",
        "customer_name",
        "account_type",
        rupees(F.col("amount")).alias("amount"),
        "txn_type",
        "rule_triggered",
        "txn_date",
        F.when(F.col("city").eqNullSafe(F.col("home_city")), F.lit("✅ Same"))
        .otherwise(F.lit("🚨 Mismatch"))
        .alias("city_flag"),
    )


def flag_split(tx: DataFrame) -> DataFrame:
    """Clean and flagged transaction counts with their shares (a NULL flag is clean)."""
    d = distinct_txns(tx, "txn_id", "is_flagged")
    status = F.when(F.col("is_flagged") == 1, F.lit("flagged")).otherwise(F.lit("clean"))
    g = d.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("total"))
    # Two rows at most, so a window over all of them is one tiny task.
    whole = F.sum("total").over(Window.partitionBy(F.lit(0)))
    return g.select("status", "total", percent(F.col("total"), whole, 2, 5).alias("share_pct"))


def account_daily_activity(tx: DataFrame) -> DataFrame:
    """Per account and calendar day: count, flagged count, exact volume, first and last time."""
    d = distinct_txns(tx, "txn_id", "account_id", "txn_date", "amount", "is_flagged")
    g = d.groupBy("account_id", F.to_date("txn_date").alias("txn_day")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("is_flagged") == 1).alias("flagged_count"),
        F.sum("amount").alias("total_amount"),
        F.min("txn_date").alias("first_txn_at"),
        F.max("txn_date").alias("last_txn_at"),
    )
    return g.select(
        "account_id",
        "txn_day",
        "txn_count",
        "flagged_count",
        F.col("total_amount").cast("decimal(25,2)"),
        "first_txn_at",
        "last_txn_at",
    )


def merchant_concentration(tx: DataFrame, acc: DataFrame) -> DataFrame:
    """Per account, how much of its payee volume goes to its single largest merchant.

    Over distinct transactions with a merchant, of existing accounts: merchant_txns,
    merchants (distinct payees), merchant_volume (exact), the top merchant by volume
    (ties to the smaller name), its volume and its share in percent, rounded once to two
    decimals, half up. A high share flags accounts that funnel money to one payee.
    Two aggregation levels (per account and merchant, then per account) keep hot
    accounts in partial aggregates; no per-account window is needed.
    """
    d = distinct_txns(tx, "txn_id", "account_id", "merchant", "amount").where(F.col("merchant").isNotNull())
    per_payee = d.groupBy("account_id", "merchant").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("volume")
    )
    per_account = per_payee.groupBy("account_id").agg(
        F.sum("n").alias("merchant_txns"),
        F.count(F.lit(1)).alias("merchants"),
        F.sum("volume").alias("merchant_volume"),
        F.min(F.struct((-F.col("volume")).alias("neg_volume"), F.col("merchant"))).alias("top"),
    )
    joined = per_account.join(acc.select("account_id", "account_type"), "account_id")
    top_volume = (-F.col("top.neg_volume")).cast("decimal(25,2)")
    return joined.select(
        "account_id",
        "account_type",
        F.col("merchant_txns").cast("bigint"),
        F.col("merchants").cast("bigint"),
        F.col("merchant_volume").cast("decimal(25,2)").alias("merchant_volume"),
        F.col("top.merchant").alias("top_merchant"),
        top_volume.alias("top_merchant_volume"),
        percent(cents(top_volume), cents(F.col("merchant_volume")), 2, 5).alias("top_share_pct"),
    )
