"""Detection rules over transactions.

Each rule returns matching transactions. ``limit`` gives the reports' top-k views;
``limit=None`` returns every match, unordered, as the rule engine needs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.money import mean_money
from txnwatch.functions.text import fold
from txnwatch.functions.times import epoch_micros
from txnwatch.operators.common import ACCOUNT_PARTS, account_names, deal, distinct_txns, per_account, splittable, top

TXN_COLUMNS = ["txn_id", "account_id", "txn_date", "amount", "txn_type", "merchant", "city", "is_flagged"]


def account_day_counts(tx: DataFrame) -> DataFrame:
    """Per account and calendar day: distinct transactions and the flag sum (NULL flags ignored)."""
    d = distinct_txns(tx, "txn_id", "account_id", "txn_date", "is_flagged")
    return d.groupBy("account_id", F.to_date("txn_date").alias("txn_day")).agg(
        F.count(F.lit(1)).alias("txns_that_day"),
        F.sum("is_flagged").alias("flagged_count"),
    )


def high_frequency_accounts(
    tx: DataFrame, acc: DataFrame, threshold: int = 10, limit: int | None = 20
) -> DataFrame:
    """Account-days with more than ``threshold`` transactions on one calendar day.

    Counts are aggregated per account-day before the account join, so a hot account
    costs one partial-aggregate row per task instead of all its rows.
    """
    busy = account_day_counts(tx).where(F.col("txns_that_day") > threshold)
    out = busy.join(account_names(acc), "account_id").select(
        "account_id", "customer_name", "txn_day", "txns_that_day"
    )
    return top(out, [F.desc("txns_that_day"), F.asc("account_id"), F.asc("txn_day")], limit)


def high_frequency_detail(
    tx: DataFrame, acc: DataFrame, threshold: int = 10, limit: int | None = 15
) -> DataFrame:
    """Busy account-days with the account type and that day's flagged count."""
    busy = account_day_counts(tx).where(F.col("txns_that_day") > threshold)
    out = busy.join(acc.select("account_id", "customer_name", "account_type"), "account_id").select(
        "account_id", "customer_name", "account_type", "txn_day", "txns_that_day", "flagged_count"
    )
    return top(out, [F.desc("txns_that_day"), F.asc("account_id"), F.asc("txn_day")], limit)


def account_bounds(tx: DataFrame, k: float = 3) -> DataFrame:
    """``account_id, account_avg, bound``: the mean amount (exact, rounded to cents) and the outlier bound.

    The bound is the mean plus ``k`` population standard deviations over the account's
    distinct transactions. A population z-score cannot exceed ``sqrt(n - 1)``, so accounts
    with ``n <= k*k + 1`` transactions cannot have outliers and get no row, which also
    keeps boundary cases exact.
    """
    # An account lies in a few partitions only, so little is left to shuffle once each has summed it up.
    part = F.pmod(F.xxhash64("txn_id"), F.lit(ACCOUNT_PARTS)).cast("int").alias("part")
    rows = deal(tx.select("txn_id", "account_id", "amount", part), "account_id", "part")
    return (
        rows.dropDuplicates(["account_id", "part", "txn_id"])
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("total"),
            F.stddev_pop(F.col("amount").cast("double")).alias("sd"),
        )
        .where(F.col("n") > F.lit(k * k + 1))
        .select(
            "account_id",
            mean_money(F.col("total"), F.col("n")).alias("account_avg"),
            ((F.col("total") / F.col("n")).cast("double") + F.lit(float(k)) * F.col("sd")).alias("bound"),
        )
    )


def outlier_rows(tx: DataFrame, acc: DataFrame, k: float = 3) -> DataFrame:
    """Every transaction above its account's mean plus ``k`` population standard deviations.

    The account-sized statistics are joined to the raw rows, and only the matches, a small
    share, are deduplicated. Columns: the transaction's txn_id, account_id, txn_date, amount
    and is_flagged, the account's customer_name, and the columns of ``account_bounds``.
    """
    stats = splittable(account_bounds(tx, k).join(account_names(acc), "account_id"), "customer_name")
    rows = tx.select("txn_id", "account_id", "txn_date", "amount", "is_flagged")
    hits = rows.join(per_account(stats), "account_id").where(F.col("amount").cast("double") > F.col("bound"))
    return deal(hits, "txn_id").distinct()


def amount_outliers(tx: DataFrame, acc: DataFrame, k: float = 3, limit: int | None = 20) -> DataFrame:
    """The largest transactions above their account's mean plus ``k`` population deviations."""
    out = outlier_rows(tx, acc, k).select(
        "txn_id",
        "account_id",
        "customer_name",
        "amount",
        "account_avg",
        F.round("bound", 2).alias("threshold_3std"),
        "is_flagged",
    )
    return top(out, [F.desc("amount"), F.asc("txn_id")], limit)


def previous_within(
    tx: DataFrame, horizon_seconds: int, bucket_seconds: int = 3600, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Distinct transactions with their account's previous transaction, when it is recent.

    The previous transaction is the one just before in (txn_date, txn_id) order. It is
    returned (``prev_txn_date``) whenever it lies less than ``horizon_seconds`` earlier;
    otherwise ``prev_txn_date`` is NULL. ``bucket`` numbers the row's time bucket. Instead of one window per account (a hot
    account would sit in a single task), rows are windowed per account and time bucket,
    and each row is also copied, as context, into the next bucket when it falls within
    the horizon of that bucket's start. Copies of the same txn_id sort next to each other
    and are dropped in the same pass, so no separate dedupe shuffle is needed.
    """
    if not 0 < horizon_seconds <= bucket_seconds:
        raise ValueError("horizon_seconds must be positive and at most bucket_seconds")
    micros = epoch_micros(F.col("txn_date"))
    size = F.lit(bucket_seconds * 1_000_000)
    own = F.floor(micros / size)
    ahead = F.floor((micros + F.lit(horizon_seconds * 1_000_000)) / size)
    slots = F.when(
        ahead != own,
        F.array(
            F.struct(own.alias("bucket"), F.lit(False).alias("is_context")),
            F.struct(ahead.alias("bucket"), F.lit(True).alias("is_context")),
        ),
    ).otherwise(F.array(F.struct(own.alias("bucket"), F.lit(False).alias("is_context"))))
    rows = tx.select("txn_id", "account_id", "txn_date", *carry, F.explode(slots).alias("slot")).select(
        "txn_id", "account_id", "txn_date", *carry, "slot.bucket", "slot.is_context"
    )
    w = Window.partitionBy("account_id", "bucket").orderBy("txn_date", "txn_id")
    lagged = deal(rows, "account_id", "bucket").select(
        "*",
        F.lag("txn_id").over(w).alias("prev_txn_id"),
        F.lag("txn_date").over(w).alias("prev_txn_date"),
    )
    first_copies = lagged.where(
        ~F.col("is_context") & (F.col("prev_txn_id").isNull() | (F.col("prev_txn_id") != F.col("txn_id")))
    )
    recent = F.timestamp_diff("MICROSECOND", F.col("prev_txn_date"), F.col("txn_date")) < F.lit(
        horizon_seconds * 1_000_000
    )
    return first_copies.select(
        "account_id",
        "txn_id",
        "txn_date",
        *carry,
        F.when(recent, F.col("prev_txn_date")).alias("prev_txn_date"),
        "bucket",
    )


def rapid_successive(
    tx: DataFrame,
    max_minutes: int = 5,
    limit: int | None = 20,
    bucket_seconds: int = 3600,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Transactions at most ``max_minutes`` whole minutes after the account's previous one.

    Whole minutes are cut toward zero, so the gap must be under ``max_minutes + 1``
    minutes. Only adjacent pairs count and the later transaction is reported. ``carry``
    names extra transaction columns to keep.
    """
    horizon = (max_minutes + 1) * 60
    prev = previous_within(tx, horizon, max(bucket_seconds, horizon), carry)
    out = (
        prev.where(F.col("prev_txn_date").isNotNull())
        .select(
            "account_id",
            "txn_id",
            "txn_date",
            *carry,
            "prev_txn_date",
            F.timestamp_diff("MINUTE", F.col("prev_txn_date"), F.col("txn_date")).alias("mins_since_last"),
        )
        .where(F.col("mins_since_last") <= max_minutes)
    )
    return top(out, [F.asc("mins_since_last"), F.asc("txn_id")], limit)


def away_from_home(city: Column) -> Column:
    """Whether ``city`` differs from the row's ``account_city``, whose folded form is ``home_key``.

    Most transactions carry the home city verbatim; only differing strings are folded.
    """
    return (city != F.col("account_city")) & (fold(city) != F.col("home_key"))


def city_mismatch(tx: DataFrame, acc: DataFrame, limit: int | None = 20) -> DataFrame:
    """Transactions whose city differs from the account's home city.

    Cities compare without regard to case or accents, every space significant; a NULL
    on either side never matches. The join runs on raw rows and only the (few) matches
    are deduplicated.
    """
    home = acc.select(
        "account_id", "customer_name", F.col("city").alias("account_city")
    ).where(F.col("account_city").isNotNull()).withColumn("home_key", fold(F.col("account_city")))
    t = (
        tx.select("txn_id", "account_id", F.col("city").alias("txn_city"), "amount", "txn_date", "is_flagged")
        .where(F.col("txn_city").isNotNull())
    )
    hits = (
        t.join(per_account(home), "account_id")
        .where(away_from_home(F.col("txn_city")))
        .select(
            "txn_id", "account_id", "customer_name", "account_city", "txn_city", "amount", "txn_date", "is_flagged"
        )
    )
    # Copies meet by txn_id: the join's own partitioning would keep Spark from splitting a hot account.
    return top(deal(hits, "txn_id").distinct(), [F.desc("amount"), F.asc("txn_id")], limit)


def is_late_night_large_transfer(
    min_amount: float | Decimal = Decimal("100000.00"), start_hour: int = 0, end_hour: int = 4
) -> Column:
    """Whether a row is a transfer of at least ``min_amount`` in ``[start_hour, end_hour)``."""
    hour = F.hour("txn_date")
    return (
        (F.col("txn_type") == "Transfer")
        & (F.col("amount") >= F.lit(Decimal(str(min_amount))))
        & (hour >= start_hour)
        & (hour < end_hour)
    )


def late_night_large_transfers(
    tx: DataFrame, min_amount: float | Decimal = Decimal("100000.00"), start_hour: int = 0, end_hour: int = 4
) -> DataFrame:
    """Transfers (type exactly 'Transfer') of at least ``min_amount`` in ``[start_hour, end_hour)``."""
    return tx.select(*TXN_COLUMNS).where(is_late_night_large_transfer(min_amount, start_hour, end_hour)).distinct()


def is_round_amount(unit: int | Decimal = 1000) -> Column:
    """Whether a row's amount is a positive exact multiple of ``unit``."""
    return (F.col("amount") > 0) & (F.col("amount") % F.lit(Decimal(str(unit))) == 0)


def round_amounts(tx: DataFrame, unit: int | Decimal = 1000) -> DataFrame:
    """Transactions whose amount is a positive exact multiple of ``unit`` (decimal arithmetic)."""
    return tx.select(*TXN_COLUMNS).where(is_round_amount(unit)).distinct()


def mean_and_bound(n: Column, total: Column, squares: Column, k: float) -> tuple[Column, Column]:
    """The mean and the mean plus ``k`` population deviations, from exact sums of amounts and of their squares."""
    mean = (total / n).cast("double")
    # Squares around the mean in whole cents: no two large numbers are subtracted inexactly.
    center = F.round(total / n, 2).cast("decimal(15,2)")
    count = n.cast("decimal(18,0)")
    around = squares - center * (2 * total - count * center)
    off = ((total - count * center) / count).cast("double")
    variance = F.greatest(around.cast("double") / n - off * off, F.lit(0.0))
    return mean, mean + F.lit(float(k)) * F.sqrt(variance)


def running_amount_outliers(
    tx: DataFrame, k: float = 3, min_history: int = 10, bucket_seconds: int = 3600
) -> DataFrame:
    """Transactions above mean + ``k`` population deviations of the account's earlier ones.

    The history of a transaction is the account's distinct transactions strictly before
    it in (txn_date, txn_id) order. The running count, sum and sum of squares are a
    prefix scan, done in two levels so that no task holds a whole account: totals per
    (account, time bucket), a running sum over those few bucket rows per account, and a
    running sum inside each bucket added to its offset.
    """
    micros = epoch_micros(F.col("txn_date"))
    rows = tx.select(
        "txn_id",
        "account_id",
        "txn_date",
        "amount",
        F.floor(micros / F.lit(bucket_seconds * 1_000_000)).alias("bucket"),
    )
    w = Window.partitionBy("account_id", "bucket").orderBy("txn_date", "txn_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # Sums of squares stay exact, so equal payments have no spread however large they are.
    square = (F.col("amount") * F.col("amount")).cast("decimal(32,4)")
    marked = rows.select(
        "*", (F.lag("txn_id").over(w).eqNullSafe(F.col("txn_id"))).alias("is_copy")
    ).where(~F.col("is_copy"))
    inner = marked.select(
        "txn_id",
        "account_id",
        "txn_date",
        "amount",
        "bucket",
        F.count(F.lit(1)).over(before).alias("n_in"),
        F.sum(F.col("amount")).over(before).alias("s_in"),
        F.sum(square).over(before).alias("q_in"),
    )
    per_bucket = marked.groupBy("account_id", "bucket").agg(
        F.count(F.lit(1)).alias("n_b"), F.sum("amount").alias("s_b"), F.sum(square).alias("q_b")
    )
    wb = Window.partitionBy("account_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "account_id",
        "bucket",
        F.coalesce(F.sum("n_b").over(wb), F.lit(0)).alias("n_off"),
        F.sum("s_b").over(wb).alias("s_off"),
        F.sum("q_b").over(wb).alias("q_off"),
    )
    joined = inner.join(offsets, ["account_id", "bucket"])
    n = F.col("n_in") + F.col("n_off")
    s = F.coalesce(F.col("s_in"), F.lit(0)) + F.coalesce(F.col("s_off"), F.lit(0))
    q = F.coalesce(F.col("q_in"), F.lit(0)) + F.coalesce(F.col("q_off"), F.lit(0))
    stats = joined.select(
        "txn_id", "account_id", "amount", n.alias("prior_count"), s.alias("prior_sum"), q.alias("prior_sq")
    ).where(F.col("prior_count") >= min_history)
    mean, bound = mean_and_bound(F.col("prior_count"), F.col("prior_sum"), F.col("prior_sq"), k)
    judged = stats.select(
        "txn_id",
        "account_id",
        "amount",
        "prior_count",
        mean.alias("prior_avg"),
        bound.alias("prior_threshold"),
    )
    return judged.where(F.col("amount").cast("double") > F.col("prior_threshold"))
