"""What was known of an account before each of its transactions, for models that must not see the future."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.text import fold
from txnwatch.functions.times import epoch_micros
from txnwatch.operators.common import crowded_accounts, deal, distinct_txns

HOUR = 3600 * 1_000_000
#: Spans of history that are counted, in hours.
SPANS = {"24h": 24, "30d": 30 * 24}
COLUMNS = [
    "txn_id", "account_id", "secs_since_prev", *(f"{kind}_{name}" for name in SPANS for kind in ("count", "amount")), "new_merchant", "new_city",
]


def _figures() -> list[Column]:
    """The figures of a transaction, from its own running totals (``span`` NULL) and those at the start of each span."""
    of = lambda column, span: F.max(F.when(F.col("span").eqNullSafe(span), F.col(column)))
    figures = [F.floor((of("at", None) - of("previous", None)) / 1_000_000).cast("bigint").alias("secs_since_prev")]
    for name in SPANS:
        figures.append((of("n", None) - of("n", name)).alias(f"count_{name}"))
        figures.append((of("total", None) - of("total", name)).cast("decimal(25,2)").alias(f"amount_{name}"))
    return figures


def _asked(txns: DataFrame, *keep: str) -> DataFrame:
    """Each transaction (``span`` NULL), and a row at the start of each of its spans."""
    at = epoch_micros(F.col("txn_date"))
    ask = lambda span, when: F.struct(F.lit(span).alias("span"), when.alias("at"))
    asked = F.array(ask(None, at), *(ask(name, at - hours * HOUR) for name, hours in SPANS.items()))
    return txns.select("txn_id", "account_id", "amount", *keep, F.explode(asked).alias("ask")).select(
        "txn_id", "account_id", *keep, "ask.span", "ask.at",
        F.when(F.col("ask.span").isNull(), F.col("amount")).alias("amount"),
        F.when(F.col("ask.span").isNull(), F.col("ask.at")).alias("txn_at"),
    )


def _running(*keys: str) -> list[Column]:
    """Number, total and latest time of the transactions before each row of ``_asked`` within ``keys``."""
    # At equal times, questions about the start of a span come before transactions, which count.
    before = Window.partitionBy(*keys).orderBy("at", F.col("span").isNull(), "txn_id").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"n": F.count("amount"), "total": F.sum("amount"), "previous": F.max("txn_at")}
    return [figure.over(before).alias(name) for name, figure in sums.items()]


def _activity(txns: DataFrame, bucket_hours: int) -> DataFrame:
    """``txn_id, secs_since_prev`` and, per span, the number and total of earlier transactions within it.

    What lies within a span is the running total before the transaction less that before
    the span's start. So each transaction also asks for the running total at those earlier times.
    Running totals are built within (account, time bucket) and raised by the totals of
    the account's earlier buckets, so no task holds a whole account.
    """
    rows = _asked(txns).withColumn("bucket", F.floor(F.col("at") / (bucket_hours * HOUR)))
    inner = rows.select("txn_id", "account_id", "bucket", "span", "at", *_running("account_id", "bucket"))
    buckets = rows.groupBy("account_id", "bucket").agg(
        F.count("amount").alias("n"), F.sum("amount").alias("total"), F.max("txn_at").alias("previous")
    )
    earlier = Window.partitionBy("account_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        "account_id",
        "bucket",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.sum("total").over(earlier).alias("total_before"),
        F.max("previous").over(earlier).alias("previous_before"),
    )
    zero = F.lit(0).cast("decimal(25,2)")
    running = inner.join(offsets, ["account_id", "bucket"]).select(
        "txn_id",
        "span",
        "at",
        (F.col("n") + F.col("n_before")).alias("n"),
        (F.coalesce("total", zero) + F.coalesce("total_before", zero)).alias("total"),
        F.coalesce("previous", "previous_before").alias("previous"),
    )
    return running.groupBy("txn_id").agg(*_figures())


def _first_uses(tx: DataFrame) -> DataFrame:
    """``txn_id, new_merchant, new_city``: transactions that are their account's first at a merchant or in a city."""
    first = F.min(F.struct("txn_date", "txn_id")).alias("first")
    merchants = tx.where(F.col("merchant").isNotNull()).groupBy("account_id", "merchant").agg(first)
    spellings = tx.where(F.col("city").isNotNull()).groupBy("account_id", "city").agg(first)
    cities = spellings.groupBy("account_id", fold(F.col("city")).alias("city")).agg(F.min("first").alias("first"))
    mark = lambda df, merchant: df.select("first.txn_id", F.lit(merchant).alias("new_merchant"), F.lit(not merchant).alias("new_city"))
    both = mark(merchants, True).unionByName(mark(cities, False))
    return both.groupBy("txn_id").agg(F.max("new_merchant").alias("new_merchant"), F.max("new_city").alias("new_city"))


def _crowded_history(tx: DataFrame, bucket_hours: int) -> DataFrame:
    """The history features of accounts that are too large for one task."""
    txns = distinct_txns(tx, "txn_id", "account_id", "txn_date", "amount")
    known = distinct_txns(tx, "txn_id", "account_id", "merchant", "city").select(
        "txn_id", "account_id", F.col("merchant").isNotNull().alias("has_merchant"), F.col("city").isNotNull().alias("has_city")
    )
    joined = known.join(_activity(txns, bucket_hours), "txn_id").join(_first_uses(tx), "txn_id", "left")
    is_new = lambda new, has: F.when(F.col(has), F.coalesce(F.col(new), F.lit(False))).alias(new)
    return joined.select(*COLUMNS[:-2], is_new("new_merchant", "has_merchant"), is_new("new_city", "has_city"))


def _whole_history(tx: DataFrame) -> DataFrame:
    """The history features of accounts that fit into one task each: their transactions are shuffled once."""
    rows = deal(tx.select("txn_id", "account_id", "txn_date", "amount", "merchant", "city"), "account_id").distinct()
    rows = rows.withColumn("city", fold(F.col("city")))

    def is_new(column: str) -> Column:
        uses = Window.partitionBy("account_id", column).orderBy("txn_date", "txn_id")
        return F.when(F.col(column).isNotNull(), F.row_number().over(uses) == 1).alias(f"new_{column}")

    new = ["new_merchant", "new_city"]
    marked = rows.select("txn_id", "account_id", "txn_date", "amount", is_new("merchant"), is_new("city"))
    running = _asked(marked, *new).select("txn_id", "account_id", "span", "at", *new, *_running("account_id"))
    zero = F.lit(0).cast("decimal(25,2)")
    running = running.withColumn("total", F.coalesce("total", zero))
    return running.groupBy("account_id", "txn_id").agg(*_figures(), *(F.max(c).alias(c) for c in new)).select(*COLUMNS)


def txn_history_features(tx: DataFrame, bucket_hours: int = 6) -> DataFrame:
    """Each transaction with its account's history as known at that moment.

    The history is the account's transactions before it in (txn_date, txn_id) order:
    whole seconds since the last one, number and exact total of those at most 24 hours and
    at most 30 days older, and whether merchant and city are new to the account. Later rows,
    flags and repeated rows change nothing.
    """
    tx = tx.where(F.col("txn_id").isNotNull() & F.col("account_id").isNotNull())
    crowded = crowded_accounts(tx)
    if not crowded:
        return _whole_history(tx)
    is_crowded = F.col("account_id").isin(crowded)
    return _whole_history(tx.where(~is_crowded)).unionByName(_crowded_history(tx.where(is_crowded), bucket_hours))
