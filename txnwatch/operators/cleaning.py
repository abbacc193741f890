"""A transactions table that meets every declared constraint, and the rows that can't."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch import schema as S
from txnwatch.functions.text import fold
from txnwatch.functions.times import whole_second
from txnwatch.operators.common import distinct_txns

#: The transaction types as they should be spelt.
TXN_TYPES = ["Withdrawal", "Deposit", "Transfer", "POS Purchase", "Online Payment", "ATM"]


def _spelt_type(stored: Column) -> Column:
    """The known type that equals the stored one but for ASCII case and outer spaces, else the stored one."""
    plain = lambda c: F.translate(F.trim(c), string.ascii_uppercase, string.ascii_lowercase)
    known = F.create_map(*(F.lit(x) for t in TXN_TYPES for x in (t.lower(), t)))
    return F.coalesce(F.element_at(known, plain(stored)), stored)


def classify_transactions(tx: DataFrame, acc: DataFrame) -> DataFrame:
    """One row per transaction with uniform spellings, and the first ``reason`` to reject it (NULL: none).

    Times are cut to the whole second, known types get their declared spelling, and a
    missing city or another spelling of the home city becomes the home city as stored.
    Rejected are transactions of unknown accounts, without any city, or with text beyond its
    declared length. Cleaning the clean rows again changes nothing.
    """
    home = acc.select("account_id", F.col("city").alias("home_city"), F.lit(True).alias("known"))
    columns = [f.name for f in S.TRANSACTIONS.fields]
    city, home_city = F.col("city"), F.col("home_city")
    same = (city == home_city) | (fold(F.trim(city)) == fold(F.trim(home_city)))
    cleaned = distinct_txns(tx, *columns).join(home, "account_id", "left").withColumns(
        {
            "txn_date": whole_second(F.col("txn_date")),
            "txn_type": _spelt_type(F.col("txn_type")),
            "city": F.when(city.isNull() | same, home_city).otherwise(city),
        }
    )
    too_long = [F.char_length(c) > n for c, n in S.MAX_LENGTH["bank_txns"].items()]
    reason = F.when(F.col("known").isNull(), "unknown_account").when(F.col("city").isNull(), "missing_city")
    for check in too_long:
        reason = reason.when(check, "too_long")
    return cleaned.select(*columns, reason.alias("reason"))
