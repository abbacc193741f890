"""Audits: constraint checks, load counts and alert consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch import schema as S
from txnwatch.functions.money import percent
from txnwatch.functions.times import whole_second
from txnwatch.operators.common import distinct_txns


def _row_checks(df: DataFrame, table: str) -> DataFrame:
    """Not-null and length violations of one table, counted in one scan, as long rows."""
    checks = [("not_null", c, F.count_if(F.col(c).isNull())) for c in S.NOT_NULL[table]]
    checks += [
        ("max_length", c, F.count_if(F.char_length(F.col(c)) > F.lit(n))) for c, n in S.MAX_LENGTH[table].items()
    ]
    wide = df.agg(*[agg.alias(f"c{i}") for i, (_, _, agg) in enumerate(checks)])
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("check_name"), F.lit(col).alias("column_name"), F.col(f"c{i}").alias("violations")
            )
            for i, (name, col, _) in enumerate(checks)
        ]
    )
    return wide.select(F.inline(cells)).select(F.lit(table).alias("table_name"), "*")


def _count_row(df: DataFrame, table: str, check: str, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).alias("column_name"),
        "violations",
    )


def check_integrity(acc: DataFrame, tx: DataFrame, al: DataFrame) -> DataFrame:
    """Violations of the declared not-null, length, primary-key and foreign-key constraints.

    One row per check, zero counts included. ``primary_key`` counts key values that occur
    in more than one row; ``foreign_key`` counts referencing rows with a non-NULL key that
    has no parent row.
    """
    tables = {"bank_accounts": acc, "bank_txns": tx, "fraud_alerts": al}
    parts = [_row_checks(df, name) for name, df in tables.items()]
    for name, df in tables.items():
        key = S.PRIMARY_KEY[name]
        repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
        parts.append(_count_row(repeated, name, "primary_key", key))
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        orphans = (
            tables[child]
            .select(col)
            .where(F.col(col).isNotNull())
            .join(tables[parent].select(F.col(pcol).alias(col)), col, "left_anti")
        )
        parts.append(_count_row(orphans, child, "foreign_key", col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check_name", "column_name", F.col("violations").cast("bigint"))


def load_audit(acc: DataFrame, tx: DataFrame, al: DataFrame) -> DataFrame:
    """Stored row counts of the three tables and the flagged count with its percentage."""
    t = tx.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_flagged") == 1).alias("flagged"))
    none = F.lit(None).cast("decimal(4,1)")
    counts = [
        acc.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("accounts").alias("metric"), "row_count", none.alias("pct")),
        t.select(F.lit("transactions").alias("metric"), F.col("rows").alias("row_count"), none.alias("pct")),
        al.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("alerts").alias("metric"), "row_count", none.alias("pct")),
        t.select(
            F.lit("flagged").alias("metric"),
            F.col("flagged").alias("row_count"),
            percent(F.col("flagged"), F.col("rows"), 1, 4).alias("pct"),
        ),
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def alert_timing_check(al: DataFrame, tx: DataFrame, min_delay: int = 1, max_delay: int = 300) -> DataFrame:
    """Alerts raised outside ``[min_delay, max_delay]`` seconds after their transaction.

    The delay is ``flagged_at`` minus the transaction time cut to the whole second, in
    whole seconds; negative when the alert came first.
    """
    d = distinct_txns(tx, "txn_id", "txn_date")
    j = al.select("alert_id", "txn_id", "flagged_at").join(d, "txn_id")
    delay = F.timestamp_diff("SECOND", whole_second(F.col("txn_date")), F.col("flagged_at"))
    return j.select("alert_id", "txn_id", delay.alias("delay_seconds")).where(
        (F.col("delay_seconds") < min_delay) | (F.col("delay_seconds") > max_delay)
    )


def flagged_without_alert(tx: DataFrame, al: DataFrame) -> DataFrame:
    """Flagged transactions (is_flagged = 1) that no alert points to."""
    flagged = tx.where(F.col("is_flagged") == 1).select("txn_id", "account_id", "txn_date", "amount")
    return flagged.distinct().join(al.select("txn_id"), "txn_id", "left_anti")
