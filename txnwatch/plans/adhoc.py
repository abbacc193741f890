"""Ad hoc SQL against the bank tables, as typed by a dashboard or report user."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from txnwatch.sources import BankTables

# A question a user might type: the accounts with the most alerted volume.
SAMPLE_QUESTION = """
SELECT a.account_id, a.customer_name, a.account_type,
       count(*) AS alerts, sum(t.amount) AS alerted_amount
FROM fraud_alerts f
JOIN (SELECT DISTINCT * FROM bank_txns) t ON t.txn_id = f.txn_id
JOIN bank_accounts a ON a.account_id = t.account_id
WHERE t.amount >= :min_amount
GROUP BY a.account_id, a.customer_name, a.account_type
ORDER BY alerted_amount DESC, a.account_id
LIMIT 25
"""


def run_sql(spark: SparkSession, tables: BankTables, text: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Register the tables as temporary views under their names and run ``text``.

    Values are bound as named parameters (``:name``), never spliced into the text.
    """
    for name, df in tables.views().items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})


def adhoc_sql_query(
    spark: SparkSession,
    root: str,
    text: str = SAMPLE_QUESTION,
    args: dict[str, Any] | None = None,
) -> DataFrame:
    """Answer one SQL text over the tables in ``root``; the sample question by default."""
    if args is None and text is SAMPLE_QUESTION:
        args = {"min_amount": 0}
    return run_sql(spark, BankTables.load(spark, root), text, args)
