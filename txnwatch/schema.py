"""Declared table schemas, constraint metadata and the fixed vocabularies.

Money is exact ``DECIMAL(15,2)``; timestamps carry no time zone (``TIMESTAMP_NTZ``).
Spark does not enforce NOT NULL, VARCHAR lengths or keys on Parquet, so the
constraints are kept here as data and checked by ``operators.audit.check_integrity``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("opened_date", T.DateType()),
        T.StructField("balance", MONEY),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("txn_date", T.TimestampNTZType()),
        T.StructField("amount", MONEY),
        T.StructField("txn_type", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("is_flagged", T.IntegerType()),
    ]
)

ALERTS = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("rule_triggered", T.StringType()),
        T.StructField("flagged_at", T.TimestampNTZType()),
    ]
)

# Raw feed of new transaction lines: the amount arrives as text and there is no flag.
FEED = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("src_ref", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("txn_date", T.TimestampNTZType()),
        T.StructField("amount", T.StringType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

RULES = T.StructType(
    [
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

SCHEMAS = {
    "bank_accounts": ACCOUNTS,
    "bank_txns": TRANSACTIONS,
    "fraud_alerts": ALERTS,
    "txn_landing": FEED,
    "fraud_rules": RULES,
}

# Declared NOT NULL columns per table, in declaration order.
NOT_NULL = {
    "bank_accounts": [
        "account_id", "customer_name", "account_type", "branch", "city", "opened_date", "balance",
    ],
    "bank_txns": ["txn_id", "account_id", "txn_date", "amount", "txn_type", "city"],
    "fraud_alerts": ["alert_id", "txn_id", "rule_triggered", "flagged_at"],
}

# Declared VARCHAR lengths, in Unicode code points.
MAX_LENGTH = {
    "bank_accounts": {"customer_name": 100, "account_type": 50, "branch": 100, "city": 100},
    "bank_txns": {"txn_type": 50, "merchant": 150, "city": 100},
    "fraud_alerts": {"rule_triggered": 255},
}

PRIMARY_KEY = {"bank_accounts": "account_id", "bank_txns": "txn_id", "fraud_alerts": "alert_id"}

# (referencing table, column, referenced table, column)
FOREIGN_KEYS = [
    ("bank_txns", "account_id", "bank_accounts", "account_id"),
    ("fraud_alerts", "txn_id", "bank_txns", "txn_id"),
]

# The seven alert rule labels, in the order of the rule list (rule_no 0 to 6).
RULE_NAMES = [
    "High Value Single Transaction",
    "Rapid Successive Transactions",
    "Out of State Transaction",
    "Unusual Merchant Category",
    "Late Night Large Transfer",
    "Multiple Failed Attempts",
    "Round Amount Suspicious",
]

HIGH_VALUE = "High Value Single Transaction"
RAPID = "Rapid Successive Transactions"
OUT_OF_STATE = "Out of State Transaction"
LATE_NIGHT = "Late Night Large Transfer"
ROUND_AMOUNT = "Round Amount Suspicious"

# The five rules that have detection logic; the other two labels are carried as data only.
DETECTION_RULES = [HIGH_VALUE, RAPID, OUT_OF_STATE, LATE_NIGHT, ROUND_AMOUNT]
