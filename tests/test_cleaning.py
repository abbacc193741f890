"""The cleaned transactions table: what is repaired, what is rejected, and that a second pass changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from tests.conftest import tables_dir
from tests.test_edge_cases import accounts, txns
from txnwatch import jobs
from txnwatch.operators.cleaning import classify_transactions
from txnwatch.sources import BankTables


def test_repairs_and_reasons(spark):
    """Made-up rows, each with one fault."""
    acc = accounts(spark, [(1, "Savings", "São Tomé "), (2, "Savings", None)])
    at = "2024-01-01 10:00:00"
    rows = [
        (1, 1, at, "1.00", " pos PURCHASE", "SAO TOME"),
        (2, 1, at, "1.00", "Pos-Purchase", None),
        (3, 1, at, "1.00", "ATM", "Pune "),
        (4, 9, at, "1.00", "ATM", "Pune"),
        (5, 2, at, "1.00", "ATM", None),
        (6, 2, at, "1.00", "x" * 51, "Pune"),
        (7, 2, at, "1.00", "x" * 49 + "é", "é" * 101),
    ]
    got = {r.txn_id: (r.txn_type, r.city, r.reason) for r in classify_transactions(txns(spark, rows + rows[:2]), acc).collect()}
    assert got[1] == ("POS Purchase", "São Tomé ", None) and got[2] == ("Pos-Purchase", "São Tomé ", None)
    assert got[3] == ("ATM", "Pune ", None)
    assert [got[i][2] for i in (4, 5, 6, 7)] == ["unknown_account", "missing_city", "too_long", "too_long"]


def test_every_transaction_is_in_one_table_and_cleaning_is_stable(spark, scratch):
    root = tables_dir("odd")
    t = BankTables.load(spark, root)
    clean = jobs.clean_transactions(spark, root, f"{scratch}/out")
    rejected = spark.read.parquet(f"{scratch}/out").where("status = 'quarantine'")
    assert rejected.where("reason IS NULL").isEmpty() and not rejected.isEmpty()
    kept = clean.select("txn_id").unionByName(rejected.select("txn_id"))
    assert kept.count() == kept.distinct().count() == t.txns.select("txn_id").distinct().count()
    again = classify_transactions(clean, t.accounts)
    assert again.where("reason IS NOT NULL").isEmpty()
    assert again.drop("reason").exceptAll(clean).isEmpty()


def test_clean_and_rejected_rows_are_written_without_sorting_them(spark, scratch, monkeypatch):
    key, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(key)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **kw: (seen.append(int(spark.conf.get(key))), write(self, *a, **kw)))
    jobs.clean_transactions(spark, tables_dir("odd"), f"{scratch}/out")
    assert seen[0] >= 2 and spark.conf.get(key) == before
