"""Invariants between reports, and results that do not depend on input partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import tables_dir
from txnwatch.operators import audit, detect, reports, upkeep
from txnwatch.sources import BankTables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def t(spark, request):
    return BankTables.load(spark, tables_dir(request.param))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_type_volumes_sum_to_the_kpis(t):
    vol = reports.volume_by_account_type(t.txns, t.accounts).agg(F.sum("total_transactions"), F.sum("total_amount")).first()
    kpi = reports.kpi_summary(t.txns, t.accounts, t.alerts).first()
    assert vol[0] == kpi.total_txns
    assert round(vol[1] / 1_000_000, 2) == kpi.vol_m


def test_alert_summary_counts_alerts_with_transaction_and_account(t):
    summed = reports.alert_summary(t.alerts, t.txns, t.accounts).agg(F.sum("total_alerts")).first()[0]
    by_rule = reports.alerts_by_rule(t.alerts).agg(F.sum("total")).first()[0]
    assert by_rule == t.alerts.count()
    joined = (
        t.alerts.join(t.txns.select("txn_id", "account_id").distinct(), "txn_id")
        .join(t.accounts.select("account_id"), "account_id")
        .count()
    )
    assert summed == joined


def test_account_day_activity_covers_every_transaction(t):
    total = reports.account_daily_activity(t.txns).agg(F.sum("txn_count")).first()[0]
    assert total == t.txns.select("txn_id").distinct().count()


def test_cascade_leaves_clean_keys(t):
    keys = t.accounts.where(F.col("account_id") % 10 == 0).select("account_id")
    acc, tx, al, _ = upkeep.delete_accounts(t.accounts, t.txns, t.alerts, keys)
    checks = {(r.table_name, r.check_name): r.violations for r in audit.check_integrity(acc, tx, al).collect()}
    before = {(r.table_name, r.check_name): r.violations for r in audit.check_integrity(t.accounts, t.txns, t.alerts).collect()}
    assert checks[("bank_txns", "foreign_key")] <= before[("bank_txns", "foreign_key")]


@pytest.mark.parametrize(
    "query",
    [
        lambda t: detect.rapid_successive(t.txns, limit=None),
        lambda t: detect.amount_outliers(t.txns, t.accounts, limit=None),
        lambda t: detect.running_amount_outliers(t.txns),
        lambda t: reports.volume_by_account_type(t.txns, t.accounts),
        lambda t: detect.city_mismatch(t.txns, t.accounts, limit=None),
    ],
)
def test_results_do_not_depend_on_partitioning(t, query):
    one = BankTables(t.accounts.repartition(1), t.txns.repartition(1), t.alerts, t.feed, t.rules)
    many = BankTables(t.accounts.repartition(5), t.txns.repartition(7, "account_id"), t.alerts, t.feed, t.rules)
    assert_same_rows(rows(query(one)), rows(query(many)), rel=1e-9, label="partitioning")
