"""Physical-plan checks: the batch queries stay in the JVM and scale by partition."""

from __future__ import annotations

import re

import pytest

from tests.conftest import tables_dir
from txnwatch import jobs
from txnwatch.operators import model
from txnwatch.sources import BankTables

BATCH_QUERIES = [
    "volume_by_account_type", "high_frequency_accounts", "amount_outliers", "rapid_successive", "city_mismatch",
    "alert_summary", "late_night_large_transfers", "round_amounts", "running_amount_outliers", "account_types",
    "kpi_summary", "flagged_by_account_type", "daily_trend", "alerts_by_rule", "recent_alerts",
    "high_frequency_detail", "kpi_by_account_type", "daily_trend_by_account_type", "account_daily_activity",
    "merchant_concentration", "rule_engine_alerts", "daily_rule_hits", "detector_flag_agreement",
    "transaction_bursts", "compromised_merchants", "alert_rule_confirmation", "account_risk_profile", "rule_hits_by_branch", "check_integrity", "load_audit", "alert_timing_check",
    "flagged_without_alert", "dedupe_transactions", "conform_txn_feed", "fill_home_city", "repair_txn_cities",
    "approx_kpi_summary", "approx_volume_by_account_type", "approx_daily_trend", "approx_high_frequency_accounts",
]

# Windows without a partition key, allowed only over inputs with a fixed small bound:
# the two status rows of the flag split.
BOUNDED_GLOBAL_WINDOWS = {"flag_split"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return tables_dir("sf0.001")


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_stays_in_the_jvm_and_partitioned(spark, root, name):
    plan = plan_of(getattr(jobs, name)(spark, root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan, name
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
    for window in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert window.strip(), f"{name}: window without a partition key"


def test_flag_split_window_is_bounded(spark, root):
    assert "flag_split" in BOUNDED_GLOBAL_WINDOWS
    df = jobs.flag_split(spark, root)
    assert df.count() <= 2


def test_trend_bound_reaches_the_scan(spark, root):
    plan = plan_of(jobs.daily_trend(spark, root))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(txn_date,2024-10-01T00:00\)", plan)


def test_scans_read_only_needed_columns(spark, root):
    plan = plan_of(jobs.alerts_by_rule(spark, root))
    assert "ReadSchema: struct<rule_triggered:string>" in plan
    plan = plan_of(jobs.volume_by_account_type(spark, root))
    assert "ReadSchema: struct<txn_id:bigint,account_id:bigint,amount:decimal(15,2),is_flagged:int>" in plan
    plan = plan_of(jobs.late_night_large_transfers(spark, root))
    assert "EqualTo(txn_type,Transfer)" in plan


def test_rule_engine_reads_transactions_three_times(spark, root):
    plan = plan_of(jobs.rule_engine_alerts(spark, root))
    assert len(re.findall(r"FileScan parquet \[txn_id", plan)) <= 3


@pytest.fixture
def splitting(spark):
    """Settings under which small tables are joined and split like large ones."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_recent_alerts_read_few_days_and_shuffle_only_alerted_transactions(spark, root):
    plan = plan_of(jobs.recent_alerts(spark, root))
    assert re.search(r"Filter .*txn_date#\d+ >= 2024-", plan)
    assert not re.search(r"Exchange hashpartitioning\(txn_id#\d+L, account_id", plan)


def test_flag_model_sums_accounts_up_from_the_rows_it_has_shuffled(spark, root):
    t = BankTables.load(spark, root)
    rows = model.training_rows(t.txns, t.accounts)
    rows.collect()
    plan = plan_of(rows)
    assert "ReusedExchange" in plan and "hashpartitioning(txn_id" not in plan
