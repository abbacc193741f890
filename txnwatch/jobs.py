"""Entry points over a folder of bank tables: one function per report or job.

Each function takes a session and the folder holding ``bank_accounts``, ``bank_txns``,
``fraud_alerts``, ``txn_landing`` and ``fraud_rules`` (``<name>.parquet`` each) and
returns a DataFrame. Jobs that write tables put them in a new folder under the
session's shared checkpoint folder unless ``out_dir`` is given; an ``out_dir`` must not
hold those tables yet, since nothing is ever overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.operators import audit, cleaning, detect, history, incidents, percentiles, relations, reports, rules, upkeep
from txnwatch.plans.adhoc import adhoc_sql_query
from txnwatch.plans.detection import fraud_detection_run
from txnwatch.plans.loading import bank_data_load, incremental_txn_load
from txnwatch.plans.nightly import nightly_fraud_run
from txnwatch.plans.reporting import dashboard_refresh, fraud_query_report
from txnwatch.session import UNSORTED_PARTS, checkpoint_root, settings, work_dir
from txnwatch.sources import BankTables

# The reporting date of the trailing trends; the given tables end on 2024-12-30.
REPORT_DATE = "2024-12-30"


__all__ = [
    "adhoc_sql_query",
    "bank_data_load",
    "incremental_txn_load",
    "dashboard_refresh",
    "fraud_detection_run",
    "fraud_query_report",
    "nightly_fraud_run",
]


def _t(spark: SparkSession, root: str) -> BankTables:
    return BankTables.load(spark, root)


# Fraud queries


def volume_by_account_type(spark: SparkSession, root: str) -> DataFrame:
    """Transaction count, exact total, mean amount and flag sum per account type, busiest first."""
    t = _t(spark, root)
    return reports.volume_by_account_type(t.txns, t.accounts)


def high_frequency_accounts(spark: SparkSession, root: str, threshold: int = 10, limit: int | None = 20) -> DataFrame:
    """The busiest account-days with more than ``threshold`` transactions on one calendar day."""
    t = _t(spark, root)
    return detect.high_frequency_accounts(t.txns, t.accounts, threshold, limit)


def amount_outliers(spark: SparkSession, root: str, k: float = 3, limit: int | None = 20) -> DataFrame:
    """The largest transactions above their account's mean plus ``k`` population deviations."""
    t = _t(spark, root)
    return detect.amount_outliers(t.txns, t.accounts, k, limit)


def rapid_successive(spark: SparkSession, root: str, max_minutes: int = 5, limit: int | None = 20) -> DataFrame:
    """The closest pairs: transactions at most ``max_minutes`` whole minutes after the account's previous one."""
    t = _t(spark, root)
    return detect.rapid_successive(t.txns, max_minutes, limit)


def city_mismatch(spark: SparkSession, root: str, limit: int | None = 20) -> DataFrame:
    """The largest transactions made outside the account's home city (case and accents ignored)."""
    t = _t(spark, root)
    return detect.city_mismatch(t.txns, t.accounts, limit)


def alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Alert count, exact amount total and mean per alert rule and account type."""
    t = _t(spark, root)
    return reports.alert_summary(t.alerts, t.txns, t.accounts)


def late_night_large_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Every transfer of at least 100,000.00 made between midnight and 4 a.m."""
    return detect.late_night_large_transfers(_t(spark, root).txns)


def round_amounts(spark: SparkSession, root: str, unit: int = 1000) -> DataFrame:
    """Every transaction whose amount is a positive exact multiple of ``unit``."""
    return detect.round_amounts(_t(spark, root).txns, unit)


def running_amount_outliers(spark: SparkSession, root: str, k: float = 3, min_history: int = 10) -> DataFrame:
    """Transactions judged against their account's earlier history only."""
    return detect.running_amount_outliers(_t(spark, root).txns, k, min_history)


# Dashboard datasets


def account_types(spark: SparkSession, root: str) -> DataFrame:
    """The distinct account types, the choices of the dashboard filter."""
    return reports.account_types(_t(spark, root).accounts)


def kpi_summary(spark: SparkSession, root: str, account_type: str | None = None) -> DataFrame:
    """One row of headline figures, optionally for one account type (alerts stay global)."""
    t = _t(spark, root)
    return reports.kpi_summary(t.txns, t.accounts, t.alerts, account_type)


def flagged_by_account_type(spark: SparkSession, root: str) -> DataFrame:
    """Total and flagged transaction counts per account type, for the bar chart."""
    t = _t(spark, root)
    return reports.flagged_by_account_type(t.txns, t.accounts)


def daily_trend(
    spark: SparkSession, root: str, account_type: str | None = None, days: int = 90, as_of: str | None = REPORT_DATE
) -> DataFrame:
    """Daily totals and flagged counts since midnight ``days`` before ``as_of``, with no upper bound."""
    t = _t(spark, root)
    return reports.daily_trend(t.txns, t.accounts, account_type, days, as_of)


def alerts_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Alert count per exact rule label."""
    return reports.alerts_by_rule(_t(spark, root).alerts)


def recent_alerts(spark: SparkSession, root: str, limit: int | None = 10) -> DataFrame:
    """The most recent alerted transactions with formatted amount and an exact city check."""
    t = _t(spark, root)
    return reports.recent_alerts(t.txns, t.accounts, t.alerts, limit)


def high_frequency_detail(spark: SparkSession, root: str, threshold: int = 10, limit: int | None = 15) -> DataFrame:
    """Busy account-days with account type and that day's flagged count."""
    t = _t(spark, root)
    return detect.high_frequency_detail(t.txns, t.accounts, threshold, limit)


def kpi_by_account_type(spark: SparkSession, root: str) -> DataFrame:
    """The headline figures for every filter choice at once: all accounts and each type."""
    t = _t(spark, root)
    return reports.kpi_by_account_type(t.txns, t.accounts, t.alerts)


def daily_trend_by_account_type(
    spark: SparkSession, root: str, days: int = 90, as_of: str | None = REPORT_DATE
) -> DataFrame:
    """The trailing daily trend for all accounts and for every account type."""
    t = _t(spark, root)
    return reports.daily_trend_by_account_type(t.txns, t.accounts, days, as_of)


def flag_split(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of clean and flagged transactions."""
    return reports.flag_split(_t(spark, root).txns)


def account_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per account and calendar day: count, flagged count, volume, first and last time."""
    return reports.account_daily_activity(_t(spark, root).txns)


def merchant_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per account, payee volume and the share of its largest merchant."""
    t = _t(spark, root)
    return reports.merchant_concentration(t.txns, t.accounts)


# Rule engine


def rule_engine_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every hit of the five detection rules over transactions of existing accounts, unlimited."""
    t = _t(spark, root)
    return rules.rule_engine_alerts(t.txns, t.accounts)


def daily_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    """Detection-rule hits per calendar day and rule."""
    t = _t(spark, root)
    return rules.daily_rule_hits(rules.rule_engine_alerts(t.txns, t.accounts))


def detector_flag_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per detection rule: hits, flagged hits, precision and recall against the stored flags."""
    t = _t(spark, root)
    return rules.detector_flag_agreement(t.txns, t.accounts, rules.rule_engine_alerts(t.txns, t.accounts))


def alert_rule_confirmation(spark: SparkSession, root: str) -> DataFrame:
    """Per alert label: alerts, and how many the same-named detection rule confirms."""
    t = _t(spark, root)
    return rules.alert_rule_confirmation(t.alerts, t.txns, rules.rule_engine_alerts(t.txns, t.accounts))


def account_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per account: activity, flags, alerts, hits of each rule and busy days."""
    t = _t(spark, root)
    return rules.account_risk_profile(t.txns, t.accounts, t.alerts, rules.rule_engine_alerts(t.txns, t.accounts))


def rule_hits_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Detection-rule hits and flagged hits per home branch, calendar month and rule."""
    t = _t(spark, root)
    return rules.rule_hits_by_branch(rules.rule_engine_alerts(t.txns, t.accounts), t.txns, t.accounts)


# Incidents


def transaction_bursts(spark: SparkSession, root: str, max_minutes: int = 5) -> DataFrame:
    """Each account's rapid successive transactions joined into whole bursts."""
    return incidents.transaction_bursts(_t(spark, root).txns, max_minutes)


def compromised_merchants(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Per merchant, how many of its paying accounts had a flagged transaction elsewhere soon after."""
    return incidents.compromised_merchants(_t(spark, root).txns, days)


# Related accounts


def same_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of accounts whose holders' names are alike, so that they may belong to one customer."""
    return relations.same_customer_accounts(_t(spark, root).accounts)


def linked_account_groups(spark: SparkSession, root: str, max_accounts: int = 50) -> DataFrame:
    """Groups of accounts tied together by flagged payments at merchants that few accounts use."""
    return relations.linked_account_groups(_t(spark, root).txns, max_accounts)


# Account history


def monthly_amount_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated percentiles of amounts per account type, for each month and its trailing year."""
    t = _t(spark, root)
    return percentiles.monthly_amount_percentiles(t.txns, t.accounts)

def txn_history_features(spark: SparkSession, root: str) -> DataFrame:
    """For every transaction, its account's history as known at that moment."""
    return history.txn_history_features(_t(spark, root).txns)


# Audits


def check_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the declared not-null, length, primary-key and foreign-key constraints."""
    t = _t(spark, root)
    return audit.check_integrity(t.accounts, t.txns, t.alerts)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored row counts of the three tables and the flagged count with its percentage."""
    t = _t(spark, root)
    return audit.load_audit(t.accounts, t.txns, t.alerts)


def alert_timing_check(spark: SparkSession, root: str) -> DataFrame:
    """Alerts raised outside 1 to 300 seconds after their transaction."""
    t = _t(spark, root)
    return audit.alert_timing_check(t.alerts, t.txns)


def flagged_without_alert(spark: SparkSession, root: str) -> DataFrame:
    """Flagged transactions that have no alert."""
    t = _t(spark, root)
    return audit.flagged_without_alert(t.txns, t.alerts)


# Table upkeep


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transactions export with repeated rows removed, one row per txn_id."""
    return upkeep.dedupe_transactions(_t(spark, root).txns)


def clean_transactions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The transactions that meet every declared constraint, spelt uniformly.

    Written in one pass, with the rejected ones and their reason in a folder beside the clean ones.
    """
    t = _t(spark, root)
    out = out_dir or work_dir(spark, "clean_transactions")
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    rows = cleaning.classify_transactions(t.txns, t.accounts).withColumn("status", status)
    with settings(spark, UNSORTED_PARTS):
        rows.write.partitionBy("status").parquet(out)
    written = spark.read.schema(rows.schema).parquet(out)
    return written.where("status = 'clean'").drop("reason", "status")


def conform_txn_feed(spark: SparkSession, root: str) -> DataFrame:
    """Valid feed lines cast to the declared transaction types, flag 0."""
    return upkeep.conform_txn_feed(_t(spark, root).feed)


def feed_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rejected feed lines, also written as a quarantine table."""
    t = _t(spark, root)
    out = out_dir or work_dir(spark, "feed_quarantine")
    upkeep.feed_quarantine(t.feed, t.accounts).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def fill_home_city(spark: SparkSession, root: str) -> DataFrame:
    """Each feed line's own city, else its account's home city."""
    t = _t(spark, root)
    return upkeep.fill_home_city(t.feed, t.accounts)


def repair_txn_cities(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with a missing city filled from the account's home city."""
    t = _t(spark, root)
    return upkeep.repair_txn_cities(t.txns, t.accounts)


def assign_txn_ids(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive new txn_ids after the largest existing one, in feed order."""
    t = _t(spark, root)
    lines = upkeep.conform_txn_feed(t.feed).select("batch_id", "line_no")
    return upkeep.assign_txn_ids(lines, t.txns).select("batch_id", "line_no", "txn_id")


def flag_sample(spark: SparkSession, root: str, rate: float = 0.05, seed: int = 42) -> DataFrame:
    """An exact, reproducible ``rate`` share of the distinct feed records flagged."""
    return upkeep.sample_flags(_t(spark, root).feed, "src_ref", rate, seed)


def derive_alerts(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """One new alert per flagged transaction that has none yet."""
    t = _t(spark, root)
    return upkeep.derive_alerts(t.txns, t.alerts, t.rules, seed)


def cascade_delete_accounts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Delete every account whose id is a multiple of 10, with its transactions and their alerts."""
    t = _t(spark, root)
    keys = t.accounts.where(F.col("account_id") % 10 == 0).select("account_id")
    accounts, txns, alerts, removed = upkeep.delete_accounts(t.accounts, t.txns, t.alerts, keys)
    out = out_dir or work_dir(spark, "cascade_delete_accounts")
    accounts.write.mode("errorifexists").parquet(f"{out}/bank_accounts.parquet")
    txns.write.mode("errorifexists").parquet(f"{out}/bank_txns.parquet")
    alerts.write.mode("errorifexists").parquet(f"{out}/fraud_alerts.parquet")
    return removed


def cascade_delete_transactions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Delete every transaction whose id is a multiple of 10, with all alerts on those ids."""
    t = _t(spark, root)
    doomed = F.col("txn_id") % 10 == 0
    keys = t.txns.select("txn_id").where(doomed).unionByName(t.alerts.select("txn_id").where(doomed)).distinct()
    txns, alerts, removed = upkeep.delete_transactions(t.txns, t.alerts, keys)
    out = out_dir or work_dir(spark, "cascade_delete_transactions")
    txns.write.mode("errorifexists").parquet(f"{out}/bank_txns.parquet")
    alerts.write.mode("errorifexists").parquet(f"{out}/fraud_alerts.parquet")
    return removed


def append_transactions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append the transactions export once into a new month-partitioned folder and read it back."""
    t = _t(spark, root)
    out = out_dir or work_dir(spark, "append_transactions")
    upkeep.append_transactions(t.txns, out)
    return upkeep.read_transactions_table(spark, out)



# Flag classifier


#: Where this process last saved a flag model, by tables folder.
_saved_models: dict[str, str] = {}


def flag_classifier(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Train the flag model, save it to ``model_dir``, and score every transaction."""
    from txnwatch.operators import model as M

    t = _t(spark, root)
    checkpoint_root(spark)
    # Every training pass and the scoring pass read these rows. Features take far more
    # space than what they are built from, so only that is kept.
    rows = M.labelled(M.known_transactions(t.txns, t.accounts).checkpoint(eager=True))
    fitted = M.train_flag_model(t.txns, t.accounts, rows)
    path = model_dir or work_dir(spark, "flag_model")
    fitted.write().save(path)
    _saved_models[root] = path
    return M.score(fitted, rows, "txn_id")


def score_feed_transactions(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Score the feed lines a load would take (first valid line per src_ref) with the saved model.

    Without ``model_dir`` this is the model that ``flag_classifier`` last saved for the same
    folder in this process; it is trained first only if there is none.
    """
    from pyspark.ml import PipelineModel

    from txnwatch.operators import model as M

    t = _t(spark, root)
    if model_dir is None and root not in _saved_models:
        flag_classifier(spark, root)
    fitted = PipelineModel.load(model_dir or _saved_models[root])
    lines = upkeep.first_per_source(upkeep.loadable_feed(t.feed, t.accounts))
    return M.score(fitted, M.feed_features(lines, t.txns, t.accounts), "src_ref")


# Estimates


def approx_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fast estimates of the headline figures (sketch counts, no transaction shuffle)."""
    from txnwatch.operators import approx

    t = _t(spark, root)
    return approx.approx_kpi_summary(t.txns, t.accounts, t.alerts)


def approx_volume_by_account_type(spark: SparkSession, root: str) -> DataFrame:
    """Fast estimates of the per-type volume figures."""
    from txnwatch.operators import approx

    t = _t(spark, root)
    return approx.approx_volume_by_account_type(t.txns, t.accounts)


def approx_daily_trend(spark: SparkSession, root: str, days: int = 90, as_of: str | None = REPORT_DATE) -> DataFrame:
    """Fast estimates of the daily trend."""
    from txnwatch.operators import approx

    return approx.approx_daily_trend(_t(spark, root).txns, days, as_of)


def approx_high_frequency_accounts(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Busy account-days found with a raw-count bound and exact counts on candidates."""
    from txnwatch.operators import approx

    return approx.approx_high_frequency_accounts(_t(spark, root).txns, threshold)
