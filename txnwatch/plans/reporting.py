"""Batch jobs that rebuild and write the report and dashboard datasets."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from txnwatch.operators import detect, reports
from txnwatch.session import work_dir
from txnwatch.sources import BankTables

REPORT_DATE = "2024-12-30"

FRAUD_QUERIES: dict[str, Callable[[BankTables], DataFrame]] = {
    "volume_by_account_type": lambda s: reports.volume_by_account_type(s.txns, s.accounts),
    "high_frequency_accounts": lambda s: detect.high_frequency_accounts(s.txns, s.accounts),
    "amount_outliers": lambda s: detect.amount_outliers(s.txns, s.accounts),
    "rapid_successive": lambda s: detect.rapid_successive(s.txns),
    "city_mismatch": lambda s: detect.city_mismatch(s.txns, s.accounts),
    "alert_summary": lambda s: reports.alert_summary(s.alerts, s.txns, s.accounts),
}


def dashboard_datasets(
    s: BankTables, account_type: str | None = None, as_of: str | None = REPORT_DATE
) -> dict[str, DataFrame]:
    """The seven dashboard datasets; the type filter reaches only the KPIs and the trend."""
    return {
        "account_types": reports.account_types(s.accounts),
        "kpi_summary": reports.kpi_summary(s.txns, s.accounts, s.alerts, account_type),
        "flagged_by_account_type": reports.flagged_by_account_type(s.txns, s.accounts),
        "daily_trend": reports.daily_trend(s.txns, s.accounts, account_type, 90, as_of),
        "alerts_by_rule": reports.alerts_by_rule(s.alerts),
        "recent_alerts": reports.recent_alerts(s.txns, s.accounts, s.alerts),
        "high_frequency_detail": detect.high_frequency_detail(s.txns, s.accounts),
    }


def write_all(
    spark: SparkSession, results: dict[str, DataFrame], out_dir: str, label: str, parallel: int = 4
) -> DataFrame:
    """Write each result to ``<out_dir>/<name>`` and return (label, row_count) per result.

    The writes are independent Spark jobs; submitting them from a few threads lets the
    scheduler run them side by side instead of leaving cores idle between small jobs.
    """

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(write, results.items()))
    return spark.createDataFrame(counts, f"{label} string, row_count bigint")


def fraud_query_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the six fraud queries over one version of the tables, write each, and return their row counts.

    The list of files is fixed when the tables are loaded, so files that arrive meanwhile
    reach no query, and each query reads only the columns it needs.
    """
    s = BankTables.load(spark, root)
    out = out_dir or work_dir(spark, "fraud_query_report")
    return write_all(spark, {name: q(s) for name, q in FRAUD_QUERIES.items()}, out, "report")


def dashboard_refresh(
    spark: SparkSession,
    root: str,
    account_type: str | None = None,
    as_of: str | None = REPORT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the seven dashboard datasets for one filter choice and write them."""
    s = BankTables.load(spark, root)
    out = out_dir or work_dir(spark, "dashboard_refresh")
    return write_all(spark, dashboard_datasets(s, account_type, as_of), out, "dataset")
