"""Large tables: what one task has to keep in memory follows the number of partitions, not the size of a scan or an account."""

from __future__ import annotations

import datetime

import pytest

from txnwatch import schema as S
from txnwatch.operators import audit, detect
from txnwatch.session import settings
from txnwatch.streaming import queries as Q
from txnwatch.streaming.core import drain

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


@pytest.fixture
def tables(spark):
    at = datetime.datetime(2024, 5, 1, 12)
    txns = [(i, i % 3, at + datetime.timedelta(hours=i), None, "ATM", None, "Away" if i % 2 else "Home", 0) for i in range(12)]
    accounts = [(i, f"Customer {i}", "Savings", None, "Home", at.date(), None) for i in range(3)]
    alerts = [(i, i, S.RAPID, at + datetime.timedelta(hours=i, seconds=i)) for i in range(12)]
    frame = spark.createDataFrame
    return frame(txns + txns, S.TRANSACTIONS), frame(accounts, S.ACCOUNTS), frame(alerts, S.ALERTS)


def test_copies_are_dropped_after_the_shuffle(tables):
    txns, _, alerts = tables
    late = audit.alert_timing_check(alerts, txns)
    lines = _plan(late)
    aggregates = [i for i, line in enumerate(lines) if "HashAggregate" in line]
    dealt = [i for i, line in enumerate(lines) if "REPARTITION_BY_NUM" in line]
    assert len(dealt) == 1 and aggregates and max(aggregates) < dealt[0]
    assert [(r.alert_id, r.delay_seconds) for r in late.collect()] == [(0, 0)]


def test_city_mismatch_sorts_no_transactions(spark, tables):
    txns, accounts, _ = tables
    with settings(spark, NO_BROADCAST):
        found = detect.city_mismatch(txns, accounts, limit=None)
        plan = "\n".join(_plan(found))
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(r.txn_id for r in found.collect()) == [1, 3, 5, 7, 9, 11]


def test_city_mismatch_stream_sorts_no_transactions(spark, tables, scratch, capsys):
    txns, accounts, _ = tables
    txns.write.parquet(f"{scratch}/in")
    with settings(spark, NO_BROADCAST):
        query = Q.city_mismatch_stream(spark.readStream.schema(S.TRANSACTIONS).parquet(f"{scratch}/in"), accounts, f"{scratch}/out")
        drain(query)
    query.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(r.txn_id for r in spark.read.parquet(f"{scratch}/out/data").collect()) == [1, 3, 5, 7, 9, 11]


def test_successive_transactions_are_windowed_in_unmerged_partitions(tables):
    lines = _plan(detect.rapid_successive(tables[0], limit=None))
    assert any("hashpartitioning(account_id" in line and "REPARTITION_BY_NUM" in line for line in lines)
