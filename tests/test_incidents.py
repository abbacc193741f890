"""Bursts and leaking merchants against plain loops over small random tables."""

from __future__ import annotations

import datetime
import random

import pytest

from txnwatch import schema as S
from txnwatch.operators import detect, incidents

START = datetime.datetime(2024, 1, 1)


def random_txns(spark, seed: int, span: int, accounts: int = 4, n: int = 400):
    """Made-up transactions at close and equal times, with repeated rows, few merchants and NULLs."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        at = START + datetime.timedelta(seconds=rng.randrange(span))
        if rows and rng.random() < 0.1:
            at = rows[-1]["txn_date"]
        flag = rng.choice([0, 0, 0, 1, None])
        merchant = rng.choice(["A", "B", "C", "a", None])
        rows.append({"txn_id": i, "account_id": rng.randrange(accounts), "txn_date": at, "amount": i % 7, "merchant": merchant, "is_flagged": flag})
    columns = [f.name for f in S.TRANSACTIONS.fields]
    table = [tuple(r.get(c) for c in columns) for r in [*rows, *rows[:20]]]
    types = {"amount": "int"}
    fields = ", ".join(f"{f.name} {types.get(f.name, f.dataType.simpleString())}" for f in S.TRANSACTIONS.fields)
    return rows, spark.createDataFrame(table, fields).selectExpr("* except(amount)", "cast(amount as decimal(15,2)) as amount").repartition(5)


@pytest.mark.parametrize("seed, span, bucket", [(1, 86_400, 3600), (2, 3 * 86_400, 360), (3, 20_000, 600)])
def test_bursts_equal_a_plain_loop(spark, seed, span, bucket):
    rows, table = random_txns(spark, seed, span)
    want = []
    for account in range(4):
        run = []
        for r in [*sorted((r for r in rows if r["account_id"] == account), key=lambda r: (r["txn_date"], r["txn_id"])), None]:
            if run and (r is None or (r["txn_date"] - run[-1]["txn_date"]).total_seconds() >= 360):
                if len(run) > 1:
                    flags = sum(x["is_flagged"] == 1 for x in run)
                    want.append((account, run[0]["txn_date"], run[-1]["txn_date"], len(run), flags, sum(x["amount"] for x in run)))
                run = []
            run.append(r)
    got = [tuple(r) for r in incidents.transaction_bursts(table, bucket_seconds=bucket).collect()]
    assert sorted(got) == sorted(want) and want
    assert sum(r[3] - 1 for r in got) == detect.rapid_successive(table, limit=None).count()


def test_a_burst_crosses_midnight_and_many_buckets(spark):
    """Made-up payments every five minutes for three hours around midnight."""
    times = [START + datetime.timedelta(hours=22, minutes=5 * i) for i in range(37)]
    rows = spark.createDataFrame([(i, 7, t, i % 2) for i, t in enumerate(times)], "txn_id long, account_id long, txn_date timestamp_ntz, is_flagged int")
    (burst,) = incidents.transaction_bursts(rows.selectExpr("*", "cast(1.10 as decimal(15,2)) as amount")).collect()
    assert (burst.started_at, burst.ended_at, burst.txn_count, burst.flagged_count) == (times[0], times[-1], 37, 18)
    assert str(burst.total_amount) == "40.70"


@pytest.mark.parametrize("seed, span, days, n", [(1, 20 * 86_400, 3, 60), (2, 9 * 86_400, 2, 40), (3, 90 * 86_400, 30, 30), (4, 40 * 86_400, 5, 50)])
def test_compromised_merchants_equal_a_plain_loop(spark, seed, span, days, n):
    rows, table = random_txns(spark, seed, span, accounts=12, n=n)
    soon = datetime.timedelta(days=days)
    accounts, leaked = {}, {}
    for v in rows:
        if v["merchant"] is not None:
            accounts.setdefault(v["merchant"], set()).add(v["account_id"])
            for f in rows:
                later = f["account_id"] == v["account_id"] and v["txn_date"] < f["txn_date"] <= v["txn_date"] + soon
                if later and f["is_flagged"] == 1 and f["merchant"] != v["merchant"]:
                    leaked.setdefault(v["merchant"], set()).add(v["account_id"])
    want = {m: (len(a), len(leaked.get(m, ())), len(leaked.get(m, ())) / len(a)) for m, a in accounts.items()}
    assert {r[0]: tuple(r[1:]) for r in incidents.compromised_merchants(table, days).collect()} == want
