"""Account history as known at each transaction against a plain loop."""

from __future__ import annotations

import datetime
import random

import pytest

from tests.test_incidents import random_txns
from txnwatch.operators import history
from txnwatch.operators.history import txn_history_features


@pytest.mark.parametrize("seed, span, bucket_hours", [(1, 4 * 86_400, 1), (2, 60 * 86_400, 24), (3, 900, 6)])
def test_features_equal_a_plain_loop(spark, seed, span, bucket_hours):
    rows, table = random_txns(spark, seed, span, accounts=3, n=250)
    rng = random.Random(seed)
    cities = {r["txn_id"]: rng.choice(["Pune", "PÜNE", "pune ", None, "Delhi"]) for r in rows}
    named = spark.createDataFrame(list(cities.items()), "txn_id long, city string")
    got = {r.txn_id: r for r in txn_history_features(table.drop("city").join(named, "txn_id"), bucket_hours).collect()}
    assert len(got) == len(rows)
    fold = lambda c: c and c.lower().replace("ü", "u")
    for r in rows:
        before = [x for x in rows if x["account_id"] == r["account_id"] and (x["txn_date"], x["txn_id"]) < (r["txn_date"], r["txn_id"])]
        since = max((x["txn_date"] for x in before), default=None)
        want = [since and int((r["txn_date"] - since).total_seconds())]
        for hours in (24, 720):
            near = [x["amount"] for x in before if x["txn_date"] >= r["txn_date"] - datetime.timedelta(hours=hours)]
            want += [len(near), sum(near)]
        want.append(None if r["merchant"] is None else r["merchant"] not in {x["merchant"] for x in before})
        city = fold(cities[r["txn_id"]])
        want.append(None if city is None else city not in {fold(cities[x["txn_id"]]) for x in before})
        assert list(got[r["txn_id"]])[2:] == want


def test_accounts_that_fit_a_task_are_shuffled_once_and_get_the_same_features(spark):
    _, table = random_txns(spark, 4, 60 * 86_400, accounts=5, n=300)
    table = table.unionByName(table.limit(20))
    once = history._whole_history(table)
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    in_pieces = history._crowded_history(table, 24)
    assert once.count() == 300 and once.exceptAll(in_pieces).count() == 0
