"""Estimated percentiles against exact ranks."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

import pytest

from tests.conftest import tables_dir
from txnwatch import jobs
from txnwatch.sources import BankTables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranks_are_within_half_a_percent(spark, folder):
    root = tables_dir(folder)
    t = BankTables.load(spark, root)
    amounts = {}
    typed = t.txns.select("txn_id", "account_id", "txn_date", "amount").distinct().join(t.accounts, "account_id")
    for r in typed.select("account_type", "txn_date", "amount").collect():
        amounts.setdefault((r.account_type, r.txn_date.year * 12 + r.txn_date.month - 1), []).append(r.amount)
    got = jobs.monthly_amount_percentiles(spark, root).collect()
    assert {(r.account_type, r.month.year * 12 + r.month.month - 1) for r in got} == set(amounts) and len(got) == len(amounts)
    for r in random.Random(1).sample(got, min(len(got), 60)):
        at = r.month.year * 12 + r.month.month - 1
        assert r.month.day == 1 and r.txn_count == len(amounts[r.account_type, at])
        year = [x for m in range(at - 11, at + 1) for x in amounts.get((r.account_type, m), ())]
        for values, suffix in ((sorted(amounts[r.account_type, at]), ""), (sorted(year), "_12m")):
            for name, share in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
                x = r[name + suffix]
                assert x in values
                assert bisect_left(values, x) <= (share + 0.005) * len(values) + 1e-9
                assert bisect_right(values, x) >= (share - 0.005) * len(values) - 1e-9
