"""Related accounts against comparisons of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.test_edge_cases import accounts
from tests.test_incidents import random_txns
from txnwatch.operators import relations


def changes(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelt(rng: random.Random, name: str) -> str:
    for _ in range(rng.randrange(4)):
        i = rng.randrange(len(name) + 1)
        name = name[:i] + rng.choice(["", "k", "o", " "]) + name[i + rng.randrange(2) :]
    return name


def test_same_customer_misses_no_pair(spark):
    """Made-up names of 1 to 60 letters, each with a few misspelt versions."""
    rng = random.Random(8)
    names = ["", "  ", "Ünal", "UNAL ", "unal"]
    for n in [1, 3, 4, 5, 6, 9, 10, 11, 12, 18, 37, 38, 39, 40, 41, 42, 43, 60]:
        name = "".join(rng.choices("abcdefgh ", k=n))
        names += [name, *(misspelt(rng, name) for _ in range(7))]
    acc = accounts(spark, [(i, "Savings", ["Pune", "PÜNE", "Delhi", None][i % 4]) for i in range(len(names))])
    named = spark.createDataFrame(list(enumerate(names)), "account_id long, customer_name string").join(acc.drop("customer_name"), "account_id")
    plain = [" ".join(n.lower().replace("ü", "u").split()) for n in names]
    want = set()
    for a, b in combinations(range(len(names)), 2):
        n = min(len(plain[a]), len(plain[b]))
        apart = changes(plain[a], plain[b])
        if n and apart <= (2 if n >= 10 else 1 if n >= 5 else 0):
            want.add((a, b, apart, a % 4 != 3 and b % 4 != 3 and (a % 4 < 2) == (b % 4 < 2)))
    got = [tuple(r) for r in relations.same_customer_accounts(named).collect()]
    assert set(got) == want and len(got) == len(want) > 200


@pytest.mark.parametrize("max_accounts", [1, 4, 50])
def test_linked_groups_equal_a_plain_loop(spark, max_accounts):
    rows, _ = random_txns(spark, 5, 1000, accounts=60, n=300)
    for r in rows:
        r["merchant"] = f"m{r['txn_id'] % 41 * (r['txn_id'] % 3)}" if r["merchant"] else None
    table = spark.createDataFrame([(r["account_id"], r["merchant"], r["is_flagged"]) for r in [*rows, *rows[:9]]], "account_id long, merchant string, is_flagged int")
    payers, flagged = {}, {}
    for r in rows:
        if r["merchant"]:
            payers.setdefault(r["merchant"], set()).add(r["account_id"])
            if r["is_flagged"] == 1:
                flagged.setdefault(r["merchant"], set()).add(r["account_id"])
    linking = [a for m, a in flagged.items() if len(payers[m]) <= max_accounts and len(a) > 1]
    groups = []
    for accounts_ in linking:
        joined = set(accounts_).union(*(g for g in groups if g & accounts_))
        groups = [g for g in groups if not g & accounts_] + [joined]
    want = {a: (min(g), len(g), sum(x <= g for x in linking)) for g in groups for a in g}
    got = relations.linked_account_groups(table, max_accounts).collect()
    assert {r.account_id: tuple(r[1:]) for r in got} == want and len(got) == len(want)
