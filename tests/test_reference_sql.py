"""Every query with a reference SQL statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for, tables_dir
from txnwatch import jobs
from txnwatch.operators import reference_sql, reference_sql_names

# Results whose order is part of the answer (ties are broken by the stated keys).
ORDERED = {
    "volume_by_account_type",
    "flagged_by_account_type",
    "high_frequency_accounts",
    "high_frequency_detail",
    "amount_outliers",
    "rapid_successive",
    "city_mismatch",
    "alert_summary",
    "account_types",
    "daily_trend",
    "alerts_by_rule",
    "recent_alerts",
}

# Floating-point results computed in a different order by the two engines.
LOOSE = {"running_amount_outliers": 1e-7}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, folder, name, scratch):
    root = tables_dir(folder)
    fn = getattr(jobs, name)
    kwargs = {"out_dir": scratch + "/out"} if "out_dir" in fn.__code__.co_varnames else {}
    got = [tuple(r) for r in fn(spark, root, **kwargs).collect()]
    want = duck_for(root).execute(reference_sql(name)).fetchall()
    assert_same_rows(got, want, ordered=name in ORDERED, rel=LOOSE.get(name, 1e-9), label=f"{name}@{folder}")
