"""Boundary cases on small made-up rows, each with a hand-checkable answer."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from txnwatch import schema as S
from txnwatch.operators import audit, detect, reports, upkeep


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def accounts(spark, rows):
    """rows: (account_id, account_type, city); other columns are made up."""
    full = [(a, f"Holder {a}", t, "Main Branch", c, dt.date(2020, 1, 1), D("100.00")) for a, t, c in rows]
    return spark.createDataFrame(full, S.ACCOUNTS)


def txns(spark, rows):
    """rows: (txn_id, account_id, txn_date, amount[, txn_type, city, is_flagged])."""
    full = []
    for r in rows:
        txn_id, acc, when, amount = r[:4]
        ttype = r[4] if len(r) > 4 else "POS Purchase"
        city = r[5] if len(r) > 5 else "Pune"
        flag = r[6] if len(r) > 6 else 0
        full.append((txn_id, acc, ts(when) if isinstance(when, str) else when, D(amount), ttype, None, city, flag))
    return spark.createDataFrame(full, S.TRANSACTIONS)


def alerts(spark, rows):
    return spark.createDataFrame(
        [(a, t, r, ts(w)) for a, t, r, w in rows], S.ALERTS
    )


def ids(df, col="txn_id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_outlier_uses_population_deviation(spark):
    acc = accounts(spark, [(1, "Savings", "Pune")])
    rows = [(i, 1, f"2024-01-01 10:{i:02d}:00", "100.00") for i in range(9)]
    rows += [(9, 1, "2024-01-01 11:00:00", "200.00"), (10, 1, "2024-01-01 12:00:00", "1000.00")]
    out = detect.amount_outliers(txns(spark, rows), acc).collect()
    assert [r.txn_id for r in out] == [10]
    assert out[0].account_avg == D("190.91")
    assert out[0].threshold_3std == 963.26


def test_outlier_bound_is_strict_and_needs_spread(spark):
    acc = accounts(spark, [(1, "Savings", "Pune"), (2, "Savings", "Pune"), (3, "Savings", "Pune")])
    rows = [(i, 1, f"2024-01-01 10:{i:02d}:00", "100.00") for i in range(9)]
    rows += [(9, 1, "2024-01-01 11:00:00", "1000.00")]
    rows += [(100 + i, 2, f"2024-01-02 10:{i:02d}:00", "100.00") for i in range(12)]
    rows += [(200 + i, 3, f"2024-01-03 10:{i:02d}:00", "1000.00") for i in range(19)]
    rows += [(300, 3, "2024-01-03 11:00:00", "1.00")]
    assert detect.amount_outliers(txns(spark, rows), acc, limit=None).count() == 0


def test_rapid_cuts_whole_minutes(spark):
    rows = [
        (1, 1, "2024-01-01 00:00:30", "1.00"),
        (2, 1, "2024-01-01 00:06:29", "1.00"),
        (3, 2, "2024-01-01 00:00:30", "1.00"),
        (4, 2, "2024-01-01 00:06:30", "1.00"),
        (5, 3, "2024-01-01 09:00:00", "1.00"),
        (6, 3, "2024-01-01 09:00:00", "1.00"),
        (7, 4, "2024-01-01 09:00:00", "1.00"),
        (8, 5, "2024-01-01 09:00:01", "1.00"),
        (9, 6, "2024-01-01 00:59:59.500000", "1.00"),
        (10, 6, "2024-01-01 01:05:59", "1.00"),
    ]
    out = {r.txn_id: r.mins_since_last for r in detect.rapid_successive(txns(spark, rows), limit=None).collect()}
    assert out == {2: 5, 6: 0, 10: 5}


def test_repeated_rows_count_once_in_rapid_pairs(spark):
    rows = [(1, 1, "2024-01-01 10:00:00", "1.00"), (1, 1, "2024-01-01 10:00:00", "1.00"), (2, 1, "2024-01-01 10:03:00", "1.00")]
    out = detect.rapid_successive(txns(spark, rows), limit=None).collect()
    assert [(r.txn_id, r.mins_since_last) for r in out] == [(2, 3)]


def test_busy_days_are_calendar_days(spark):
    acc = accounts(spark, [(1, "Savings", "Pune"), (2, "Savings", "Pune"), (3, "Savings", "Pune")])
    rows = [(i, 1, f"2024-01-01 10:{i:02d}:00", "1.00") for i in range(10)]
    rows += [(100 + i, 2, f"2024-01-02 10:{i:02d}:00", "1.00") for i in range(11)]
    rows += [(200 + i, 3, f"2024-01-03 23:5{i}:00", "1.00") for i in range(6)]
    rows += [(300 + i, 3, f"2024-01-04 00:0{i}:00", "1.00") for i in range(5)]
    out = detect.high_frequency_accounts(txns(spark, rows), acc, limit=None).collect()
    assert [(r.account_id, r.txn_day, r.txns_that_day) for r in out] == [(2, dt.date(2024, 1, 2), 11)]


def test_means_round_once_half_up(spark):
    acc = accounts(spark, [(1, "Savings", "Pune"), (2, "Current", "Pune")])
    rows = [(1, 1, "2024-01-01 10:00:00", "1.00"), (2, 1, "2024-01-01 11:00:00", "1.01")]
    rows += [(10 + i, 2, "2024-01-02 10:00:00", "0.01") for i in range(10_000)]
    rows += [(20_000 + i, 2, "2024-01-02 10:00:00", "0.00") for i in range(10_001)]
    out = {r.account_type: r.avg_amount for r in reports.volume_by_account_type(txns(spark, rows), acc).collect()}
    assert out == {"Savings": D("1.01"), "Current": D("0.00")}


def test_city_comparisons(spark):
    acc = accounts(spark, [(1, "Savings", "Pune")])
    tx = txns(
        spark,
        [
            (1, 1, "2024-01-01 10:00:00", "10.00", "ATM", "pune"),
            (2, 1, "2024-01-01 11:00:00", "20.00", "ATM", "Puné"),
            (3, 1, "2024-01-01 12:00:00", "30.00", "ATM", "Delhi"),
            (4, 1, "2024-01-01 13:00:00", "40.00", "ATM", "Pune "),
            (5, 1, "2024-01-01 14:00:00", "50.00", "ATM", "Puné"),
            (6, 1, "2024-01-01 15:00:00", "60.00", "ATM", None),
            (7, 1, "2024-01-01 16:00:00", "70.00", "ATM", "Pune"),
        ],
    )
    assert ids(detect.city_mismatch(tx, acc, limit=None)) == [3, 4]
    al = alerts(spark, [(i, i, "Out of State Transaction", "2024-01-02 00:00:00") for i in range(1, 8)])
    flags = {r.txn_id: r.city_flag for r in reports.recent_alerts(tx, acc, al).collect()}
    assert flags == {i: "🚨 Mismatch" for i in range(1, 7)} | {7: "✅ Same"}


def test_trend_starts_at_midnight_with_no_upper_bound(spark):
    tx = txns(
        spark,
        [
            (1, 1, "2024-01-30 23:59:59", "1.00"),
            (2, 1, "2024-01-31 00:00:00", "1.00"),
            (3, 1, "2024-05-01 12:00:00", "1.00"),
        ],
    )
    out = reports.daily_trend(tx, days=90, as_of="2024-04-30").collect()
    assert [r.day for r in out] == [dt.date(2024, 1, 31), dt.date(2024, 5, 1)]


def test_kpis_for_an_empty_selection(spark):
    acc = accounts(spark, [(1, "Current", "Pune")])
    tx = txns(spark, [(1, 1, "2024-01-01 10:00:00", "5.00")])
    al = alerts(spark, [(1, 1, "Round Amount Suspicious", "2024-01-01 10:01:00"), (2, 99, "x", "2024-01-01 10:01:00")])
    row = reports.kpi_summary(tx, acc, al, account_type="Savings").first()
    assert tuple(row) == (0, None, None, None, 2)
    row = reports.kpi_summary(tx, acc, al).first()
    assert tuple(row) == (1, D("0.00"), 0, D("0.00"), 2)


def test_alert_joins_fan_out(spark):
    acc = accounts(spark, [(1, "Savings", "Pune")])
    tx = txns(spark, [(1, 1, "2024-01-01 10:00:00", "100.00"), (1, 1, "2024-01-01 10:00:00", "100.00")])
    al = alerts(spark, [(1, 1, "Round Amount Suspicious", "2024-01-01 10:01:00"), (2, 1, "Round Amount Suspicious", "2024-01-01 10:02:00")])
    out = reports.alert_summary(al, tx, acc).collect()
    assert [(r.total_alerts, r.total_flagged_amount, r.avg_flagged_amount) for r in out] == [(2, D("200.00"), D("100.00"))]
    assert reports.recent_alerts(tx, acc, al).count() == 2


def test_rupee_format(spark):
    acc = accounts(spark, [(1, "Savings", "Pune")])
    tx = txns(spark, [(1, 1, "2024-01-01 10:00:00", "1234567.50")])
    al = alerts(spark, [(1, 1, "High Value Single Transaction", "2024-01-01 10:01:00")])
    assert reports.recent_alerts(tx, acc, al).first().amount == "₹1,234,567.50"


def test_late_night_and_round_boundaries(spark):
    tx = txns(
        spark,
        [
            (1, 1, "2024-01-01 00:00:00", "100000.00", "Transfer"),
            (2, 1, "2024-01-01 03:59:59", "100000.00", "Transfer"),
            (3, 1, "2024-01-01 04:00:00", "100000.00", "Transfer"),
            (4, 1, "2024-01-01 01:00:00", "99999.99", "Transfer"),
            (5, 1, "2024-01-01 01:00:00", "200000.00", "transfer"),
            (6, 1, "2024-01-01 01:00:00", "10000.00"),
            (7, 1, "2024-01-01 01:00:00", "10000.01"),
            (8, 1, "2024-01-01 01:00:00", "0.00"),
        ],
    )
    assert ids(detect.late_night_large_transfers(tx)) == [1, 2]
    assert ids(detect.round_amounts(tx)) == [1, 2, 3, 5, 6]


def test_conform_defaults_missing_flag_and_keeps_null(spark):
    no_flag = spark.createDataFrame([(1, 1, ts("2024-01-01 00:00:00"), D("1.00"), "ATM", None, "Pune")],
                                    "txn_id long, account_id long, txn_date timestamp_ntz, amount decimal(15,2), txn_type string, merchant string, city string")
    assert upkeep.conform(no_flag, "bank_txns").first().is_flagged == 0
    explicit = txns(spark, [(1, 1, "2024-01-01 00:00:00", "1.00", "ATM", "Pune", None)])
    assert upkeep.conform(explicit, "bank_txns").first().is_flagged is None


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(3, 1), (1, 2), (2, 1)], "batch_id long, line_no int")
    for parts in (1, 3):
        out = upkeep.assign_ids(df.repartition(parts), ["batch_id", "line_no"], 501, "txn_id")
        assert sorted((r.batch_id, r.line_no, r.txn_id) for r in out.collect()) == [(1, 2, 501), (2, 1, 502), (3, 1, 503)]


def test_integrity_finds_one_violation_per_kind(spark):
    acc = spark.createDataFrame(
        [(1, "x" * 101, "Savings", "B", "Pune", dt.date(2020, 1, 1), D("1.00")),
         (2, "Ok", "Savings", "B", None, dt.date(2020, 1, 1), D("1.00"))],
        S.ACCOUNTS,
    )
    tx = txns(spark, [(1, 1, "2024-01-01 00:00:00", "1.00"), (1, 1, "2024-01-01 00:00:00", "1.00"), (2, 9, "2024-01-01 00:00:00", "1.00")])
    al = alerts(spark, [(1, 1, "Round Amount Suspicious", "2024-01-01 00:01:00"), (2, 77, "Round Amount Suspicious", "2024-01-01 00:01:00")])
    out = {(r.table_name, r.check_name, r.column_name): r.violations for r in audit.check_integrity(acc, tx, al).collect()}
    assert len(out) == 30
    bad = {k: v for k, v in out.items() if v}
    assert bad == {
        ("bank_accounts", "max_length", "customer_name"): 1,
        ("bank_accounts", "not_null", "city"): 1,
        ("bank_txns", "primary_key", "txn_id"): 1,
        ("bank_txns", "foreign_key", "account_id"): 1,
        ("fraud_alerts", "foreign_key", "txn_id"): 1,
    }


def test_cascades(spark):
    acc = accounts(spark, [(1, "Savings", "Pune"), (2, "Savings", "Pune")])
    tx = txns(spark, [(10, 1, "2024-01-01 00:00:00", "1.00"), (10, 1, "2024-01-01 00:00:00", "1.00"), (20, 2, "2024-01-01 00:00:00", "1.00")])
    al = alerts(spark, [(100, 10, "r", "2024-01-01 00:01:00"), (200, 20, "r", "2024-01-01 00:01:00")])
    a, t, l, removed = upkeep.delete_accounts(acc, tx, al, spark.createDataFrame([(1,), (5,)], "account_id long"))
    assert ids(a, "account_id") == [2] and ids(t) == [20] and ids(l, "alert_id") == [200]
    assert sorted(tuple(r) for r in removed.collect()) == [("bank_accounts", 1), ("bank_txns", 10), ("fraud_alerts", 100)]
    t2, l2, removed2 = upkeep.delete_transactions(tx, al, spark.createDataFrame([(20,)], "txn_id long"))
    assert ids(t2) == [10, 10] and ids(l2, "alert_id") == [100]
    assert sorted(tuple(r) for r in removed2.collect()) == [("bank_txns", 20), ("fraud_alerts", 200)]


def test_exact_sample_size_and_stability(spark):
    keys = spark.createDataFrame([(f"R{i}",) for i in range(39)], "src_ref string")
    a = upkeep.sample_flags(keys, "src_ref", 0.05, 42)
    assert a.where("is_flagged = 1").count() == 1
    big = spark.createDataFrame([(f"R{i}",) for i in range(1000)], "src_ref string")
    one = {r.src_ref for r in upkeep.sample_flags(big.repartition(1), "src_ref").where("is_flagged = 1").collect()}
    many = {r.src_ref for r in upkeep.sample_flags(big.repartition(7), "src_ref").where("is_flagged = 1").collect()}
    assert len(one) == 50 and one == many


def test_derived_alerts_are_not_derived_twice(spark):
    tx = txns(spark, [(1, 1, "2024-01-01 00:00:00.250000", "1.00", "ATM", "Pune", 1), (2, 1, "2024-01-01 00:00:00", "1.00", "ATM", "Pune", 0),
                      (3, 1, "2024-01-01 00:00:00", "1.00", "ATM", "Pune", None), (4, 1, "2024-01-02 00:00:00", "1.00", "ATM", "Pune", 1)])
    existing = alerts(spark, [(7, 4, "Round Amount Suspicious", "2024-01-02 00:01:00")])
    rules = spark.createDataFrame([(i, n, "d") for i, n in enumerate(S.RULE_NAMES)], S.RULES)
    new = upkeep.derive_alerts(tx, existing, rules).collect()
    assert [(r.alert_id, r.txn_id) for r in new] == [(8, 1)]
    delay = (new[0].flagged_at - dt.datetime(2024, 1, 1)).total_seconds()
    assert 1 <= delay <= 300 and delay == int(delay)
    again = upkeep.derive_alerts(tx, existing.unionByName(spark.createDataFrame(new, S.ALERTS)), rules)
    assert again.count() == 0


def test_feed_validation_reasons(spark):
    # Made-up feed lines exercising each rejection reason in order.
    acc = accounts(spark, [(1, "Savings", "Pune")])
    when = ts("2024-12-01 10:00:00.700000")
    lines = [
        (1, 1, "A", when, None, when, "5.00", "ATM", None, None),
        (1, 2, "B", when, 1, None, "5.00", "ATM", None, None),
        (1, 3, "C", when, 1, when, "5.00", None, None, None),
        (1, 4, "D", when, 1, when, "1,000.00", "ATM", None, None),
        (1, 5, "E", when, 1, when, "-5", "ATM", None, None),
        (1, 6, "F", when, 1, when, "5.001", "ATM", None, None),
        (1, 7, "G", when, 1, when, "5.00", "ATM", "m" * 151, None),
        (1, 8, "H", when, 2, when, "5.00", "ATM", None, None),
        (1, 9, "I", when, 1, when, "  12  ", "ATM", None, None),
        (1, 10, "J", when, 1, when, "12345678901234", "ATM", None, None),
        (1, 11, "K", when, 1, when, "7.5", "ATM", None, "Delhi"),
    ]
    feed = spark.createDataFrame([(b, n, s, r, a, t, am, ty, m, c) for b, n, s, r, a, t, am, ty, m, c in lines], S.FEED)
    reasons = {r.src_ref: r.reason for r in upkeep.feed_quarantine(feed, acc).collect()}
    assert reasons == {
        "A": "missing_account", "B": "missing_txn_date", "C": "missing_txn_type", "D": "bad_amount",
        "E": "bad_amount", "F": "bad_amount", "G": "too_long", "H": "unknown_account", "J": "bad_amount",
    }
    ok = {r.src_ref: r for r in upkeep.loadable_feed(feed, acc).collect()}
    assert set(ok) == {"I", "K"}
    assert ok["I"].amount == D("12.00") and ok["I"].city == "Pune" and ok["K"].city == "Delhi"
    assert ok["I"].txn_date == dt.datetime(2024, 12, 1, 10, 0, 0)


def test_fold_ignores_case_and_marks_but_keeps_spaces(spark):
    import unicodedata

    from txnwatch.functions.text import fold

    # Made-up city spellings: precomposed and combining accents, case, sharp s, spaces.
    pairs = [
        ("Néjowick", "Néjowick", True),
        ("NÉJOWICK", "néjowick", True),
        ("Straße", "STRASSE", True),
        ("Ñandú", "nandu", True),
        ("Pune", "Pune ", False),
        ("New  Town", "New Town", False),
        ("Delhi", "Pune", False),
        ("Ἀθήνα", "Αθηνα", True),
        ("が", "か", True),
        ("서울 강남", unicodedata.normalize("NFD", "서울 강남"), True),
        ("서울", "서을", False),
        ("가", "각", False),
        ("क़", "क", True),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    got = [r[0] for r in df.select((fold(F.col("a")) == fold(F.col("b"))).alias("eq")).collect()]
    assert got == [e for _, _, e in pairs]


def test_running_outliers_are_exact_for_large_equal_payments(spark):
    rows = [(i, 1, f"2024-01-01 10:{i:02d}:00", "1234567.89") for i in range(40)]
    rows += [(40, 1, "2024-01-01 11:00:00", "1234567.95"), (41, 2, "2024-01-01 11:00:00", "5.00")]
    assert ids(detect.running_amount_outliers(txns(spark, rows))) == [40]


def test_all_accounts_figures_without_transactions(spark):
    acc = accounts(spark, [(1, "Savings", "Pune")])
    out = reports.kpi_by_account_type(txns(spark, [(1, 9, "2024-01-01 10:00:00", "5.00")]), acc, alerts(spark, [])).collect()
    assert {r.account_type for r in out} == {None, "Savings"}
