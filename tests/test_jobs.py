"""Laws of the multi-step jobs on the smallest tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from txnwatch import jobs
from txnwatch import schema as S
from txnwatch.operators import upkeep
from txnwatch.sources import BankTables


@pytest.fixture(scope="module")
def root():
    return tables_dir("sf0.001")


@pytest.fixture(scope="module")
def tables(spark, root):
    return BankTables.load(spark, root)


def keyset(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_bank_data_load(spark, root, tables, scratch):
    loaded = jobs.bank_data_load(spark, root, out_dir=scratch)
    n = loaded.count()
    expected = upkeep.first_per_source(upkeep.loadable_feed(tables.feed, tables.accounts))
    assert keyset(loaded, "src_ref") == keyset(expected, "src_ref")
    assert loaded.where("is_flagged = 1").count() == math.floor(n * 0.05)
    start = tables.txns.agg(F.max("txn_id")).first()[0] + 1
    assert keyset(loaded, "txn_id") == [(start + i,) for i in range(n)]
    new_alerts = spark.read.parquet(f"{scratch}/fraud_alerts")
    assert keyset(new_alerts, "txn_id") == keyset(loaded.where("is_flagged = 1"), "txn_id")
    audit_rows = {r.metric: r.row_count for r in spark.read.parquet(f"{scratch}/load_audit").collect()}
    assert audit_rows["transactions"] == tables.txns.count() + n
    assert spark.read.parquet(f"{scratch}/integrity").count() == 30
    assert spark.read.parquet(f"{scratch}/quarantine").count() == upkeep.feed_quarantine(tables.feed, tables.accounts).count()


def test_cascade_laws(spark, root, tables, scratch):
    removed = jobs.cascade_delete_accounts(spark, root, out_dir=f"{scratch}/acc")
    acc = spark.read.schema(S.ACCOUNTS).parquet(f"{scratch}/acc/bank_accounts.parquet")
    tx = spark.read.schema(S.TRANSACTIONS).parquet(f"{scratch}/acc/bank_txns.parquet")
    al = spark.read.schema(S.ALERTS).parquet(f"{scratch}/acc/fraud_alerts.parquet")
    gone = {t: {r.row_id for r in removed.where(F.col("table_name") == t).collect()} for t in ("bank_accounts", "bank_txns", "fraud_alerts")}
    assert acc.count() + len(gone["bank_accounts"]) == tables.accounts.count()
    assert tx.join(tables.txns.select("txn_id").where(F.col("txn_id").isin(list(gone["bank_txns"]) or [-1])), "txn_id", "left_semi").count() == 0
    assert tx.count() + tables.txns.where(F.col("txn_id").isin(list(gone["bank_txns"]) or [-1])).count() == tables.txns.count()
    assert al.count() + len(gone["fraud_alerts"]) == tables.alerts.count()
    keys = acc.where(F.col("account_id") % 10 == 0).select("account_id")
    *_, second = upkeep.delete_accounts(acc, tx, al, keys)
    assert second.count() == 0


def test_append_twice_doubles_rows(spark, root, tables, scratch):
    path = f"{scratch}/txns"
    upkeep.append_transactions(tables.txns, path)
    once = upkeep.read_transactions_table(spark, path)
    assert once.count() == tables.txns.count()
    assert once.where(F.col("txn_month") != F.trunc(F.to_date("txn_date"), "MM")).count() == 0
    upkeep.append_transactions(tables.txns, path)
    twice = upkeep.read_transactions_table(spark, path)
    assert twice.count() == 2 * tables.txns.count()
    assert twice.exceptAll(once.unionByName(once)).count() == 0


def test_flag_classifier_quality_and_feed_scores(spark, scratch):
    root = tables_dir("sf0.01")
    t = BankTables.load(spark, root)
    scores = jobs.flag_classifier(spark, root, model_dir=f"{scratch}/model")
    held = (
        scores.join(t.txns.dropDuplicates(["txn_id"]), "txn_id")
        .where((F.col("txn_id") % 5 == 0) & F.col("is_flagged").isNotNull())
        .select("score", F.col("is_flagged").cast("double").alias("label"))
    )
    assert BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held) >= 0.6
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    feed = jobs.score_feed_transactions(spark, root, model_dir=f"{scratch}/model")
    assert feed.select("src_ref").distinct().count() == feed.count()
    # A made-up feed line copying a stored transaction gets that transaction's score.
    from pyspark.ml import PipelineModel

    from txnwatch.operators import model as M

    stored = t.txns.dropDuplicates(["txn_id"]).where(F.col("city").isNotNull()).orderBy("txn_id").limit(1)
    line = stored.select(F.lit("COPY").alias("src_ref"), "account_id", "txn_date", "amount", "txn_type", "merchant", "city")
    fitted = PipelineModel.load(f"{scratch}/model")
    got = M.score(fitted, M.feed_features(line, t.txns, t.accounts), "src_ref").first().score
    want = scores.join(stored.select("txn_id"), "txn_id").first().score
    assert abs(got - want) < 1e-12


def test_feed_is_scored_with_the_model_already_trained(spark, root, monkeypatch):
    from txnwatch.operators import model as M

    jobs.flag_classifier(spark, root)
    monkeypatch.setattr(M, "train_flag_model", None)
    assert jobs.score_feed_transactions(spark, root).count() > 0


def test_same_input_same_model_scores_and_alerts(spark, root, tables, scratch):
    a = jobs.flag_classifier(spark, root, model_dir=f"{scratch}/m1")
    b = jobs.flag_classifier(spark, root, model_dir=f"{scratch}/m2")
    assert a.join(b.withColumnRenamed("score", "other"), "txn_id").where(F.col("score") != F.col("other")).count() == 0
    first = upkeep.derive_alerts(tables.txns, tables.alerts, tables.rules, seed=7)
    second = upkeep.derive_alerts(tables.txns.repartition(5), tables.alerts, tables.rules, seed=7)
    assert keyset(first, "alert_id", "txn_id", "rule_triggered", "flagged_at") == keyset(
        second, "alert_id", "txn_id", "rule_triggered", "flagged_at"
    )


@pytest.mark.parametrize("job", ["fraud_query_report", "dashboard_refresh"])
def test_report_manifests_count_each_written_result(spark, root, job, scratch):
    manifest = {r[0]: r[1] for r in getattr(jobs, job)(spark, root, out_dir=f"{scratch}/out").collect()}
    assert manifest == {name: getattr(jobs, name)(spark, root).count() for name in manifest}
    assert all(spark.read.parquet(f"{scratch}/out/{name}").count() == n for name, n in manifest.items())


def test_flag_model_keeps_only_the_columns_it_reads(spark, monkeypatch):
    from txnwatch.operators import model

    class Fitted(Exception):
        pass

    def fit(tx, acc, rows):
        assert rows.columns == ["txn_id", "label", *model.FEATURES]
        raise Fitted

    monkeypatch.setattr(model, "train_flag_model", fit)
    with pytest.raises(Fitted):
        jobs.flag_classifier(spark, tables_dir("odd"))
