"""A flag classifier: learn from stored suspicious flags, score transactions and feed lines.

Features are built with column expressions from the transaction's own columns, its
account, and aggregates of the account's stored transactions; a Spark ML logistic
regression is trained on them (distributed L-BFGS) and saved as a pipeline model, so
new feed lines are scored by the same model with the same features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.text import fold
from txnwatch.operators.common import distinct_near_account, splittable

# Transaction types as normalised for features (trimmed, lower case).
KNOWN_TYPES = ["atm", "deposit", "online payment", "pos purchase", "transfer", "withdrawal"]

FEATURES = [
    "f_city_mismatch",
    "f_city_missing",
    "f_round_1000",
    "f_late_night",
    "f_log_amount",
    "f_amount_z",
    "f_merchant_missing",
    "f_log_history",
    "f_hour_sin",
    "f_hour_cos",
    "f_weekend",
    *[f"f_type_{t.replace(' ', '_')}" for t in KNOWN_TYPES],
]


def own_traits(rows: DataFrame, *keep: str) -> DataFrame:
    """``keep``, and what features need of transaction-shaped rows besides their account.

    Hour, weekday, type and merchant are small numbers, kept in one integer: rows move
    and are stored by the hundred million, and each column takes 8 bytes.
    """
    hour_of_week = F.weekday("txn_date") * 24 + F.hour("txn_date")
    ttype = F.lower(F.trim(F.col("txn_type")))
    type_no = F.array_position(F.array(*map(F.lit, KNOWN_TYPES)), ttype)
    # 0 stands for an unknown time or type; array_position gives 0 for other types.
    numbers = F.coalesce(hour_of_week + 1, F.lit(0)) * 16 + F.coalesce(type_no + 1, F.lit(0)) * 2
    traits = (numbers + F.col("merchant").isNull().cast("int")).cast("int")
    return rows.select(*keep, "account_id", "amount", "city", traits.alias("traits"))


def account_profile(txns: DataFrame, acc: DataFrame) -> DataFrame:
    """Per existing account: home city key and the count, mean and deviation of its amounts in distinct ``txns``."""
    hist = txns.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("hist_n"),
        F.avg(F.col("amount").cast("double")).alias("hist_mean"),
        F.stddev_pop(F.col("amount").cast("double")).alias("hist_sd"),
    )
    return acc.select("account_id", fold(F.col("city")).alias("home_key")).join(hist, "account_id", "left")


def with_account(rows: DataFrame, profile: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and all that features are built from, for the ``own_traits`` of rows of existing accounts."""
    away = F.coalesce(fold(F.col("city")) != F.col("home_key"), F.lit(False))
    places = away.cast("int") * 2 + F.col("city").isNull().cast("int")
    joined = rows.join(splittable(profile, "home_key"), "account_id")
    return joined.select(*keep, "amount", (F.col("traits") * 4 + places).alias("traits"), "hist_n", "hist_mean", "hist_sd")


def with_features(rows: DataFrame) -> DataFrame:
    """Add the feature columns to rows from ``with_account``."""
    bits = lambda low, n: F.shiftright("traits", low).bitwiseAND(F.lit(2**n - 1))
    hour_of_week = F.nullif(bits(6, 8), F.lit(0)) - 1
    type_no = F.nullif(bits(3, 3), F.lit(0)) - 1
    amount = F.col("amount").cast("double")
    hour = (hour_of_week % 24).cast("double")
    sd = F.col("hist_sd")
    cols = {
        "f_city_mismatch": bits(1, 1).cast("double"),
        "f_city_missing": bits(0, 1).cast("double"),
        "f_round_1000": ((F.col("amount") > 0) & (F.col("amount") % 1000 == 0)).cast("double"),
        "f_late_night": (hour < 4).cast("double"),
        "f_log_amount": F.log1p(amount),
        "f_amount_z": F.when(sd > 0, (amount - F.col("hist_mean")) / sd).otherwise(F.lit(0.0)),
        "f_merchant_missing": bits(2, 1).cast("double"),
        "f_log_history": F.log1p(F.coalesce(F.col("hist_n"), F.lit(0)).cast("double")),
        "f_hour_sin": F.sin(hour * F.lit(3.141592653589793 / 12)),
        "f_hour_cos": F.cos(hour * F.lit(3.141592653589793 / 12)),
        "f_weekend": (hour_of_week >= 5 * 24).cast("double"),
    }
    for i, t in enumerate(KNOWN_TYPES, 1):
        cols[f"f_type_{t.replace(' ', '_')}"] = (type_no == i).cast("double")
    return rows.withColumns(cols)


def known_transactions(tx: DataFrame, acc: DataFrame) -> DataFrame:
    """Distinct transactions of existing accounts: ``txn_id, flagged`` and what features are built from.

    Accounts are summed up from the same shuffled rows that are then joined with them.
    """
    rows = tx.where(F.col("account_id").isNotNull()).withColumn("flagged", F.col("is_flagged") == 1)
    txns = distinct_near_account(own_traits(rows, "txn_id", "flagged"))
    return with_account(txns, account_profile(txns, acc), "txn_id", "flagged")


def labelled(known: DataFrame) -> DataFrame:
    """``known_transactions`` with features and a label where the flag is known."""
    return with_features(known).select("txn_id", F.col("flagged").cast("double").alias("label"), *FEATURES)


def training_rows(tx: DataFrame, acc: DataFrame) -> DataFrame:
    """Distinct transactions of existing accounts, with features and a label where the flag is known."""
    return labelled(known_transactions(tx, acc))


def is_held_out(txn_id) -> F.Column:
    """Rows kept out of training to measure quality: txn_id a multiple of 5."""
    return txn_id % 5 == 0


def train_flag_model(tx: DataFrame, acc: DataFrame, rows: DataFrame | None = None) -> PipelineModel:
    """Fit the pipeline on known flags outside the held-out rows.

    ``rows`` may pass precomputed ``training_rows`` (for instance from checkpointed
    ``known_transactions``, when the same rows are scored afterwards).
    """
    rows = training_rows(tx, acc) if rows is None else rows
    train = rows.where(F.col("label").isNotNull() & ~is_held_out(F.col("txn_id")))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.001),
        ]
    )
    return pipeline.fit(train)


def score(model: PipelineModel, rows_with_features: DataFrame, key: str) -> DataFrame:
    """``key`` and the model's probability of a flag."""
    scored = model.transform(rows_with_features)
    return scored.select(key, vector_to_array("probability")[1].alias("score"))


def feed_features(lines: DataFrame, tx: DataFrame, acc: DataFrame) -> DataFrame:
    """Feature rows for typed feed lines, with account history from the stored transactions."""
    txns = distinct_near_account(tx.select("txn_id", "account_id", "amount"))
    return with_features(with_account(own_traits(lines, "src_ref"), account_profile(txns, acc), "src_ref"))
