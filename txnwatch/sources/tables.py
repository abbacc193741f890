"""Batch and streaming readers with explicit schemas (no inference, no footer scans).

A table named ``t`` lives at ``<root>/t.parquet``, which may be a single Parquet file or
a folder of Parquet files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnwatch import schema as S


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(S.SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    A folder-backed table streams every file in it, new files included. A single-file
    table streams from its parent folder restricted to that file name, since a file
    stream source needs a directory.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(S.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_file(spark, path):
        parent, leaf = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", leaf).parquet(parent)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


@dataclass(frozen=True)
class BankTables:
    """The five bank tables, read once so that every query of a job sees the same version."""

    accounts: DataFrame
    txns: DataFrame
    alerts: DataFrame
    feed: DataFrame
    rules: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "BankTables":
        return cls(
            accounts=read_table(spark, root, "bank_accounts"),
            txns=read_table(spark, root, "bank_txns"),
            alerts=read_table(spark, root, "fraud_alerts"),
            feed=read_table(spark, root, "txn_landing"),
            rules=read_table(spark, root, "fraud_rules"),
        )

    def views(self) -> dict[str, DataFrame]:
        return {
            "bank_accounts": self.accounts,
            "bank_txns": self.txns,
            "fraud_alerts": self.alerts,
            "txn_landing": self.feed,
            "fraud_rules": self.rules,
        }
