"""Session settings and shared work folders.

Work folders (checkpoints, written intermediate tables, job outputs) live under the
cluster's shared checkpoint folder, read from the session's ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Streams keep every key they have seen; this store holds them on disk, within a set amount of memory.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
# Tasks keep a file open for each of a few partition values, instead of sorting their rows by them.
UNSORTED_PARTS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    **STATE_STORE_CONF,
}


def build_session(master: str | None = None, app_name: str = "txnwatch", **conf: str) -> SparkSession:
    """A session with the settings the operators are tuned for (AQE, UTC, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """``conf`` holds for what starts meanwhile; the session's own settings come back after."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing.

    A local-mode session without one gets a fresh temporary folder; on a cluster the
    setting is required, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _looks_generated(current) else current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="txnwatch-ckpt-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and job outputs")


def _looks_generated(path: str) -> bool:
    leaf = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(leaf)
        return True
    except ValueError:
        return False


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/txnwatch/{name}-{uuid.uuid4().hex[:12]}"


def save(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and written to the session's shared checkpoint folder.

    Later steps survive lost executors and plan with the table's real size.
    """
    path = work_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
