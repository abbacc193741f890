"""Stream plumbing: event time for NTZ columns, bounded dedupe, exactly-once sinks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnwatch.session import STATE_STORE_CONF, settings

# How late a row may arrive, relative to the latest event time seen, and still count.
# None sets no limit: every row counts, and the state of seen keys stays on disk.
DEFAULT_LATENESS: str | None = None


def with_event_time(df: DataFrame, ts: str, lateness: str | None = DEFAULT_LATENESS) -> DataFrame:
    """Add ``event_time`` (the NTZ column read as a timestamp) and, given a lateness, a watermark on it.

    Watermarks need a zoned timestamp; with the session in UTC the instant equals the
    wall-clock time. A watermark bounds the state but drops rows that come later than that.
    """
    timed = df.withColumn("event_time", F.col(ts).cast("timestamp"))
    return timed if lateness is None else timed.withWatermark("event_time", lateness)


def drop_repeats(df: DataFrame, key: str) -> DataFrame:
    """Drop repeated rows of ``key``; copies share their event time, so state ages out."""
    return df.dropDuplicates([key, "event_time"])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start(
    df: DataFrame,
    out_dir: str,
    mode: str,
    batch_writer: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query with its checkpoint in ``<out_dir>/_checkpoint``.

    Without ``batch_writer`` rows go to the Parquet file sink at ``<out_dir>/data``
    (append mode, exactly-once through its commit log).
    """
    w = df.writeStream.outputMode(mode).option("checkpointLocation", f"{out_dir}/_checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    w = w.format("parquet").option("path", f"{out_dir}/data") if batch_writer is None else w.foreachBatch(batch_writer)
    # Streams know every key they have seen, which Spark's default store would hold in memory.
    with settings(df.sparkSession, STATE_STORE_CONF):
        return w.start()


def read_appended(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    path = f"{out_dir}/data"
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class EpochTable:
    """A table kept as one folder per epoch: ``<out_dir>/<name>/epoch=<id>/attempt=<uuid>``.

    Every write of an epoch goes to a new attempt folder and nothing is ever removed. A
    replayed epoch after a restart writes a second attempt with the same content;
    readers take one complete attempt (one with its ``_SUCCESS`` marker) per epoch and
    ignore partial ones.
    """

    def __init__(self, out_dir: str, name: str):
        self.path = f"{out_dir.rstrip('/')}/{name}"

    def write(self, df: DataFrame, epoch: int, partition_by: Sequence[str] = ()) -> None:
        target = f"{self.path}/epoch={epoch}/attempt={uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)

    def committed(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """Epoch to the path of its chosen complete attempt."""
        if not _exists(spark, self.path):
            return {}
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        chosen: dict[int, str] = {}
        for epoch_dir in fs.listStatus(root):
            name = epoch_dir.getPath().getName()
            if not name.startswith("epoch="):
                continue
            epoch = int(name.split("=", 1)[1])
            if before is not None and epoch >= before:
                continue
            complete = sorted(
                a.getPath().toString()
                for a in fs.listStatus(epoch_dir.getPath())
                if a.getPath().getName().startswith("attempt=")
                and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
            )
            if complete:
                chosen[epoch] = complete[0]
        return chosen

    def read(self, spark: SparkSession, schema, before: int | None = None) -> DataFrame:
        """All rows of complete epochs with their epoch; only epochs below ``before`` when given."""
        from pyspark.sql import types as T

        full = T.StructType(
            list(schema.fields) + [T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())]
        )
        paths = list(self.committed(spark, before).values())
        if not paths:
            return spark.createDataFrame([], full).drop("attempt")
        return spark.read.schema(full).option("basePath", self.path).parquet(*paths).drop("attempt")

    def read_epoch(self, spark: SparkSession, schema, epoch: int) -> DataFrame:
        """The rows of one complete epoch."""
        return spark.read.schema(schema).parquet(self.committed(spark, epoch + 1)[epoch])

    def latest_epoch(self, spark: SparkSession, before: int) -> int | None:
        epochs = self.committed(spark, before)
        return max(epochs) if epochs else None

    def latest_per_key(self, spark: SparkSession, schema, keys: Sequence[str], before: int | None = None) -> DataFrame:
        """For an upsert log: the row from the newest epoch (below ``before`` when given) of every key."""
        rows = self.read(spark, schema, before)
        if not keys:
            return rows.orderBy(F.desc("epoch")).limit(1).drop("epoch")
        w = Window.partitionBy(*keys).orderBy(F.desc("epoch"))
        return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "epoch")


def upsert_writer(table: EpochTable) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer for update-mode aggregates: each epoch's changed rows."""

    def write(batch: DataFrame, epoch: int) -> None:
        table.write(batch, epoch)

    return write


def ntz_from_micros(c: Column) -> Column:
    from txnwatch.functions.times import epoch

    return F.timestamp_add("MICROSECOND", c, epoch())
