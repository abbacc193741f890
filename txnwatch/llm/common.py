"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.session import save

__all__ = ["WORD_PATTERN", "draw_labels", "held_out", "read_table", "save", "text_slices"]

#: A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def draw_labels(labels: DataFrame, limit: int) -> DataFrame:
    """``doc_id, label`` of about ``limit`` documents, drawn by a hash of their ids; all, if there are fewer.

    Rows with a null take no part. A document with several labels has the largest. The draw
    bounds the table, so it may be broadcast.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    share = round(limit / max(limit, labels.count()) * (1 << 20))
    return labels.where(F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 20)) < F.lit(share))


def text_slices(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``max_bytes`` of text, one longer text at most.

    Vectorised steps need many times the bytes of their text, so this bounds their memory.
    """
    for batch in batches:
        start = size = 0
        for row, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if size and size + (n or 0) > max_bytes:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)
