"""Text quality: logistic regression on hashed word n-grams, trained online and scored as sparse dot products."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.common import draw_labels, read_table, text_slices

#: A word is a run of letters and digits or a run of other signs.
WORD = re.compile(r"\w+|[^\w\s]+")
BUCKET_BITS = 18
#: The bits of a word's hash that say how it is written.
FORM_BITS = (1 << 24) - 1
#: Labelled texts that training takes at most, as expected value of the draw.
LABELLED_TEXTS = 10_000
#: How often training goes over them.
EPOCHS = 2
#: Learning rate, its smoothing, and the pull of weights towards zero (absolute and squared).
ALPHA, BETA, L1, L2 = 1.0, 0.1, 0.5, 0.1
ODD = np.uint64(0x9E3779B97F4A7C15)


def _form(word: str) -> str:
    """How a word is written; runs of signs stand for themselves."""
    if word.isalpha():
        return "AA" if len(word) > 1 and word.isupper() else "Aa" if word[0].isupper() else "aa"
    return "00" if word.isalnum() else word


@lru_cache(maxsize=1 << 17)
def _code(word: str) -> int:
    """A hash of a word in the upper 40 bits and one of its form in the lower 24."""
    return (xxhash.xxh64_intdigest(word) & ~FORM_BITS) | (xxhash.xxh64_intdigest(_form(word)) & FORM_BITS)


def ngrams(text: str | None) -> np.ndarray:
    """The hash bucket of each n-gram of a text: single words, and up to three neighbours by form.

    In an n-gram by form, a word that equals the one before it is written as a repetition,
    so texts in any language that stammer, shout or scatter signs have n-grams in common.
    """
    words = WORD.findall(text or "")
    if not words:
        return np.zeros(0, np.int64)
    own = np.fromiter(map(_code, words), np.uint64, len(words))
    forms = (own & np.uint64(FORM_BITS)) + np.uint64(1)
    forms[1:][own[1:] == own[:-1]] = 0
    pairs = (forms[:-1] * ODD) ^ forms[1:]
    triples = (pairs[:-1] * ODD) ^ forms[2:]
    return (np.concatenate([own, forms * ODD, pairs * ODD, triples * ODD]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams and their counts, scaled to length 1; bucket 0 is always 1."""
    found, counts = np.unique(ngrams(text), return_counts=True)
    found, counts = found[found > 0], counts[found > 0]
    return np.r_[0, found], np.r_[1.0, counts / max(1.0, float(np.linalg.norm(counts)))]


class FollowTheLeader:
    """Weights of a logistic regression that follow the regularised leader, one text at a time."""

    def __init__(self, buckets: int = 1 << BUCKET_BITS):
        self.pull, self.squares = np.zeros(buckets), np.zeros(buckets)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull, squares = self.pull[at], self.squares[at]
        rate = (BETA + np.sqrt(squares)) / ALPHA + L2
        return np.where(np.abs(pull) <= L1, 0.0, (np.sign(pull) * L1 - pull) / rate)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        before = self.squares[at]
        after = before + slope**2
        self.pull[at] += slope - (np.sqrt(after) - np.sqrt(before)) / ALPHA * w
        self.squares[at] = after


def _training_rows(labelled: DataFrame) -> DataFrame:
    """Features of labelled texts, in random but repeatable order, ``EPOCHS`` times over."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 0):
            pairs = [features(text) for text in rows.column(0).to_pylist()]
            at = pa.array([a.astype(np.int32) for a, _ in pairs], pa.list_(pa.int32()))
            x = pa.array([x.astype(np.float32) for _, x in pairs], pa.list_(pa.float32()))
            yield pa.record_batch([at, x, rows.column(1), rows.column(2)], ["at", "x", "label", "turn"])

    rows = labelled.select("text", F.col("label").cast("int"), F.xxhash64("doc_id").alias("turn"))
    rows = rows.mapInArrow(run, "at array<int>, x array<float>, label int, turn bigint")
    return rows.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(EPOCHS))))


def train(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_TEXTS) -> np.ndarray:
    """The weight of each n-gram bucket, learnt from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, label``).

    Labels are 0 or 1; null ones are left out, and a document with both counts as 1. Of
    more than ``limit`` labels a hash of the ids draws about that many. Only their texts are
    read for training, by one task, as a stream that it holds no more than a batch of.
    Without any labels all weights are 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FollowTheLeader()
        for batch in batches:
            at, x, label = batch.columns[:3]
            for i in range(batch.num_rows):
                model.learn(at[i].values.to_numpy(), x[i].values.to_numpy(), label[i].as_py())
        weights = model.weights()
        used = np.flatnonzero(weights)
        yield pa.record_batch([pa.array(used), pa.array(weights[used])], ["bucket", "weight"])

    rows = _training_rows(docs.select("doc_id", "text").join(F.broadcast(draw_labels(labels, limit)), "doc_id"))
    ordered = rows.repartition(1).sortWithinPartitions("epoch", "turn")
    weights = np.zeros(1 << BUCKET_BITS)
    for bucket, weight in ordered.mapInArrow(run, "bucket bigint, weight double").collect():
        weights[bucket] = weight
    return weights


def score_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``row, score`` for each row of ``docs`` (``text`` and any others): how likely the label 1 is, from 0 to 1.

    Whole texts are scored. One that is null or has no word gets what all texts have in common.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 0):
            sums = np.array([weights[at] @ x for at, x in map(features, rows.column(0).to_pylist())])
            yield pa.record_batch([rows.column(1), pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))], ["row", "score"])

    rows = docs.select("text", F.struct("*").alias("row"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents`` from 0 to 1, learnt from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_texts(docs, train(docs, labels.where(~held_out)))
    return scored.select("row.doc_id", "score").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
