"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.common import read_table, save, text_slices
from txnwatch.llm.components import local_roots
from txnwatch.operators.graph import connected_components

SEED = 42
#: Fingerprints, with their variants, that a bucket gets on average at most.
BUCKET_ROWS = 1 << 14
CHUNK = 1 << 16
MAX_VARIANTS = 1 << 22


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The signed 64-bit SimHash of a text's word shingles, zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined, ends = b" ".join(words), list(accumulate(len(w) + 1 for w in words))
    starts, n = [0, *ends], len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        spans = map(slice, starts[i : min(i + CHUNK, n)], (e - 1 for e in ends[i + width - 1 :]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` of each document's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 1):
            prints = [fingerprint(text, shingle_words) for text in rows.column(1).to_pylist()]
            yield pa.record_batch([rows.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


@lru_cache
def _flips(bits: int, most: int) -> np.ndarray:
    """The masks of the lowest ``bits`` bits that flip ``most`` of them at most."""
    return np.array([sum(1 << i for i in c) for n in range(most + 1) for c in combinations(range(bits), n)], np.uint64)


def _collisions(prints: np.ndarray, left: np.ndarray, at: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints that have a variant in common.

    Variants agree in all but the lowest ``bits`` bits; ``left`` says how many of those a
    fingerprint may still flip, ``at`` is its index. Large inputs are split by their next bit.
    """
    if len(prints) < 2:
        return
    if bits > 8 and sum(len(_flips(bits, r)) * int((left == r).sum()) for r in np.unique(left)) > MAX_VARIANTS:
        bit = (prints >> np.uint64(bits - 1)) & np.uint64(1)
        for value in (0, 1):
            rest = left - (bit != value)
            yield from _collisions(prints[rest >= 0], rest[rest >= 0], at[rest >= 0], bits - 1)
        return
    low = prints & np.uint64((1 << bits) - 1)
    variants, owners, spare = [], [], []
    for r in np.unique(left):
        own, flips = np.flatnonzero(left == r), _flips(bits, int(r))
        variants.append((low[own, None] ^ flips).ravel())
        owners.append(np.repeat(at[own], len(flips)))
        spare.append((r - np.bitwise_count(flips).astype(np.int8)[None].repeat(len(own), 0)).ravel())
    variant, owner, spare = map(np.concatenate, (variants, owners, spare))
    ordered = np.sort(variant)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return
    seen, fold = np.zeros(1 << 20, bool), lambda v: ((v ^ (v >> np.uint64(23))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
    seen[fold(again)] = True
    maybe = np.flatnonzero(seen[fold(variant)])
    maybe = maybe[np.lexsort((-spare[maybe], variant[maybe]))]
    variant, owner = variant[maybe], owner[maybe]
    first = np.r_[True, variant[1:] != variant[:-1]]
    center = owner[np.flatnonzero(first)[np.cumsum(first) - 1]]
    span = int(at.max()) + 1
    yield np.divmod(np.unique((center * span + owner)[center != owner]), span)


def bucket_bits(n: int, half: int) -> int:
    """The leading bits that name a bucket, such that ``n`` fingerprints and their variants leave buckets small."""
    return next((bits for bits in range(4, 32) if n * len(_flips(bits, half)) <= BUCKET_ROWS << bits), 32)


def near_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``a, b`` that join all distinct fingerprints linked by ``max_bits`` differing bits or fewer.

    Every fingerprint emits its variants within half the distance. Variants with the same
    leading bits travel as one row to their bucket, which expands them; fingerprints that
    meet in a variant are verified against the one nearest to it. That one is within
    ``max_bits`` of all others there, so no group needs its pairs spelled out. A bucket
    returns one pair for each fingerprint at most, by which its components hold together.
    """
    half = (max_bits + 1) // 2
    high_bits = bucket_bits(prints.count(), half)
    low_bits = 64 - high_bits

    def run(table: pa.Table) -> pa.Table:
        key, prints = (table.column(i).to_numpy().view(np.uint64) for i in (0, 1))
        left = half - np.bitwise_count((prints >> np.uint64(low_bits)) ^ key).astype(np.int64)
        root = np.arange(len(prints))
        for a, b in _collisions(prints, left, np.arange(len(prints)), low_bits):
            near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
            root = local_roots(len(prints), np.r_[np.arange(len(prints)), a[near]], np.r_[root, b[near]])
        joined = np.flatnonzero(root != np.arange(len(prints)))
        return pa.table({"a": prints[root[joined]].view(np.int64), "b": prints[joined].view(np.int64)})

    flips = F.explode(F.array(*(F.lit(int(x)).cast("bigint") for x in _flips(high_bits, half))))
    bucket = F.shiftrightunsigned("fingerprint", low_bits).bitwiseXOR(F.col("flip"))
    return prints.select(flips.alias("flip"), "fingerprint").select(bucket.alias("bucket"), "fingerprint").groupBy("bucket").applyInArrow(run, "a bigint, b bigint")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id, text``).

    Words are lower-cased in A-Z only. Documents link when their fingerprints differ in
    ``max_bits`` bits or fewer; ``component_id`` is the smallest doc_id reachable by links.
    A text that is null or has no word has fingerprint zero and links like any other; a
    shorter text than a shingle is one shingle. Repeated rows are returned as often as they
    come. A row without doc_id is grouped too but never names a group; a group of such rows
    has no component_id. No documents give no rows.
    """
    docs = save(fingerprints(docs, shingle_words))
    prints = save(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_fingerprints(prints, max_bits))
    grouped = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = save(grouped.join(names, "root").select("fingerprint", "component_id"))
    return docs.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` (``doc_id, text`` and any others) without near-duplicates.

    Of each group the document of smallest doc_id stays, once if it is repeated. Texts that
    share a doc_id are told apart.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("version"))
    groups = simhash_groups(docs.select(key.alias("doc_id"), "text"), shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(key.alias("key"), F.struct("*").alias("row")).join(first, "key", "left_semi")
    return rows.groupBy("key").agg(F.first("row").alias("row")).select("row.*")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: four-word shingles, four differing bits at most."""
    groups = simhash_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
