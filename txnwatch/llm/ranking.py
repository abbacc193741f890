"""Ranked lexical search: the best documents for each query text, with long lists skipped by bounds."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.llm.common import read_table, save, text_slices

#: Bytes of query text that are searched in one pass over the documents.
QUERY_BYTES = 4 << 20
#: Postings that a task indexes at a time.
BLOCK_POSTINGS = 1 << 20
#: Terms are runs of ASCII letters and digits and of all other characters outside ASCII.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def split_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, with A-Z in lower case."""
    return (text or "").encode().translate(TERM_BYTES).split()


def count_terms(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: each document's terms in all, and how often it has each numbered one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 1):
            lengths, ends, terms, counts = [], [0], [], []
            for text in rows.column(1).to_pylist():
                words = split_terms(text)
                known = np.array([i for i in map(number.get, words) if i is not None], np.int32)
                found, often = np.unique(known, return_counts=True)
                lengths.append(len(words))
                ends.append(ends[-1] + len(found))
                terms.append(found)
                counts.append(often.astype(np.int32))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(x)) for x in (terms, counts)]
            yield pa.record_batch([rows.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


class Postings(NamedTuple):
    """An inverted index of some documents: term ``t`` has the entries from ``starts[t]`` to ``starts[t + 1]``."""

    ids: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    tops: np.ndarray

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.starts[term], self.starts[term + 1])
        return self.docs[entries], self.impacts[entries]


def build_postings(rows: pa.Table, weights: np.ndarray, n_docs: int, n_terms: int) -> Postings:
    """Index rows of ``count_terms``. An entry's impact is what its term adds to its document's score."""
    lists = rows.column("terms").combine_chunks()
    terms, counts = lists.flatten().to_numpy(), rows.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
    docs = np.repeat(np.arange(len(lists), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    order = np.argsort(terms, kind="stable")
    terms, counts, docs = terms[order], counts[order], docs[order]
    # Longer documents count for less: 10 plus 90 times the length over the mean length.
    length = 10 + (90 * rows.column("n").to_numpy() * n_docs) // max(1, n_terms)
    impacts = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * length[docs]))
    starts = np.searchsorted(terms, np.arange(len(weights) + 1))
    tops = np.zeros(len(weights), np.int64)
    held = np.flatnonzero(np.diff(starts))
    if len(held):
        tops[held] = np.maximum.reduceat(impacts, starts[held])
    return Postings(rows.column("doc_id").to_numpy(), starts, docs, impacts, tops)


def joint_tops(index: Postings, pairs: set[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """For each pair of terms the most that both together add to one document.

    That is the best of the documents in both lists, or of a single term where no document
    does better. Terms that never meet thus count once instead of twice.
    """
    found, spread, spread_term = {}, np.zeros(len(index.ids), np.int64), None
    for a, b in sorted(pairs):
        if a != spread_term:
            spread[:] = 0
            docs, impacts = index.of(a)
            spread[docs], spread_term = impacts, a
        docs, impacts = index.of(b)
        found[a, b] = max(int(index.tops[a]), int((spread[docs] + impacts).max(initial=0)))
    return found


def order_terms(index: Postings, query: np.ndarray) -> list[int]:
    """The query's terms that the index holds, those of lowest impact first."""
    held = query[index.tops[query] > 0]
    return held[np.argsort(index.tops[held], kind="stable")].tolist()


def search_postings(
    index: Postings, terms: list[int], joint: dict[tuple[int, int], int], best: tuple[np.ndarray, np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the best ``k`` documents, among those of the index and ``best``, ties to smaller ids.

    ``below[i]`` bounds what the first ``i`` terms add, by the joint tops of neighbours. As
    long as it is under the kth score so far, a document with only those terms can't enter.
    So the lists after them name the candidates, and the others are only looked up for
    candidates that can still reach the kth score.
    """
    scores, ids = best
    enough = int(scores[-1]) if len(scores) == k else 1
    below = [0]
    for i, term in enumerate(terms):
        below.append(below[i - 1] + joint[terms[i - 1], term] if i % 2 else below[i] + int(index.tops[term]))
    skipped = max(i for i, bound in enumerate(below) if bound < enough)
    total = np.zeros(len(index.ids), np.int64)
    for term in terms[skipped:]:
        docs, impacts = index.of(term)
        total[docs] += impacts
    found = np.flatnonzero(total)
    total = total[found]
    for i in range(skipped, 0, -1):
        may = total + below[i] >= enough
        found, total = found[may], total[may]
        docs, impacts = index.of(terms[i - 1])
        at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
        total += np.where(docs[at] == found, impacts[at], 0)
    may = total >= enough
    scores, ids = np.r_[scores, total[may]], np.r_[ids, index.ids[found[may]]]
    top = np.lexsort((ids, -scores))[:k]
    return scores[top], ids[top]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of ``count_terms`` in tables of about ``BLOCK_POSTINGS`` entries."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= BLOCK_POSTINGS:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def _search_pass(queries: list[tuple[int, str]], docs: DataFrame, k: int) -> DataFrame:
    """The best ``k`` documents of each slice of ``docs``, for queries that fit in memory."""
    number: dict[bytes, int] = {}
    asked: dict[int, set[int]] = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(number.setdefault(term, len(number)) for term in split_terms(text))
    sought = {item: np.array(sorted(terms), np.int64) for item, terms in asked.items()}
    counted = save(count_terms(docs, number))
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(number), np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = holders
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in sought}
        for rows in _blocks(batches):
            index = build_postings(rows, weights, n_docs, n_terms)
            ordered = {item: order_terms(index, terms) for item, terms in sought.items()}
            joint = joint_tops(index, {pair for terms in ordered.values() for pair in list(pairwise(terms))[::2]})
            for item, terms in ordered.items():
                best[item] = search_postings(index, terms, joint, best[item], k)
        if best:
            items = np.repeat(np.fromiter(best, np.int64), [len(ids) for _, ids in best.values()])
            scores, ids = (np.concatenate(x) for x in zip(*best.values(), strict=True))
            yield pa.record_batch([pa.array(x) for x in (items, ids, scores)], ["item_id", "doc_id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each query text best.

    ``queries`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and ``text``; other
    columns are ignored. A document's score sums, over the query's terms, once each, a
    weight that falls with the number of documents holding the term, times a share that
    rises with the term's count and falls with the document's length. All of it is in whole
    numbers. Documents without any weighty term of the query are left out, and equal scores go
    to smaller ids. Texts that are null or have no term match nothing. Rows with a null id
    take no part; rows that share an item_id are one query, and every document row is a
    document of its own. No queries or no documents give no rows.

    Queries are taken in passes of bounded size. In each, tasks index their documents block
    by block and keep the best of each query, so the bar for later blocks rises.
    """
    queries = queries.select(F.col("item_id").cast("bigint").alias("item_id"), "text").dropna()
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-size // QUERY_BYTES))
    found = None
    for i in range(passes):
        some = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
        part = _search_pass([tuple(row) for row in some.collect()], docs, k)
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten of all ``documents`` that match each ``benchmark`` item best."""
    return rank_documents(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"), 10)
