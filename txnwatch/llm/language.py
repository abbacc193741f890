"""Language identification by filters that know the languages of each letter n-gram."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.common import held_out, read_table, text_slices

SIZES = (3,)
#: Labelled documents that a filter is learned from at most, by hash.
TRAINING_DOCUMENTS = 50_000
#: Least share of a language's n-grams that one must have, so a language has 1 / MIN_RATE at most.
MIN_RATE = 1e-5
#: A language contains an n-gram if it is at least this often as frequent there as in any other.
MIN_SHARE = 0.5
SLOT_BITS, HASHES = 21, 3
#: What makes each hash of an n-gram differ from the others: a shift above zero and an odd multiplier.
SHIFTS, MULTIPLIERS = (29, 32, 37), (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)
UNKNOWN = "und"


@lru_cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000)


def letter_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All letter n-grams of the lower-cased texts as 64-bit keys, and the text each is from.

    Anything else than letters counts as one space, which may start or end an n-gram.
    """
    lowered = [f" {(text or '').lower()} " for text in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(lowered), dtype=np.int32), [len(x) for x in lowered])
    letter = _letters()[points]
    keep = letter | np.r_[True, letter[:-1]]
    points, owner, letter = np.where(letter, points, 32)[keep].astype(np.uint64), owner[keep], letter[keep]
    keys, owners = [], []
    for n in SIZES:
        m = len(points) - n + 1
        if m <= 0:
            continue
        key, within = np.full(m, n, np.uint64), owner[:m] == owner[n - 1 :]
        for i in range(n):
            key = (key ^ points[i : i + m]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
            if 0 < i < n - 1:
                within &= letter[i : i + m]
        keys.append(key[within])
        owners.append(owner[:m][within])
    return np.concatenate(keys or [np.zeros(0, np.uint64)]), np.concatenate(owners or [np.zeros(0, np.int32)])


@dataclass
class LanguageFilter:
    """A Bloom filter whose slots hold a bit for each language, so one look-up tests them all."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, languages: list[str], keys: np.ndarray, language: np.ndarray) -> LanguageFilter:
        """A filter of n-gram keys, each with the number of a language that contains it."""
        slots = np.zeros((1 << SLOT_BITS, (len(languages) + 7) // 8), np.uint8)
        for slot in cls._slots(keys):
            np.bitwise_or.at(slots, (slot, language // 8), (128 >> language % 8).astype(np.uint8))
        return cls(languages, slots)

    @staticmethod
    def _slots(keys: np.ndarray) -> Iterator[np.ndarray]:
        for i in range(HASHES):
            mixed = (keys ^ keys >> np.uint64(SHIFTS[i])) * np.uint64(MULTIPLIERS[i])
            yield mixed >> np.uint64(64 - SLOT_BITS)

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """For each text and language, the share of its n-grams that the language contains.

        Of n-grams that a language lacks, the filter takes some for its own: as many as the
        filled share of the language's bits to the power of hashes. That part is taken off.
        """
        keys, owner = letter_grams(texts)
        held = np.full((len(keys), self.slots.shape[1]), 255, np.uint8)
        for slot in self._slots(keys):
            held &= self.slots[slot]
        bits = np.unpackbits(held, axis=1, count=len(self.languages))
        hits = np.stack([np.bincount(owner, bits[:, i], len(texts)) for i in range(len(self.languages))], axis=1)
        wrong = self.false_positives()
        rate = hits / np.maximum(np.bincount(owner, minlength=len(texts)), 1)[:, None]
        return np.clip((rate - wrong) / (1 - wrong), 0, 1)

    @lru_cache
    def false_positives(self) -> np.ndarray:
        """For each language, the share of foreign n-grams that the filter takes for its own."""
        return np.unpackbits(self.slots, axis=1, count=len(self.languages)).mean(axis=0) ** HASHES

    def __hash__(self) -> int:
        return id(self)


def learn_languages(docs: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LanguageFilter:
    """A filter learned from documents with known languages (``text, lang``).

    Learns from about ``max_documents`` of them, chosen by a hash of their text. Counts of
    n-grams are summed by Spark; the driver gets those a language has often, at most
    1 / MIN_RATE for each language. Rows with a null are left out.
    """
    docs = docs.select("text", "lang").dropna()
    n = docs.count()
    part = min(1.0, max_documents / max(n, 1))
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(part * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 0):
            names = rows.column(1).dictionary_encode()
            keys, owner = letter_grams(rows.column(0).to_pylist())
            language = names.indices.to_numpy()[owner]
            for i, name in enumerate(names.dictionary.to_pylist()):
                found, times = np.unique(keys[language == i], return_counts=True)
                yield pa.record_batch([pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(times)], ["lang", "gram", "times"])

    grams = sample.mapInArrow(count, "lang string, gram bigint, times bigint").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    grams = grams.persist()
    totals = grams.groupBy("lang").agg(F.sum("times").alias("total"))
    common = grams.join(totals, "lang").select("lang", "gram", (F.col("times") / F.col("total")).alias("rate")).where(F.col("rate") >= MIN_RATE)
    top = common.groupBy("gram").agg(F.max("rate").alias("top"))
    rows = common.join(top, "gram").where(F.col("rate") >= MIN_SHARE * F.col("top")).select("lang", "gram").toArrow()
    languages = sorted(row["lang"] for row in totals.select("lang").collect())
    grams.unpersist()
    number = {name: i for i, name in enumerate(languages)}
    language = np.array([number[x] for x in rows.column("lang").to_pylist()], np.int64)
    return LanguageFilter.build(languages, rows.column("gram").to_numpy().view(np.uint64), language)


def identify_languages(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """``row, lang_pred, score`` for each row of ``docs`` (``text`` and any other columns).

    The language that contains most of a text's letter n-grams wins, the first by name in a
    tie; ``score`` is its part of what all languages contain, from 0 to 1. A null text, one
    without a letter and any text under an empty filter are ``und`` with score 0. ``row``
    holds the columns the document came with. No documents give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 0):
            texts = rows.column(0).to_pylist()
            if known.languages:
                shares = known.shares(texts)
                best = shares.argmax(axis=1)
                lettered = [any(map(str.isalpha, text or "")) for text in texts]
                names = [known.languages[i] if has else UNKNOWN for i, has in zip(best.tolist(), lettered, strict=True)]
                score = np.where(lettered, shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-9), 0.0)
            else:
                names, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
            yield pa.record_batch([pa.array(names, pa.string()), pa.array(score), rows.column(1)], ["lang_pred", "score", "row"])

    rows = docs.select("text", F.struct("*").alias("row"))
    return rows.mapInArrow(run, f"lang_pred string, score double, row {rows.schema['row'].dataType.simpleString()}")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``documents``, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    known = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), known).select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")
