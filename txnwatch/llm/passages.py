"""Removal of passages that occur more than once in a corpus, whichever documents hold them."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.common import read_table, text_slices

#: Runs under one minimiser, or windows' worth of words in them, from which on its windows travel one by one, as hashes.
COMMON = 10_000
#: Packed words that a bucket task compares at once, whole minimisers only.
COMPARED_BYTES = 8 << 20
WORD_AND_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
KEY = ["id", "version"]
#: What travels to a bucket: a string of words, the run it is from and its place there. A window of a
#: common minimiser has no words; ``bucket`` and ``check`` are the halves of its hash.
PACKED = {"bucket": pa.int64(), "check": pa.int64(), "minimiser": pa.int64(), "piece": pa.int64(), "offset": pa.int32(), "often": pa.bool_(), "words": pa.binary()}
PACKED_WORDS, OFTEN = list(PACKED).index("words"), list(PACKED).index("often")
#: What repeats in a run: first word and number of words.
FOUND = ["minimiser", "piece", "offset", "covers"]
#: A multiplier and its inverse among 64-bit integers.
ODD = 0x9E3779B97F4A7C15
INVERSE = pow(ODD, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Integers spread over 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(ODD)
    return x ^ (x >> np.uint64(29))


def _run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words, given a number for each word."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = _mix(out ^ words[i : i + n]) + np.uint64(i)
    return out


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` consecutive numbers."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


def _piece_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words of each piece, given the hash of each word; equal pieces have equal ones."""
    powers = [np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(words), p, np.uint64)]) for p in (ODD, INVERSE)]
    sums = np.r_[np.uint64(0), np.cumsum(words * powers[0][:-1], dtype=np.uint64)]
    return _mix((sums[ends] - sums[starts]) * powers[1][starts] + (ends - starts).astype(np.uint64))


def _places(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """How often each sought hash stands between its start and end."""
    n = ends - starts
    first = np.cumsum(n) - n
    at = np.arange(n.sum()) + np.repeat(starts - first, n)
    return np.add.reduceat(hashes[at] == np.repeat(sought, n), first, dtype=np.int64) if len(n) else n


def _minimiser_runs(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Text number, first word, number of words, minimiser, its places and hash of each run of windows that share one.

    The minimiser of a window is the least hash among its shorter runs of words, so equal
    windows have equal minimisers wherever they occur.
    """
    split = [(text or "").encode().split() for text in texts.to_pylist()]
    split = [words if len(words) >= window else [] for words in split]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    if not counts.any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(split)), np.uint64, counts.sum())
    short = max(1, window // 4)
    short_runs = _run_hashes(hashes, short)
    least = _sliding_least(short_runs, window - short + 1)
    text = np.repeat(np.arange(len(counts)), counts)
    inside = text[: len(least)] == text[window - 1 :]
    new = np.r_[True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])]
    new[1:] |= text[1 : len(least)] != text[: len(least) - 1]
    edges = np.r_[np.flatnonzero(new), len(least)]
    runs = inside[edges[:-1]]
    starts, ends = edges[:-1][runs], edges[1:][runs]
    owner = text[starts]
    ends += window - 1
    places = _places(short_runs, starts, ends - short + 1, least[starts])
    return owner, starts - (np.cumsum(counts) - counts)[owner], ends - starts, least[starts], places, _piece_hashes(hashes, starts, ends)


def _find_runs(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Place, minimiser, its places and hash of each run of windows of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 2):
            owner, start, words, least, places, piece = _minimiser_runs(rows.column(2), window)
            keys = [rows.column(i).take(pa.array(owner)) for i in (0, 1)]
            columns = [start.astype(np.int32), words.astype(np.int32), least.view(np.int64), places.astype(np.int32), piece.view(np.int64)]
            yield pa.record_batch([*keys, *map(pa.array, columns)], [*KEY, "start", "n", "minimiser", "places", "piece"])

    return run


def _pack_runs(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each listed run of a text as one string of words; windows of a common minimiser each as a hash.

    Copies of a window within a slice of texts are known to repeat, so only the first goes
    where it meets those of other slices. The others get hashes of their own, which spreads them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 0):
            out, seen = [], {}
            for text, runs in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
                words = text.encode().split()
                for r in runs:
                    own, piece = (r["minimiser"], r["piece"]), words[r["start"] : r["start"] + r["n"]]
                    if r["common"]:
                        for i in range(r["n"] - window + 1):
                            digest = xxhash.xxh3_128_digest(b" ".join(piece[i : i + window]))
                            first = seen.setdefault(digest, len(out))
                            if copy := first < len(out):
                                out[first] = (*out[first][:OFTEN], True, None)
                                digest = xxhash.xxh3_128_digest(b"%d:%d" % (r["piece"], i))
                            out.append((*struct.unpack("<qq", digest), *own, i, r["often"] or copy, None))
                    else:
                        out.append((own[0], 0, *own, 0, r["often"], b" ".join(piece)))
            columns = list(zip(*out, strict=True)) or [[]] * len(PACKED)
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, PACKED.values(), strict=True)], list(PACKED))

    return run


def repeated_runs(packed: list[bytes], often: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece number, first word and number of words of what repeated windows cover in distinct pieces.

    All windows of a piece that occurs ``often`` repeat. The others are sorted by a hash of
    their words, then neighbours are compared word by word.
    """
    split = [piece.split(b" ") for piece in packed]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    codes = pa.array(chain.from_iterable(split), pa.binary()).dictionary_encode().indices.to_numpy()
    piece = np.repeat(np.arange(len(counts)), counts)
    hashes = _run_hashes(codes.astype(np.uint64) + np.uint64(1), window)
    windows = np.flatnonzero(piece[: len(hashes)] == piece[window - 1 :])
    repeated = np.zeros(len(codes), bool)
    repeated[windows] = often[piece[windows]]
    ordered = windows[np.argsort(hashes[windows], kind="stable")]
    a, b = ordered[:-1], ordered[1:]
    same = hashes[a] == hashes[b]
    for i in range(window):
        a, b = a[same], b[same]
        same = codes[a + i] == codes[b + i]
    repeated[a[same]] = repeated[b[same]] = True
    # Windows never start at a piece's last words, so runs of repeated ones end within it.
    step = np.diff(np.r_[False, repeated, False].astype(np.int8))
    runs, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    return piece[runs], runs - (np.cumsum(counts) - counts)[piece[runs]], ends - runs + window - 1


def _equal_neighbours(rows: pa.Table) -> np.ndarray:
    """Which windows, sorted by hash, repeat: those marked ``often`` and those with an equal one beside them."""
    bucket, check = rows.column("bucket").to_numpy(), rows.column("check").to_numpy()
    same = (bucket[1:] == bucket[:-1]) & (check[1:] == check[:-1])
    return rows.column("often").to_numpy() | np.r_[False, same] | np.r_[same, False]


def _compare(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeated runs of the pieces of a partition, which come sorted by bucket, those without words last.

    Of the latter only one batch is held at a time, however many windows are equal.
    """

    def found(rows: pa.Table) -> pa.RecordBatch:
        at, start, n = repeated_runs(rows.column("words").to_pylist(), rows.column("often").to_numpy(), window)
        minimiser, piece, offset = (rows.column(c).to_numpy()[at] for c in ("minimiser", "piece", "offset"))
        columns = [minimiser, piece, (offset + start).astype(np.int32), n.astype(np.int32)]
        return pa.record_batch(list(map(pa.array, columns)), FOUND)

    def covered(rows: pa.Table, repeated: np.ndarray) -> pa.RecordBatch:
        columns = [rows.column(c).to_numpy()[repeated] for c in FOUND[:3]]
        return pa.record_batch([*map(pa.array, columns), pa.array(np.full(repeated.sum(), window, np.int32))], FOUND)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last_window: list[pa.RecordBatch] = []
        for rows in text_slices(batches, PACKED_WORDS):
            packed = len(rows) - rows.column(PACKED_WORDS).null_count
            if packed < len(rows):
                hashed = pa.Table.from_batches([*last_window, rows.slice(packed)])
                repeated = _equal_neighbours(hashed)
                yield covered(hashed.slice(0, len(hashed) - 1), repeated[:-1])
                # The last window may have its equal in the next batch, but keeps what is known of it.
                last = rows.slice(len(rows) - 1)
                last_window = [last.set_column(OFTEN, "often", pa.array(repeated[-1:]))]
            rows = rows.slice(0, packed)
            if not packed:
                continue
            held.append(rows)
            buckets = rows.column(0).to_numpy()
            last = int(np.searchsorted(buckets, buckets[-1]))
            if last and sum(x.nbytes for x in held) >= COMPARED_BYTES:
                yield found(pa.Table.from_batches([*held[:-1], rows.slice(0, last)]))
                held = [rows.slice(last)]
        if held:
            yield found(pa.Table.from_batches(held))
        if last_window:
            hashed = pa.Table.from_batches(last_window)
            yield covered(hashed, _equal_neighbours(hashed))

    return run


def repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``id, version, spans``: what repeated windows cover in each text (``id, version, text, row``).

    A window is ``window`` consecutive words of one text, two or more. It is repeated if its
    word sequence starts at another place too, in the same text or another. Spans are
    structs of first word ``start`` and number of words ``n``; they may overlap.

    Windows in a row that share a minimiser travel as one packed string to its bucket,
    where sorting finds the repeated ones. A minimiser that stands at one place in the corpus has
    no repeated windows, so its string stays where it is; one that stands at two places of a
    single string, as where a text repeats a word, may have some. Of equal strings, which 128 bits of
    hashes tell, only one travels. Windows of a very common minimiser travel without their
    words, as 128 bits of hash, and are compared while they stream by in sorted order, so a
    task needs no more memory for a passage that very many documents share.

    ``row`` is carried along so that a later join of the same ``docs`` on ``id, version``
    can use the same shuffle.
    """
    runs = docs.select(*KEY, "text").mapInArrow(_find_runs(window), "id bigint, version bigint, start int, n int, minimiser bigint, places int, piece bigint")
    # Grouped by structs, since rows grouped by plain columns stay where they are for the next step, and Spark then can't split a common minimiser.
    counts = runs.groupBy(F.struct("minimiser").alias("key")).agg(F.count("*").alias("runs"), F.sum("places").alias("places"), F.sum("n").alias("words"))
    common = (F.col("runs") > COMMON) | (F.col("words") > 2 * COMMON * window)
    shared = runs.drop("places").join(counts.where("places > 1").select("key.minimiser", common.alias("common")), "minimiser")
    first = shared.groupBy(F.struct("minimiser", "piece").alias("key")).agg(F.min(F.struct(*KEY, "start", "n", "common")).alias("at"), (F.count("*") > 1).alias("often"))
    packed = first.groupBy("at.id", "at.version").agg(F.collect_list(F.struct("key.minimiser", "key.piece", "at.start", "at.n", "at.common", "often")).alias("runs"))
    strings = docs.join(packed, KEY).select("text", "runs", "row").mapInArrow(_pack_runs(window), "bucket bigint, check bigint, minimiser bigint, piece bigint, offset int, often boolean, words binary")
    sorted_strings = strings.repartition("bucket").sortWithinPartitions(F.col("words").isNull(), "bucket", "check")
    repeats = sorted_strings.mapInArrow(_compare(window), "minimiser bigint, piece bigint, offset int, covers int")
    places = runs.select(*KEY, "start", "minimiser", "piece").join(repeats, ["minimiser", "piece"])
    return places.groupBy(*KEY).agg(F.collect_set(F.struct((F.col("start") + F.col("offset")).alias("start"), F.col("covers").alias("n"))).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their spans, with their numbers of words before and removed."""
    for rows in text_slices(batches, 0):
        texts, n_words, n_removed = rows.column(0).to_pylist(), [], []
        for i, spans in enumerate(rows.column(1).to_pylist()):
            words = WORD_AND_SPACE.findall((texts[i] or "").encode())
            gone = np.zeros(len(words), bool)
            for span in spans or ():
                gone[span["start"] : span["start"] + span["n"]] = True
            if spans:
                texts[i] = b"".join(word for word, cut in zip(words, gone.tolist(), strict=True) if not cut).decode()
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
        yield pa.record_batch([pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), rows.column(2)], ["text", "n_words", "n_removed", "row"])


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``row, text, n_words, n_removed`` for each row of ``docs`` (``doc_id, text`` and any others).

    ``text`` has lost every word that a repeated window covers, with the white space after
    it; ``row`` holds the other columns the document came with. All occurrences go, the first one
    too. Repeated rows repeat each other's windows. A null text stays null and has no words;
    a text shorter than a window stays as it is. No documents give no rows.
    """
    others = F.struct(*(F.col(c) for c in docs.columns if c != "text"))
    docs = docs.select(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("version"), "text", others.alias("row"))
    spans = repeated_passages(docs, window)
    row = docs.schema["row"].dataType.simpleString()
    return docs.join(spans, KEY, "left").select("text", "spans", "row").mapInArrow(_cut, f"text string, n_words bigint, n_removed bigint, row {row}")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of all ``documents`` without their repeated passages of 35 words or more."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    space = r"\x20\x09-\x0D"
    words = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), rf"^[{space}]+|[{space}]+\z", ""), f"[{space}]+", " ")
    return remove_repeated_passages(docs, 35).select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
