"""Byte-level BPE encoding and decoding by a token automaton."""

from __future__ import annotations

import json
import os
import sys
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.common import read_table, text_slices

#: The split of texts into words that byte-level BPE vocabularies are made for.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words whose tokens are remembered between texts, and the length from which on they aren't.
CACHED_WORDS, LONG_WORD = 1 << 18, 64


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, as letter: byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """A deterministic automaton over tokens that accepts the BPE encoding of every word, and no other.

    It starts with single bytes, any of which may follow any other. Each merge adds a gadget
    to what the merges before it built: a state for the merged token, which is entered like
    its left part and left like its right part, while the right part may no longer follow
    the left one. States are tokens, so an arc's end is its label.

    The gadgets are compiled into a transition table. States are numbered so that a token
    stands right before those built on it as their right part, labels so that it stands before
    those built on it as their left part. The arcs that a merge takes away, with all that later
    merges would have copied from them, are then one block of the table. A state's row lists
    the runs of labels that it has no arc for.
    """

    def __init__(self, vocabulary: str):
        """``vocabulary`` is the text of a tokenizers JSON file with a byte-level BPE model."""
        file, letters = json.loads(vocabulary), _byte_letters()
        ids = file["model"]["vocab"]
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.labels = {i: to_bytes(t) for t, i in ids.items() if t not in self.special}
        #: The token that some bytes are, or -1 if they only begin one.
        self.tokens = {label[:n]: -1 for label in self.labels.values() for n in range(1, len(label))}
        self.tokens |= {label: i for i, label in self.labels.items()}
        merges = (merge.split(" ") if isinstance(merge, str) else merge for merge in file["model"]["merges"])
        self._compile([(ids[left], ids[right], ids[left + right]) for left, right in merges])
        self.labels |= {i: t.encode() for t, i in self.special.items()}
        self.words: dict[str, bytes] = {}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def _compile(self, merges: list[tuple[int, int, int]]) -> None:
        """Number the states and labels, and list the lost runs of labels of each state.

        Goes from the last merge to the first, so what has been built on a token so far is
        what later merges build on it, and that stands right behind it.
        """
        size = max(self.labels) + 1
        states, labels = [1] * size, [1] * size
        blocks, behind, built = [], [], set()
        for left, right, token in reversed(merges):
            if not built.isdisjoint((left, right, token)):
                raise ValueError("merges must come in the order in which they build new tokens")
            built.add(token)
            behind.append((token, right, states[right], left, labels[left]))
            lost_states = states[left]
            labels[left] += labels[token]
            # Of equal tokens in a row the first two merge, so none is followed by its own double.
            blocks.append((left, lost_states, right, labels[right]))
            states[right] += states[token]
        state, label = np.zeros(size, np.int64), np.zeros(size, np.int64)
        single = [i for i in range(size) if i not in built]
        for number, sizes in ((state, states), (label, labels)):
            number[single] = np.cumsum([0, *(sizes[i] for i in single[:-1])])
        for token, right, after_right, left, after_left in reversed(behind):
            state[token], label[token] = state[right] + after_right, label[left] + after_left
        left, height, right, width = np.array(blocks, np.int64).reshape(-1, 4).T
        block = np.repeat(np.arange(len(height)), height)
        row = state[left][block] + np.arange(len(block)) - (np.cumsum(height) - height)[block]
        order = np.lexsort((label[right][block], row))
        row, start = row[order], label[right][block][order]
        end = np.maximum.accumulate(row * size + start + width[block][order]) - row * size
        self.label = label.tolist()
        #: Where the lost runs of each state begin and end.
        self.rows = list(zip(np.searchsorted(row, state).tolist(), np.searchsorted(row, state, "right").tolist(), strict=True))
        self.lost_from, self.lost_to = array("i", start.astype(np.int32).tobytes()), array("i", end.astype(np.int32).tobytes())

    def _encode_word(self, word: str) -> bytes:
        """The labels of the only path that spells the word.

        Each start of the word has one path too, so one pass over the word finds the state
        after each of its bytes.
        """
        data = word.encode()
        n, tokens, rows, labels, lost_from, lost_to = len(data), self.tokens, self.rows, self.label, self.lost_from, self.lost_to
        whole = tokens.get(data, -1)
        if whole >= 0:
            return whole.to_bytes(4, "little")
        reached, came_from = [-1] * (n + 1), [0] * (n + 1)
        first = last = 0
        unreached = 1
        for at in range(n):
            if at:
                first, last = rows[reached[at]]
            for end in range(unreached, n + 1):
                token = tokens.get(data[at:end])
                if token is None:
                    break
                if token < 0 or reached[end] >= 0:
                    continue
                label = labels[token]
                run = bisect_right(lost_from, label, first, last) - 1
                if run < first or label >= lost_to[run]:
                    reached[end], came_from[end] = token, at
            while unreached <= n and reached[unreached] >= 0:
                unreached += 1
            if unreached > n:
                break
        path = array("I")
        while n:
            path.append(reached[n])
            n = came_from[n]
        path.reverse()
        if sys.byteorder == "big":
            path.byteswap()
        return path.tobytes()

    def encode(self, text: str) -> bytes:
        """The token ids of a text as little-endian unsigned 32-bit integers."""
        out, known = [], self.words
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            words = WORDS.findall(part)
            new = set(words).difference(known)
            known.update((word, self._encode_word(word)) for word in new)
            out.extend(map(known.__getitem__, words))
            for word in new:
                if len(word) >= LONG_WORD:
                    del known[word]
            if len(known) > CACHED_WORDS:
                known.clear()
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text that the labels of the given arcs spell."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(2)
def automaton(vocabulary: str) -> TokenAutomaton:
    """The automaton of a vocabulary, built once in each Python process."""
    return TokenAutomaton(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``row, tokens`` for each row of ``docs`` (``text`` and any other columns).

    ``tokens`` are the ids as little-endian unsigned 32-bit integers. Special tokens that
    stand in a text get their ids, none are added. A null text is encoded like an empty one,
    as no tokens. ``row`` holds the columns the document came with. No documents give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = automaton(vocabulary)
        for rows in text_slices(batches, 0):
            yield pa.record_batch([pa.array([tokens.encode(t or "") for t in rows.column(0).to_pylist()], pa.binary()), rows.column(1)], ["tokens", "row"])

    rows = docs.select("text", F.struct("*").alias("row"))
    return rows.mapInArrow(run, f"tokens binary, row {rows.schema['row'].dataType.simpleString()}")


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``row, text`` for each row of ``encoded`` (``tokens`` and any other columns); null tokens give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = automaton(vocabulary)
        for rows in text_slices(batches, 0):
            yield pa.record_batch([pa.array([tokens.decode(t or b"") for t in rows.column(0).to_pylist()], pa.string()), rows.column(1)], ["text", "row"])

    rows = encoded.select("tokens", F.struct("*").alias("row"))
    return rows.mapInArrow(run, f"text string, row {rows.schema['row'].dataType.simpleString()}")


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file, by default byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` as tokens and back: numbers of tokens, and digests of tokens and decoded texts."""
    vocabulary = read_vocabulary()
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    decoded = decode_tokens(encoded.select("row.doc_id", "tokens"), vocabulary)
    n = (F.octet_length("row.tokens") / 4).cast("bigint")
    return decoded.select("row.doc_id", n.alias("n_tokens"), F.sha2("row.tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
