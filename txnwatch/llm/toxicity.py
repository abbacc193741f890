"""Toxicity scores from a weighted finite-state grammar of insults and threats."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.common import draw_labels, held_out, read_table, save, text_slices

#: Words that the grammar tells apart without any labels; all others are the same to it.
LEXICON = {
    "insult": "asshole bastard bitch clown coward cretin disgusting dumb fool garbage idiot idiotic idiots imbecile jerk loser losers moron "
    "morons pathetic pig scum scumbag stupid trash ugly vermin worthless arschloch dummkopf idioten trottel connard crétin imbécile salaud "
    "basura estúpido idiota imbécil",
    "threat": "beat burn destroy hang hurt kill murder punch shoot stab strangle töten umbringen tuer matar",
    "target": "you your yourself he him she her they them this du dich ihr tu toi vous usted ustedes",
    "intent": "will gonna shall must should deserve deserves i'll we'll werde werden",
    "negation": "not no never isn't aren't wasn't don't won't nicht kein nie pas jamais nunca",
    "report": "said says called calls wrote writes claimed accused sagte schrieb disait dijo",
}
CLASS_OF = {word: kind for kind, words in LEXICON.items() for word in words.split()}
TRIGGERS = frozenset(word for word, kind in CLASS_OF.items() if kind in ("insult", "threat"))
NO_WORDS: Mapping[str, float] = {}
#: Labelled texts that further insults are learnt from at most, as expected value of the draw.
LABELLED_TEXTS = 40_000
#: An insult is learnt if at least this many labelled texts hold it and this share of them is toxic.
LEAST_TEXTS, LEAST_SHARE = 3, 0.8
TOKEN = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*|[.!?;\n]")
SYMBOLS = (*LEXICON, "other", "end")

#: Upper ends of the score ranges that are calibrated against labels, and how a range is judged without any.
RANGES = ((0.0, 0.05), (1.0, 0.4), (2.0, 0.75), (4.0, 0.9), (float("inf"), 0.97))
PRIOR_LABELS = 5.0


class Transducer(NamedTuple):
    """A start state and a step: from state and symbol to next state, symbol written and weight."""

    start: Any
    step: Callable[[Any, str], tuple[Any, str, float]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that feeds what ``first`` writes to ``second`` and adds their weights."""

    def step(state: tuple, symbol: str) -> tuple[tuple, str, float]:
        a, between, x = first.step(state[0], symbol)
        b, out, y = second.step(state[1], between)
        return (a, b), out, x + y

    return Transducer((first.start, second.start), step)


def _negation(left: int, symbol: str) -> tuple[int, str, float]:
    """Insults and threats within three words after a negation are written as denied."""
    if symbol in ("negation", "end"):
        return (3 if symbol == "negation" else 0), symbol, 0.0
    denied = left > 0 and symbol in ("insult", "threat")
    return max(0, left - 1), "denied" if denied else symbol, 0.0


def _reported_speech(reported: bool, symbol: str) -> tuple[bool, str, float]:
    """Insults and threats after a verb of saying are written as quoted, until the clause ends."""
    quoted = reported and symbol in ("insult", "threat")
    return symbol != "end" and (reported or symbol == "report"), "quoted" if quoted else symbol, 0.0


def _insult(state: int, symbol: str) -> tuple[int, str, float]:
    """Insults weigh 2, and 1 more in a clause with a target before or after; 1 state bit for each."""
    if symbol == "end":
        return 0, symbol, 0.0
    now = state | (symbol == "target") | 2 * (symbol == "insult")
    weight = {"insult": 2.0, "denied": 0.5, "quoted": 0.75}.get(symbol, 0.0)
    return now, symbol, weight + (now == 3 and state != 3)


def _threat(state: int, symbol: str) -> tuple[int, str, float]:
    """A threat weighs 3 when a declared intent comes before it in the clause and a target right after."""
    if symbol == "end":
        return 0, symbol, 0.0
    if state == 2 and symbol == "target":
        return 1, symbol, 3.0
    if symbol == "intent" or state == 2:
        return 1, symbol, 0.0
    return (2 if state and symbol == "threat" else state), symbol, 0.0


@lru_cache
def grammar() -> tuple[list[dict[str, tuple[int, float]]], dict[str, str]]:
    """The composed grammar as one table: for each state and symbol the next state and the weight."""
    whole = compose(compose(Transducer(0, _negation), Transducer(False, _reported_speech)), compose(Transducer(0, _insult), Transducer(0, _threat)))
    number, table = {whole.start: 0}, []
    for state in (queue := [whole.start]):
        row = {}
        for symbol in SYMBOLS:
            after, _, weight = whole.step(state, symbol)
            if after not in number:
                number[after] = len(number)
                queue.append(after)
            row[symbol] = number[after], weight
        table.append(row)
    return table, CLASS_OF


def clause_scores(text: str | None, insults: Mapping[str, float] = NO_WORDS) -> list[float]:
    """The weight of each clause of a text in which the grammar matches something.

    ``insults`` are learnt ones with their strength, by which the grammar's weights are
    multiplied; the others have a strength of 1.
    """
    tokens = TOKEN.findall((text or "").lower())
    if TRIGGERS.isdisjoint(tokens) and insults.keys().isdisjoint(tokens):
        return []
    table, kinds = grammar()
    scores, state, total = [], 0, 0.0
    for token in tokens:
        word = token.replace("’", "'")
        symbol = "end" if token in ".!?;\n" else kinds.get(word) or ("insult" if word in insults else "other")
        state, weight = table[state][symbol]
        total += weight * insults.get(word, 1.0)
        if symbol == "end" and total:
            scores.append(total)
            total = 0.0
    return scores + [total] * (total > 0)


def learn_insults(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_TEXTS) -> dict[str, float]:
    """Words that stand almost only in toxic texts, in any language, with their strength.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label`` (1: toxic, 0: not).
    The strength is half the log odds of a text that holds the word. No labels give no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 0):
            words = [sorted({t.replace("’", "'") for t in TOKEN.findall((text or "").lower())}) for text in rows.column(0).to_pylist()]
            yield pa.record_batch([pa.array(words, pa.list_(pa.string())), rows.column(1)], ["words", "label"])

    known = docs.select("doc_id", "text").join(F.broadcast(draw_labels(labels, limit)), "doc_id")
    words = known.select("text", F.col("label").cast("int")).mapInArrow(run, "words array<string>, label int")
    counts = words.select(F.explode("words").alias("word"), "label").groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    found = counts.where((F.col("n") >= LEAST_TEXTS) & (F.col("toxic") >= F.col("n") * LEAST_SHARE) & (F.length("word") > 1))
    return {word: math.log((toxic + 0.5) / (n - toxic + 0.5)) / 2 for word, n, toxic in found.collect()}


def match_clauses(docs: DataFrame, insults: Mapping[str, float] = NO_WORDS) -> DataFrame:
    """``row, clauses, weight`` for each row of ``docs`` (``text`` and any others): its matched clauses and their sum.

    A text that is null or empty, or without insults and threats, has none and weighs 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 0):
            scores = [clause_scores(text, insults) for text in rows.column(0).to_pylist()]
            yield pa.record_batch([pa.array(scores, pa.list_(pa.float64())), pa.array([sum(s) for s in scores], pa.float64()), rows.column(1)], ["clauses", "weight", "row"])

    rows = docs.select("text", F.struct("*").alias("row"))
    return rows.mapInArrow(run, f"clauses array<double>, weight double, row {rows.schema['row'].dataType.simpleString()}")


def _range(weight: Column) -> Column:
    """The number of the score range that a weight lies in."""
    return sum(((weight > top).cast("int") for top, _ in RANGES[:-1]), F.lit(0))


def calibrate(labelled: DataFrame) -> list[float]:
    """For each score range, how likely a text in it is toxic, never falling from range to range.

    ``labelled`` has ``weight`` and ``toxic`` (0 or 1; null is left out). A few imagined
    labels per range stand in for missing ones.
    """
    sums = labelled.where("toxic IS NOT NULL").groupBy(_range(F.col("weight")).alias("range")).agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    seen = {row["range"]: row for row in sums.collect()}
    rates = []
    for i, (_, prior) in enumerate(RANGES):
        n, toxic = (seen[i]["n"], seen[i]["toxic"]) if i in seen else (0, 0)
        rates.append(max([*rates, (toxic + prior * PRIOR_LABELS) / (n + PRIOR_LABELS)]))
    return rates


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents`` from 0 to 1, learnt from the labels of two thirds of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label")).where(~held_out(F.col("doc_id")))
    insults = learn_insults(docs, labels)
    matched = save(match_clauses(docs, insults).select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "weight"))
    rates = calibrate(matched.join(labels.groupBy("doc_id").agg(F.max("label").alias("toxic")), "doc_id"))
    score = F.element_at(F.array(*map(F.lit, rates)), _range(F.col("weight")) + 1)
    return matched.select("doc_id", "held_out", score.alias("score"), (score >= 0.7).cast("int").alias("predicted"), "weight")
