"""Toxicity grammar on made-up clauses, and held-out accuracy."""

from __future__ import annotations

import math

import pytest

from tests.conftest import tables_dir
from tests.llm.corpus import odd_documents
from txnwatch.llm.toxicity import RANGES, calibrate, clause_scores, document_toxicity, learn_insults, match_clauses


# The clauses are made up for this test.
@pytest.mark.parametrize(
    ("text", "scores"),
    [
        ("You are an idiot. Nice day.", [3.0]),
        ("An idiot, you are; scum!", [3.0, 2.0]),
        ("You are not an idiot.", [0.5]),
        ("She said you are an idiot.", [0.75]),
        ("I will kill you.", [3.0]),
        ("Kill the process and restart it.", []),
        ("STUPID\nSTUPID", [2.0, 2.0]),
        ("“You are an idiot”", [3.0]),
        ("«idiot»", [2.0]),
        ("you idiot—leave", [3.0]),
        ("you idiot… go", [3.0]),
        ("stupid/ugly", [4.0]),
        ("A clean text about the garden.", []),
        ("", []),
        (None, []),
    ],
)
def test_clauses_are_scored_as_a_whole(text, scores):
    assert clause_scores(text) == scores


def test_learnt_insults_scale_the_grammar():
    """Made-up clauses with an invented insult."""
    learnt = {"grobnik": 1.5, "idiot": 2.0}
    assert clause_scores("You grobnik. No grobnik, he said. Grobnik’s", learnt) == [4.5, 0.75]
    assert clause_scores("an idiot and a fool", learnt) == [6.0]


def test_insults_are_learnt_from_labels(spark):
    """Made-up texts: the invented insult stands in toxic ones only, the other words in both."""
    texts = [(i, f"Some words {'GROBNIK' if i % 3 == 0 else 'here'} w{i}", int(i % 3 == 0)) for i in range(30)]
    texts = spark.createDataFrame([*texts, (99, None, 1), (None, "grobnik", 0)], "doc_id int, text string, label int")
    assert learn_insults(texts, texts) == {"grobnik": math.log(21) / 2}
    assert learn_insults(texts, texts.limit(0)) == {}


def test_held_out_documents(spark):
    folder = tables_dir("sf0.1")
    truth = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    rows = document_toxicity(spark, folder).where("held_out").join(truth, "doc_id").collect()
    caught, alarms = ([r.predicted for r in rows if r.toxic == label] for label in (1, 0))
    assert len(caught) > 100 and sum(caught) >= 0.9 * len(caught)
    assert sum(alarms) < 0.01 * len(alarms)


def test_odd_documents_and_missing_labels(spark):
    docs = odd_documents(spark)
    rows = match_clauses(docs).collect()
    assert len(rows) == docs.count() and all(r.weight == sum(r.clauses) for r in rows)
    assert match_clauses(docs.limit(0)).count() == 0
    assert calibrate(spark.createDataFrame([(1.0, None)], "weight double, toxic int")) == [p for _, p in RANGES]
