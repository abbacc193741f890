"""Quality scores on held-out texts, and the online learner against a plain version of its update."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tests.conftest import tables_dir
from tests.llm.corpus import odd_documents
from txnwatch.llm import quality
from txnwatch.llm.common import read_table
from txnwatch.llm.quality import FollowTheLeader, document_quality, features, score_texts, train


def test_learner_equals_plain_updates():
    rng, model = np.random.default_rng(1), FollowTheLeader(8)
    pull, squares = [0.0] * 8, [0.0] * 8
    for _ in range(200):
        at, label = np.unique(rng.integers(0, 8, 4)), int(rng.integers(0, 2))
        x = rng.random(len(at)) + label * (at == 3)
        w = {}
        for i in at.tolist():
            rate = (quality.BETA + math.sqrt(squares[i])) / quality.ALPHA + quality.L2
            w[i] = 0.0 if abs(pull[i]) <= quality.L1 else -(pull[i] - math.copysign(quality.L1, pull[i])) / rate
        p = 1 / (1 + math.exp(-sum(w[i] * v for i, v in zip(at.tolist(), x.tolist(), strict=True))))
        for i, v in zip(at.tolist(), x.tolist(), strict=True):
            g = (p - label) * v
            pull[i] += g - (math.sqrt(squares[i] + g * g) - math.sqrt(squares[i])) / quality.ALPHA * w[i]
            squares[i] += g * g
        model.learn(at, x, label)
    assert np.allclose(model.pull, pull) and np.allclose(model.squares, squares)
    assert model.weights()[3] > 0


def test_features():
    assert [list(x) for x in features(None)] == [[0], [1.0]] and len(features("")[0]) == 1
    at, x = features("one one one. Two TWO 12 ***")
    assert len(at) == len(set(at)) and x[0] == 1 and abs(np.linalg.norm(x[1:]) - 1) < 1e-9
    shared = set(features("ab ab ab ab")[0]) & set(features("xyz xyz xyz xyz")[0])
    assert len(shared) > 3, "repetitions of different words have n-grams in common"


def test_unseen_junk_is_told_apart(spark):
    """Made-up clean and junk texts; the words of the texts judged occur in no text learnt from."""
    rng = random.Random(2)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randrange(2, 9)))
    clean = lambda s: " ".join(word(s) for _ in range(rng.randrange(3, 80))).capitalize() + "."
    junk = lambda s: rng.choice([lambda w: " ".join([w] * 30), lambda w: f"{w}### " * 9, lambda w: f"{w.upper()}!! " * 9])(word(s))
    rows = [(i, junk("abcdef") if i % 5 == 0 else clean("abcdef"), int(i % 5 > 0)) for i in range(300)]
    known = spark.createDataFrame(rows, "doc_id int, text string, label int")
    weights = train(known, known.unionByName(known.limit(3)))
    new = [(i, junk("uvwxyz") if i % 2 else clean("uvwxyz")) for i in range(100)]
    scored = score_texts(spark.createDataFrame(new, "score int, text string"), weights).collect()
    assert sum((r.score < 0.5) == r.row.score % 2 for r in scored) >= 97


def test_odd_rows_and_no_labels(spark):
    docs = odd_documents(spark)
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, label int")
    scored = score_texts(docs, train(docs, none)).collect()
    assert len(scored) == docs.count() and {r.score for r in scored} == {0.5}
    assert score_texts(docs.limit(0), np.zeros(1 << quality.BUCKET_BITS)).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_held_out_documents(spark, folder):
    root = tables_dir(folder)
    labels = read_table(spark, root, "labels").select("doc_id", "quality").where("quality IS NOT NULL")
    rows = document_quality(spark, root).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 500 and all(r.predicted == (r.score >= 0.3) for r in rows)
    low, high = ([r.predicted == label for r in rows if r.quality == label] for label in (0, 1))
    assert sum(low) >= 0.95 * len(low) and sum(high) >= 0.99 * len(high)
