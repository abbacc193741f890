"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.llm.corpus import odd_documents
from txnwatch.llm.language import LanguageFilter, document_languages, identify_languages, learn_languages

SENTENCES = {
    "en": "The house is near the river and the children are playing with their dog in the garden.",
    "de": "Das Haus steht am Fluss und die Kinder spielen mit ihrem Hund im Garten hinter der Schule.",
    "fr": "La maison est près de la rivière et les enfants jouent avec leur chien dans le jardin.",
}


def test_held_out_accuracy(spark):
    folder = tables_dir("sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held_out = document_languages(spark, folder).join(truth, "doc_id").where("held_out")
    right = held_out.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_filters_know_the_languages_of_sentences(spark):
    known = learn_languages(spark.createDataFrame([(t, lang) for lang, t in SENTENCES.items()] + [(None, "es"), ("x", None)], "text string, lang string"))
    texts = {"the children and the garden": "en", "die Kinder spielen hinter der Schule": "de", "les enfants dans la maison": "fr"}
    rows = identify_languages(spark.createDataFrame([(t,) for t in texts], "text string"), known).collect()
    assert {r.row["text"]: r.lang_pred for r in rows} == texts


def test_odd_texts_have_defined_languages(spark):
    docs = odd_documents(spark)
    rows = identify_languages(docs, learn_languages(docs)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, r.row["text"] or "")))
    assert identify_languages(docs.limit(0), learn_languages(docs)).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(docs.limit(0))).collect()} == {"und"}


def test_filters_err_as_often_as_they_say():
    rng = np.random.default_rng(3)
    keys, foreign = (rng.integers(0, 1 << 64, n, np.uint64) for n in (400_000, 1_000_000))
    known = LanguageFilter.build(["a", "b"], keys, np.arange(len(keys)) % 4 // 3)
    held = np.full((len(foreign), 1), 255, np.uint8)
    for slot in known._slots(foreign):
        held &= known.slots[slot]
    measured = np.unpackbits(held, axis=1, count=2).mean(axis=0)
    assert np.allclose(measured, known.false_positives(), rtol=0.1)


def test_many_languages_share_a_slot():
    keys = np.arange(1, 41, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    known = LanguageFilter.build([f"l{i:02}" for i in range(40)], keys, np.arange(40))
    assert known.slots.shape[1] == 5 and (known.false_positives() < 1e-9).all()
