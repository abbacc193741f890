"""The corpus pipeline on odd documents, stage by stage and as a whole."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import odd_documents


def test_stages_keep_the_columns(spark):
    docs = odd_documents(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.count() > 0
        assert stage(spark, docs.limit(0), "").count() == 0


def test_documents_stay_when_no_language_is_known(spark):
    docs = odd_documents(spark).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    lettered = [r for r in docs.collect() if any(map(str.isalpha, r.text or ""))]
    assert lettered and sorted(map(str, kept)) == sorted(map(str, lettered))


def test_texts_that_no_language_contains_go(spark):
    # Made-up documents; the last has letters, but none of its n-grams is in a known language.
    texts = [("the children play in the garden", "en"), ("die Kinder spielen im Garten", "de"), ("the garden", None), ("qxzv wqkx zzqj", None)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    kept = {r.text for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {text for text, _ in texts[:3]}


def test_run_encodes_what_the_stages_keep(spark, tmp_path):
    odd_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert rows and all(len(r.tokens) == 4 * r.n_tokens for r in rows)
    assert not {5, 6, 7, 8} & {r.doc_id for r in rows}
