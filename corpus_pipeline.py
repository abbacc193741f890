"""A corpus pipeline: from raw documents to tokens of a cleaned, deduplicated and mixed corpus.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps. All stages
but the last return the columns that ``documents`` has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.common import read_table, save
from txnwatch.llm.language import UNKNOWN, identify_languages, learn_languages
from txnwatch.llm.mixing import repeat_documents
from txnwatch.llm.passages import remove_repeated_passages
from txnwatch.llm.simhash import drop_near_duplicates
from txnwatch.llm.tokens import encode_texts, read_vocabulary


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with letters, in a language that contains some of their n-grams.

    Where no document has both a text and a language there is nothing to learn from, so all
    documents with a letter stay.
    """
    known = learn_languages(docs)
    if not known.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs, known).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") > 0)).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the passages of 35 words or more that occur more than once."""
    cut = remove_repeated_passages(docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cut.select(*((changed[c] if c in changed else F.col("row")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that sources come near their target weights."""
    return repeat_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of each document."""
    encoded = encode_texts(docs.select("doc_id", "source", "text"), read_vocabulary())
    n = (F.octet_length("tokens") / 4).cast("bigint")
    return encoded.select("row.doc_id", "row.source", n.alias("n_tokens"), "tokens")


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of ``documents`` after all stages, each written and read again before the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, folder))
    return docs
