"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, size int"


def odd_texts() -> list[str | None]:
    """Made-up texts with near copies, shared passages, odd white space, nulls and a very long one."""
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "delta", "über", "naïve", "x", "y2", "don't", "lorem", "ipsum", "日本", "é"]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = prose(300), prose(60)
    texts = [base, base, base + " tail", "head " + base, base.replace("Beta", "beta", 3), None, None, "", " \t\n ", "one", "one", "two words"]
    texts += [prose(20) + "\n" + passage + "\t " + prose(15), passage + " " + passage, "  " + passage.upper(), prose(8000), "a b\x1fc d e", "...", "12 34"]
    return texts + [prose(rng.randrange(1, 200)) for _ in range(60)]


def odd_documents(spark: SparkSession) -> DataFrame:
    """The odd texts as documents with null ids, sources and languages, repeated rows and extra columns."""
    rows = [(i, t, "en" if i % 7 else None, f"s{i % 4}" if i % 5 else None, len(t or ""), "extra", i) for i, t in enumerate(odd_texts())]
    rows += [rows[3], rows[20], (None, "no id here", "en", "s1", 10, None, None), (None, None, None, None, None, None, None), (21, "another text with a used id", "en", "s9", 5, "", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)
