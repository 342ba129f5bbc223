"""Made-up documents with everything a corpus table may hold."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up words, a sentence for every twelve."""
    r = random.Random(seed)
    out = ["".join(r.choice(["ka", "lo", "mi", "ner", "tas", "ru", "ven"]) for _ in range(r.randint(2, 4)))
           for _ in range(words)]
    return " ".join(w + "." if i % 12 == 11 else w for i, w in enumerate(out))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column but the id, empty and very long texts, equal and repeated rows,
    and columns named like those the operators make."""
    long_text = prose(1, 30_000)
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", "a", 4),
            (4, prose(2, 80), "en", "a", 9), (5, prose(2, 80), None, "b", 9),
            (6, prose(3, 90), "de", None, None), (6, prose(3, 90), "de", None, None),
            (7, long_text, "en", "b", 1), (8, "x" * 50_000, "en", "b", 1),
            (9, "one", "fr", "", 3), (10, "\U0001f600 é世 a+b@c.d @ 1.2.3.4 \x00", "en", "a", 3)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for name in ("size", "target", "p", "unit", "score", "digest", "item_id", "label", "key", "start", "keep_id"):
        docs = docs.withColumn(name, F.lit("taken"))
    return docs


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
