"""Segments against brute force, held-out accuracy, and odd texts.

The "insults" are made-up words."""

from __future__ import annotations

import random

import numpy as np
import pytest
from conftest import prose
from hypothesis import given, settings
from hypothesis import strategies as st

from plateflow.llm.toxicity import fit_toxicity, score_toxicity, segments


def brute_force(scores: list[int], offset: int = 0) -> list[tuple[int, int, float]]:
    """The best segment (shortest, then leftmost), then the same on either side of it."""
    best = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(len(scores))
                for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    total, _, _, i, j = best
    return (brute_force(scores[:i], offset) + [(offset + i, offset + j - 1, float(total))]
            + brute_force(scores[j:], offset + j))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(-9, 9), max_size=14))
def test_segments_are_all_maximal_ones(scores):
    found = segments(np.array(scores, float))
    assert sorted(s for _, _, s in found) == sorted(s for _, _, s in brute_force(scores))
    assert all(sum(scores[a:b + 1]) == s for a, b, s in found)


@pytest.fixture(scope="module")
def model(spark):
    r = random.Random(3)
    rows = []
    for i in range(600):
        words = prose(i, r.randint(20, 200)).split()
        if toxic := i % 6 == 0:
            for _ in range(4):
                words.insert(r.randrange(len(words)), r.choice(["grobbel", "zwackoid", "plunkor"]) + r.choice(["", "s", "en"]))
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic").where("doc_id % 2 = 0 or doc_id % 3 = 0")
    return table, fit_toxicity(table.drop("toxic"), labels.where("doc_id < 400"))


def test_held_out_accuracy(model):
    table, fitted = model
    truth = {r.doc_id: r.toxic for r in table.collect()}
    got = [r for r in score_toxicity(table, fitted).collect() if r.doc_id >= 400]
    right = [r for r in got if r.predicted == truth[r.doc_id]]
    assert len(right) >= 0.97 * len(got)
    assert all(r.passages for r in got if r.predicted)


def test_unseen_form_of_a_word(spark, model):
    docs = spark.createDataFrame([(1, prose(9, 50) + " zwackoidette grobbelling!"), (2, prose(9, 50))],
                                 "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in score_toxicity(docs, model[1]).collect()} == {1: 1, 2: 0}


def test_odd_documents(spark, model, odd_documents, no_documents):
    got = score_toxicity(odd_documents, model[1]).collect()
    assert len(got) == odd_documents.count()
    assert all(0 <= r.score <= 1 and not r.predicted for r in got)
    assert score_toxicity(no_documents, model[1]).count() == 0
    no_labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert score_toxicity(odd_documents, fit_toxicity(odd_documents, no_labels)).count() == len(got)
