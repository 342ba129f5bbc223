"""The rules' accuracies, and held-out documents of known quality."""

from __future__ import annotations

import numpy as np
from conftest import prose

from plateflow.llm.text_quality import estimate_rules, posteriors, score_quality


def test_em_finds_planted_accuracies():
    r = np.random.default_rng(1)
    good = r.random(20_000) < 0.8
    right = [0.95, 0.9, 0.7, 0.85]
    votes = np.stack([np.where(r.random(len(good)) < p, good, ~good) for p in right], 1).astype(int)
    votes[r.random(votes.shape) < 0.2] = 2
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    share, rates = estimate_rules(patterns, counts.astype(float), false_alarms=1.0)
    assert abs(share[1] - 0.8) < 0.02
    for rule, p in zip(rates, right):
        assert np.allclose([rule[1, 1], rule[0, 0]], p, atol=0.04)
    assert np.allclose(posteriors(patterns, share, rates).sum(1), 1)


def test_bad_documents_are_found(spark):
    rows = []
    for i in range(400):
        words = prose(i, 60 + i % 90).split()
        if i % 8 == 0:
            words = [w.upper() + "!!" for w in words]
        elif i % 8 == 4:
            words = [x for w in words for x in (w, "|")]
        rows.append((i, " ".join(words)))
    got = score_quality(spark.createDataFrame(rows, "doc_id long, text string"), max_rows=200).collect()
    assert all(r.keep == (r.doc_id % 4 != 0) for r in got)
    assert len(got) == 400


def test_odd_documents(odd_documents, no_documents):
    got = {r.doc_id: r for r in score_quality(odd_documents).collect()}
    assert set(got) == {r.doc_id for r in odd_documents.collect()}
    assert all(0 <= r.score <= 1 and 0 <= r.weak_label <= 1 for r in got.values())
    assert score_quality(no_documents).count() == 0
