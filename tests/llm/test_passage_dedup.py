"""Passages planted in the middle of texts are found in all documents but the first."""

from __future__ import annotations

import random

import numpy as np
from conftest import prose

from plateflow.llm.passage_dedup import WORDS, paragraphs, repeated_passages


def test_every_long_copied_run_holds_a_common_paragraph():
    for seed in range(300):
        copied = prose(seed, 51)
        held = []
        for side in (1, 2):
            _, sets = paragraphs(f"{prose(10_000 * side + seed, 90)} {copied} {prose(20_000 * side + seed, 70)}")
            held.append({s.tobytes() for s in sets})
        assert held[0] & held[1]


def test_planted_passages(spark):
    r = random.Random(3)
    docs, planted = [], {}
    for i in range(300):
        words = prose(i, r.randint(80, 300)).split()
        if i % 3 == 0:
            copied = prose(5000 + i % 7, 60 + i % 7).split()
            at = r.randrange(len(words))
            words[at:at] = copied
            planted.setdefault(i % 7, []).append((i, at, len(copied)))
        words[10:10] = "a line that very many of the documents have in common with others".split()
        docs.append((i, " ".join(words)))
    found = {x.doc_id: x for x in repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert set(found) == {i for members in planted.values() for i, _, _ in members[1:]}
    for members in planted.values():
        for i, at, n in members[1:]:
            at += 13 if at >= 10 else 0
            assert found[i].keep_id == members[0][0]
            assert found[i].last_word - found[i].first_word + 1 >= WORDS
            assert found[i].first_word >= at - 5 and found[i].last_word <= at + n + 18


def test_reworded_paragraph(spark):
    words = prose(1, 400).split()
    other = [w + "x" if i % 60 == 59 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    covered = np.zeros(420, bool)
    for x in repeated_passages(docs).collect():
        assert (x.doc_id, x.keep_id) == (2, 1)
        covered[x.first_word:x.last_word + 1] = True
    assert covered.mean() > 0.6


def test_whole_passages_are_found_despite_a_changed_word(spark):
    docs, planted = [], {}
    for i in range(120):
        n = (51, 60, 200)[i % 3]
        copied = prose(7000 + i, n).split()
        docs.append((i, f"{prose(i, 90)} {' '.join(copied)} {prose(1000 + i, 80)}"))
        if i % 2:
            copied[n // 2] = "changed"
        docs.append((1000 + i, f"{prose(2000 + i, 70)} {' '.join(copied)} {prose(3000 + i, 90)}"))
        planted[1000 + i] = i, 70, 70 + n - 1
    found = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(found) == len(planted)
    for x in found:
        keep, first, last = planted[x.doc_id]
        # Made-up words may go on alike by chance.
        assert x.keep_id == keep and first - 2 <= x.first_word <= first and last <= x.last_word <= last + 2


def test_odd_documents(odd_documents, no_documents):
    found = {(x.doc_id, x.keep_id) for x in repeated_passages(odd_documents).collect()}
    assert found == {(5, 4)}
    assert repeated_passages(no_documents).count() == 0
