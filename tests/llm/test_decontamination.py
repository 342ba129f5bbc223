"""Planted benchmark items, whole and reworded, are found; clean documents are not."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
from conftest import prose

from plateflow.llm import decontamination
from plateflow.llm.decontamination import (DIMENSIONS, TERMS, Items, all_numbers, common_words, find_benchmark,
                                           word_numbers)


def test_common_words_against_brute_force():
    r = random.Random(2)
    for _ in range(200):
        a, b = ([r.randrange(4) for _ in range(r.randrange(8))] for _ in range(2))

        def within(part, whole):
            rest = iter(whole)
            return all(x in rest for x in part)

        longest = max(n for n in range(len(a) + 1) if any(within(p, b) for p in itertools.combinations(a, n)))
        assert common_words(np.array(a, int), np.array(b, int)) == longest


def test_words_are_numbered_together(monkeypatch):
    texts = ["", " \n ", "The cat, the CAT. x y ", "a . b - c", "don't “The” straße\u2003世界 \x00", "+ = ... 1.2"] * 3
    expected = [word_numbers(t).tolist() for t in texts]
    assert [n[n > 0].tolist() for n in all_numbers(pa.array(texts))] == expected
    assert [n.tolist().count(0) for n in all_numbers(pa.array(texts))] == [0, 0, 0, 2, 1, 1] * 3

    def one_by_one(word):
        raise AssertionError(word)

    monkeypatch.setattr(decontamination, "_NUMBERS", decontamination.Remembered(one_by_one))
    assert len(next(all_numbers(pa.array(["Plain words, numbered (all) together."])))) == 5


def test_planted_items(spark):
    r = random.Random(6)
    items = [(i, prose(900 + i, r.randint(16, 70)) + ".") for i in range(40)]
    docs, planted = [], set()
    for i in range(500):
        words = prose(i, r.randint(60, 400)).split()
        if i % 10 == 0:
            item_id, text = items[i // 10 % 40]
            copy = [w for w in text.split() if i % 20 or r.random() > 0.1]  # every other one reworded
            at = r.randrange(len(words))
            words[at:at] = copy
            planted.add((i, item_id))
        docs.append((i, " ".join(words)))
    found = find_benchmark(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(x.doc_id, x.item_id) for x in found} == planted


def test_case_and_punctuation_do_not_count(spark):
    item = prose(1, 32) + "."
    loud = " ".join(f"{w}!! --" for w in item.upper().split())
    docs = [(1, f"{prose(2, 60)} {item.upper()} {prose(3, 60)}"), (2, f"{prose(4, 60)} {loud} {prose(5, 60)}"),
            (3, prose(6, 200).upper())]
    docs += [(i, prose(3000 + i, 300)) for i in range(10, 110)]
    found = find_benchmark(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {(x.doc_id, x.item_id, x.common) for x in found} == {(1, 7, 1.0), (2, 7, 1.0)}


def test_copies_with_seven_tenths_of_the_words(spark):
    items = [(n, prose(n, n) + ".") for n in (47, 60, 132, 360, 804)]
    docs = [(i, prose(3000 + i, 300)) for i in range(100)]
    for n, text in items:
        words = text.split()
        dropped = [w for i, w in enumerate(words) if i % 10 < 7]
        replaced = [w if i % 10 < 7 else f"other{i}" for i, w in enumerate(words)]
        for i, copy in enumerate((dropped, replaced)):
            docs.append((1000 * (i + 1) + n, f"{prose(5000 + n, 75)} {' '.join(copy)} {prose(6000 + n, 90)}"))
    found = find_benchmark(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(x.doc_id, x.item_id) for x in found} == {(1000 * i + n, n) for n, _ in items for i in (1, 2)}


def test_a_window_ends_at_the_last_word():
    vectors = np.random.default_rng(1).standard_normal((DIMENSIONS, TERMS)).astype(np.float32)
    item = prose(1, 128)
    words = np.concatenate([word_numbers(prose(2, 20)), word_numbers(item)])
    found = [(int(f), float(c)) for _, _, first, _, cosine in Items([(1, item)], vectors).candidates(words)
             for f, c in zip(first, cosine)]
    assert max(found)[0] == 20 and max(found)[1] > 0.999


def test_odd_documents(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, None), (2, ""), (3, prose(3, 90)), (4, "one"), (4, prose(2, 80))],
                                  "item_id long, text string")
    found = find_benchmark(odd_documents, items).collect()
    assert {(x.doc_id, x.item_id) for x in found} == {(4, 4), (5, 4), (6, 3)}
    assert find_benchmark(no_documents, items).count() == 0
    assert find_benchmark(odd_documents, items.where("item_id > 9")).count() == 0
