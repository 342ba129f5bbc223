"""Targets, rounding and repeatability of the mix."""

from __future__ import annotations

import random

import pytest

from plateflow.llm.mixing import mix


def documents(spark, n: int = 3000):
    r = random.Random(5)
    return spark.createDataFrame(
        [(i, "w " * r.randint(1, 60), r.choice(["a", "a", "a", "b", "c", None])) for i in range(n)],
        "doc_id long, text string, source string")


def water_level(sizes: list[int], most: float = 3.0) -> list[float]:
    """Share by weight, cap, and share the excess again until nothing is above its cap."""
    weights = [(1, 2, 3)[i % 3] for i in range(len(sizes))]
    capped: dict[int, float] = {}
    while True:
        left = sum(sizes) - sum(capped.values())
        open_ = [i for i in range(len(sizes)) if i not in capped]
        share = {i: left * weights[i] / sum(weights[j] for j in open_) for i in open_}
        over = {i: most * sizes[i] for i in open_ if share[i] > most * sizes[i]}
        if not over:
            return [capped.get(i, share.get(i)) for i in range(len(sizes))]
        capped |= over


def test_sources_meet_their_targets(spark):
    rows = mix(documents(spark)).collect()
    sources = sorted({r.source for r in rows}, key=lambda s: (s is None, s or ""))
    sizes = [sum(r["size"] for r in rows if r.source == s) for s in sources]
    for s, size, target in zip(sources, sizes, water_level(sizes)):
        own = [r for r in rows if r.source == s]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 4
    assert all(0 <= r.copies <= 3 and r.taken == r.copies * r["size"] for r in rows)
    assert len(rows) == 3000


def test_one_very_long_document_does_not_spoil_the_target(spark):
    """Short documents make up for what rounding a long one adds or lacks."""
    docs = spark.createDataFrame(
        [(i, "w " * n, s) for s, first in (("a", 0), ("b", 1000), ("c", 2000))
         for i, n in enumerate([20000, 3000] + [1 + k % 40 for k in range(900)], first)],
        "doc_id long, text string, source string")
    taken, target = {}, {}
    for r in mix(docs).collect():
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 4 for s in target)


def test_small_sources_stop_at_the_cap(spark):
    docs = spark.createDataFrame([(1, "w " * 900, "a"), (2, "w " * 10, "b"), (3, "w", "c"), (4, None, "d")],
                                 "doc_id long, text string, source string")
    got = {r.doc_id: (r.target, r.taken) for r in mix(docs).collect()}
    assert got[2] == (30.0, 30) and got[3] == (3.0, 3) and got[4] == (0.0, 0)
    assert got[1][0] == pytest.approx(911 - 33)


def test_reruns_agree_however_the_rows_are_dealt(spark):
    first = sorted(mix(documents(spark)).select("doc_id", "copies").collect())
    assert first == sorted(mix(documents(spark).repartition(7)).select("doc_id", "copies").collect())


def test_odd_documents(odd_documents, no_documents):
    rows = mix(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.taken == 0 for r in rows if r.doc_id in (1, 2, 3))
    assert mix(no_documents).count() == 0


def test_the_plan_of_the_mix_stays_small(spark):
    """Many strata of document sizes share one join for the documents that need no draw."""
    docs = spark.createDataFrame([(i, "w " * 8 ** (i % 5), "ab"[i % 2]) for i in range(40)],
                                 "doc_id long, text string, source string")
    plan = mix(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") <= 3
