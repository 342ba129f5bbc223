"""Components, sampling and groups against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
from conftest import prose
from pyspark.sql import functions as F

from plateflow.llm.components import components
from plateflow.llm.near_dedup import (BUCKETS, _between_blocks, _in_blocks, _joining_links, _signatures, near_duplicates,
                                      shingle_weights, similarity, weighted_samples, weighted_set)


def joined(nodes, links) -> dict:
    """Smallest node of each node's component, by merging sets."""
    group = {n: {n} for n in nodes}
    for u, v in links:
        if group[u] is not group[v]:
            group[u] |= group[v]
            for n in group[v]:
                group[n] = group[u]
    return {n: min(g) for n, g in group.items()}


def test_components(spark):
    r = random.Random(1)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    links = chain + [(r.randrange(300), r.randrange(300)) for _ in range(170)] + [(5, 5), (1003, 1002)]
    got = {x.node: x.component for x in components(spark.createDataFrame(links, "u long, v long")).collect()}
    linked = [(u, v) for u, v in links if u != v]
    assert got == joined({n for p in linked for n in p}, linked)
    assert components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_a_small_graph_stays_in_few_files(spark):
    links = spark.createDataFrame([(i, i + i % 7 + 1) for i in range(0, 4000, 9)], "u long, v long")
    assert len(components(links).inputFiles()) == 1


def test_samples_agree_as_often_as_sets_are_similar():
    r = np.random.default_rng(4)
    agreed = expected = 0.0
    for _ in range(300):
        items = np.unique(r.integers(0, 1 << 63, 60, np.uint64))
        weights = r.integers(1, 4, len(items)).astype(np.float32)
        a, b = (items[:-9], weights[:-9]), (items[6:], weights[6:] + (r.random(len(items) - 6) < 0.1))
        agreed += (weighted_samples(*a) == weighted_samples(*b)).mean()
        expected += similarity(a, b)
    assert abs(agreed - expected) / 300 < 0.02


def test_groups_match_brute_force(spark, odd_documents):
    r = random.Random(8)
    texts = {}
    for family in range(25):
        words = prose(family, r.randint(30, 200)).split()
        for _ in range(r.choice([1, 2, 3, 40 if family == 3 else 4])):
            copy = [("edit" + str(r.random())) if r.random() < 0.015 else w for w in words]
            texts[len(texts)] = "  ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    weights = shingle_weights(docs)
    sets = {i: weighted_set(t, weights) for i, t in texts.items()}
    links = [(i, j) for i, j in itertools.combinations(texts, 2) if similarity(sets[i], sets[j]) >= 0.8]
    got = {x.doc_id: x.group_id for x in near_duplicates(docs).collect()}
    assert got == joined(texts, links)


def test_repeated_lines_in_a_bucket_with_a_dissimilar_leader(spark):
    line = " ".join([prose(1, 10)] * 60)
    texts = {1: prose(2, 300), 2: f"{line} {prose(3, 30)}", 3: f"{line} {prose(4, 30)}"}
    weights = np.ones(BUCKETS, np.float32)
    assert similarity(weighted_set(texts[2], weights), weighted_set(texts[3], weights)) >= 0.8
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    signed = _signatures(docs, spark.sparkContext.broadcast(weights)).withColumn("keys", F.array(F.lit(5).cast("long")))
    members = docs.select(F.lit(5).cast("long").alias("key"), "doc_id", F.col("doc_id").alias("group"))
    for deal in (_in_blocks, _between_blocks):
        found = _joining_links(deal(members), signed.select("doc_id", "keys", "sketch"), docs,
                               spark.sparkContext.broadcast(weights), 0.8).collect()
        assert [(x.u, x.v) for x in found] == [(2, 3)]


def test_a_large_family_gives_few_links(spark):
    """Made-up copies with one changed word each, all in one bucket and each a group of its own:
    nearly all pairs are similar, but only as many links as documents leave the tasks."""
    words, n = prose(5, 120).split(), 1100
    texts = [(i, " ".join(w if j != i % 120 else f"edit{i}" for j, w in enumerate(words))) for i in range(n)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    weights = spark.sparkContext.broadcast(np.ones(BUCKETS, np.float32))
    sketches = (_signatures(docs, weights).withColumn("keys", F.array(F.lit(5).cast("long")))
                .select("doc_id", "keys", "sketch"))
    members = docs.select(F.lit(5).cast("long").alias("key"), "doc_id", F.col("doc_id").alias("group"))
    links = [(x.u, x.v) for x in _joining_links(_in_blocks(members), sketches, docs, weights, 0.8).collect()]
    assert len(links) < n
    group = joined(range(n), links)
    assert len(set(group.values())) <= 3
    placed = spark.createDataFrame([(5, d, g) for d, g in group.items()], "key long, doc_id long, group long")
    more = [(x.u, x.v) for x in _joining_links(_between_blocks(placed), sketches, docs, weights, 0.8).collect()]
    assert len(more) <= 9 and len(set(joined(range(n), links + more).values())) == 1


def test_odd_documents(odd_documents, no_documents):
    got = {x.doc_id: x.group_id for x in near_duplicates(odd_documents).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10}
    assert near_duplicates(no_documents).count() == 0
