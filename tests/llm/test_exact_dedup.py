"""Equal texts, ties and batches that meet an existing index."""

from __future__ import annotations

import hashlib
import re

from plateflow.llm.exact_dedup import deduplicate
from plateflow.session import state_dir


def expected(rows) -> dict:
    groups: dict = {}
    for r in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r.text or ""), []).append(r)
    out = {}
    for key, members in groups.items():
        keep = min(members, key=lambda r: (-len(r.text or ""), r.doc_id)).doc_id
        for r in members:
            out[r.doc_id] = (keep, len(members), r.doc_id == keep, hashlib.sha256(key.encode()).hexdigest())
    return out


def test_odd_documents(spark, odd_documents, no_documents):
    got = deduplicate(odd_documents, state_dir(spark, "digests"), buckets=4).collect()
    assert len(got) == odd_documents.count()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(odd_documents.collect())
    assert deduplicate(no_documents, state_dir(spark, "digests"), buckets=4).count() == 0


def test_later_batches_meet_the_index(spark):
    index = state_dir(spark, "digests")
    schema = "doc_id long, text string"
    first = spark.createDataFrame([(1, "a b"), (2, "ab"), (3, "c")], schema)
    assert {r.doc_id: r.kept for r in deduplicate(first, index, 4).collect()} == {1: True, 2: False, 3: True}
    later = spark.createDataFrame([(4, "a   b"), (5, "d")], schema)
    for _ in range(2):  # the second time as after a failure: nothing is added twice
        got = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(later, index, 4).collect()}
        assert got == {4: (1, False), 5: (5, True)}
