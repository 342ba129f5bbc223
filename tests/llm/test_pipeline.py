"""Every stage drops what it should from made-up documents and keeps the clean ones."""

from __future__ import annotations

import random

from conftest import DOCUMENTS, prose

import corpus_pipeline


def test_copies_by_text_not_by_id(spark, tmp_path):
    """Made-up rows with null and repeated ids, and columns named like those of the mix."""
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(1, a + " "), (2, a), (2, b), (2, b), (None, c), (None, prose(4, 50)), (None, None), (3, "")]
    docs = (spark.createDataFrame(rows, "doc_id long, text string")
            .selectExpr("doc_id", "text", "'s' as source", "'x' as taken", "'y' as again"))
    kept = corpus_pipeline.drop_copies(spark, docs, str(tmp_path))
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert kept.columns == docs.columns and len(got) == 5
    assert {(1, a + " "), (2, b), (None, c), (None, prose(4, 50))} < set(got)
    mixed = corpus_pipeline.mix_sources(spark, kept, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} == {1, 2, None} and all(r.taken == r["size"] * r.copies > 0 for r in mixed)
    assert corpus_pipeline.drop_copies(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_stages(spark, tmp_path):
    r = random.Random(4)
    docs, labels = [], []
    for i in range(300):
        text = prose(i, 60 + i % 50)
        if toxic := i % 10 == 9:
            text += " grobbel zwackoid you plunkor"  # made-up insults
        docs.append((i, text, "en", "ab"[i % 2], len(text)))
        labels.append((i, int(toxic)))
    item = prose(777, 40)
    docs += [(1000, docs[0][1] + "  ", None, "a", 0), (1001, prose(1, 61) + " more", "en", None, 0),
             (1002, prose(5000, 80) + " " + item + " " + prose(5001, 30), "en", "a", 0), (1003, None, None, None, None)]
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, left = kept.columns, []
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, str(tmp_path))
        left.append({x.doc_id for x in kept.collect()})
        if stage is not corpus_pipeline.mix_sources:
            assert kept.columns == columns
    everything = {d[0] for d in docs}
    clean = everything - {i for i in range(300) if i % 10 == 9}
    assert left[0] == clean
    assert left[1] == clean - {0}  # the copy has more characters
    assert left[2] == left[1] - {1001}
    assert left[3] == left[2] - {1002}
    assert left[4] <= left[3] and len(left[4]) > 100
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(left[4])
