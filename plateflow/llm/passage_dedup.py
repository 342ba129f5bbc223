"""Passages that several documents share, wherever they stand in a text.

Copied passages begin and end in the middle of lines, so paragraphs are cut by content: around
places where the hash of five words is lowest among its neighbours, which fall on the same
words in every copy. Every copied run of 25 words holds a whole paragraph, and so does every
passage of more than 50 words whose copy has a similarity of 0.8, since few changed words leave
a run of that length.

Equal paragraphs are matched with their first occurrence. Each match is then extended word by
word to both sides, past changed words as long as the shingles of the whole stay similar, and
the spans are joined to passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.llm import tables
from plateflow.llm.arrays import sum_over_tasks
from plateflow.llm.words import mixed, shingles, word_hashes

#: Least words of a passage, and the words of a shingle.
WORDS, SHINGLE = 20, 5
#: A run of 25 words has 14 places for twelve words, and one of them is the lowest of its
#: neighbours. Seven more words fit into the run before or after those twelve.
REACH, PARAGRAPH, SHIFT = 14, 19, 7
#: Words to each side of a match that are compared. Longer copied runs hold matches themselves.
AROUND = 100
#: Bits of the filter that spares documents without matches the shuffle.
BITS = 1 << 22


def paragraphs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First words of the paragraphs, and a hash of the words of each."""
    items = shingles(word_hashes(text), SHINGLE)
    size = PARAGRAPH - SHINGLE + 1
    if len(items) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lowest = np.lib.stride_tricks.sliding_window_view(items, REACH).argmin(1)
    starts = np.unique(lowest + np.arange(len(lowest)))
    starts = np.union1d(starts, starts - SHIFT)
    starts = starts[(starts >= 0) & (starts + size <= len(items))]
    content = np.zeros(len(starts), np.uint64)
    for i in (0, SHINGLE, 2 * SHINGLE, size - 1):
        content = mixed(content ^ items[starts + i])
    return starts, content


def _cut(docs: DataFrame) -> DataFrame:
    """``content, doc_id, first_word`` of each paragraph."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for at in range(0, len(ids), 1000):
                found = [paragraphs(t.as_py()) for t in batch.column("text").slice(at, 1000)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([c for _, c in found]).astype(np.int64)),
                     pa.array(np.repeat(ids[at:at + 1000], [len(s) for s, _ in found]), pa.int64()),
                     pa.array(np.concatenate([s for s, _ in found]).astype(np.int32))],
                    ["content", "doc_id", "first_word"])

    return docs.mapInArrow(run, "content long, doc_id long, first_word int")


def _surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``doc_id, first_word, last_word, before, after``: the words around each of ``places``
    (``doc_id, first_word, last_word``), nearest first. A filter of fixed size drops most other
    documents before the join."""
    def mark(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        held = np.zeros(BITS // 8, np.uint8)
        for batch in batches:
            bit = mixed(batch.column("doc_id").to_numpy().astype(np.uint64)) % np.uint64(BITS)
            np.bitwise_or.at(held, (bit // 8).astype(np.int64), (1 << (bit % 8)).astype(np.uint8))
        return np.unpackbits(held, bitorder="little")

    listed = docs.sparkSession.sparkContext.broadcast(
        np.packbits(sum_over_tasks(places.select("doc_id"), mark, BITS, "int32") > 0, bitorder="little"))

    def may_hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = mixed(batch.column("doc_id").to_numpy().astype(np.uint64)) % np.uint64(BITS)
            held = listed.value[(bit // 8).astype(np.int64)] >> (bit % 8).astype(np.uint8) & 1
            yield batch.filter(pa.array(held.astype(bool)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                         batch.column("wanted").to_pylist()):
                words = word_hashes(text.as_py()).astype(np.uint32)
                for place in wanted:
                    first, last = place["first_word"], place["last_word"]
                    rows.append((doc, first, last, words[max(0, first - AROUND):first][::-1].tobytes(),
                                 words[last + 1:last + 1 + AROUND].tobytes()))
            columns = list(zip(*rows)) or [()] * 5
            types = pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "first_word", "last_word", "before", "after"])

    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "last_word")).alias("wanted"))
    return (docs.mapInArrow(may_hold, "doc_id long, text string").join(wanted, "doc_id")
            .select("doc_id", "text", "wanted")
            .mapInArrow(cut, "doc_id long, first_word int, last_word int, before binary, after binary"))


def extended(a: list[int], b: list[int], words: int, same: int, threshold: float) -> tuple[int, int]:
    """How many words of ``a`` continue a match with ``b``, and the shingles then in common.

    The match has ``words`` words and ``same`` common shingles so far. A word may be changed,
    added or left out where five equal words follow, as long as the Jaccard similarity of the
    shingles up to the end of an equal run reaches the threshold.
    """
    i = j = lost = 0
    best = 0, same
    while True:
        start = i
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j = i + 1, j + 1
        same += i - start - lost
        lost = SHINGLE - 1
        if same >= threshold * (2 * (words + i - SHINGLE + 1) - same):
            best = i, same
        for x, y in ((i + 1, j + 1), (i, j + 1), (i + 1, j)):
            if len(a) >= x + SHINGLE and a[x:x + SHINGLE] == b[y:y + SHINGLE]:
                i, j = x, y
                break
        else:
            return best


def _extend(matches: DataFrame, threshold: float) -> DataFrame:
    """``matches`` with the words around both places, as spans to the ends of the copied text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, last, keep = (batch.column(c).to_numpy().copy() for c in ("first_word", "last_word", "keep_word"))
            sides = [[np.frombuffer(w, np.uint32).tolist() for w in batch.column(c).to_pylist()]
                     for c in ("after", "keep_after", "before", "keep_before")]
            for i, (after, keep_after, before, keep_before) in enumerate(zip(*sides)):
                words = int(last[i] - first[i]) + 1
                more, same = extended(after, keep_after, words, words - SHINGLE + 1, threshold)
                less, _ = extended(before, keep_before, words + more, same, threshold)
                first[i], last[i], keep[i] = first[i] - less, last[i] + more, max(0, keep[i] - less)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(first), pa.array(last), batch.column("keep_id"), pa.array(keep)],
                ["doc_id", "first_word", "last_word", "keep_id", "keep_word"])

    return matches.mapInArrow(run, "doc_id long, first_word int, last_word int, keep_id long, keep_word int")


def _joined(spans: DataFrame, *same: str) -> DataFrame:
    """Spans of a document, and of equal columns ``same``, that overlap or touch, as one."""
    order = Window.partitionBy("doc_id", *same).orderBy("first_word", "last_word")
    reached = F.max("last_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_word") > reached + 1, F.lit(True)).cast("int")
    return (spans.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(order))
            .groupBy("doc_id", *same, "passage")
            .agg(F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"),
                 F.min(F.struct("keep_id", "keep_word")).alias("keep"))
            .select("doc_id", "first_word", "last_word", "keep.keep_id", "keep.keep_word"))


def repeated_passages(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, first_word, last_word, keep_id, keep_word``: every passage to remove, by word
    position, and the earliest place that keeps a part of it.

    The first occurrence is the one in the document of smallest ``doc_id``. Passages repeated
    within one document only are left alone, as are texts of fewer than 20 words and rows
    without ``doc_id``. Rows that repeat a ``doc_id`` and text count once.
    """
    docs = tables.texts(docs).where("doc_id is not null")
    found = tables.keep_table(_cut(docs), "passages")
    first = (found.groupBy("content").agg(F.min(F.struct("doc_id", "first_word")).alias("keep"),
                                          F.max("doc_id").alias("last"))
             .where("keep.doc_id != last")
             .select("content", F.col("keep.doc_id").alias("keep_id"), F.col("keep.first_word").alias("keep_word")))
    matches = (found.join(first, "content").where("doc_id != keep_id")
               .select("doc_id", "first_word", (F.col("first_word") + PARAGRAPH - 1).alias("last_word"), "keep_id",
                       "keep_word", (F.col("first_word") - F.col("keep_word")).alias("shift")))
    # Matches of one copied run lie at the same distance from the kept one.
    runs = tables.keep_table(
        _joined(matches.withColumn("source", F.col("keep_id")), "source", "shift"), "passages")

    kept = runs.select(F.col("keep_id").alias("doc_id"), F.col("keep_word").alias("first_word"),
                       (F.col("keep_word") + F.col("last_word") - F.col("first_word")).alias("last_word"))
    places = tables.keep_table(runs.select("doc_id", "first_word", "last_word").union(kept).distinct(), "passages")
    around = tables.keep_table(_surroundings(docs, places).dropDuplicates(["doc_id", "first_word", "last_word"]),
                               "passages")
    other = around.select(F.col("doc_id").alias("keep_id"), F.col("first_word").alias("keep_word"),
                          (F.col("last_word") - F.col("first_word")).alias("more"),
                          F.col("before").alias("keep_before"), F.col("after").alias("keep_after"))
    spans = _extend(runs.join(around, ["doc_id", "first_word", "last_word"])
                    .withColumn("more", F.col("last_word") - F.col("first_word"))
                    .join(other, ["keep_id", "keep_word", "more"]), threshold)
    return _joined(spans).where(F.col("last_word") - F.col("first_word") + 1 >= WORDS)


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(tables.documents(spark, tables_dir))
