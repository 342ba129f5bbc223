"""The tree of shared beginnings of conversations.

Training on conversations that begin alike repeats the same turns; the tree shows where, and how
many words one shared computation of each beginning saves. It is built from whole sequences:

1. Each conversation becomes a row for every depth, named by a 128-bit hash of its turns so far.
2. Identical conversations collapse into one sequence with a weight and a list of those that end
   there. A sequence that no other one continues is a leaf, found by an anti-join with all proper
   beginnings.
3. The beginnings of the weighted sequences are summed to nodes. A node belongs to the sequence of
   its smallest conversation, so a subtree is summed along sequences, without walking the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.llm import tables

#: A beginning: its number of turns and two hashes of them.
NODE = ["depth", "a", "b"]


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b, words, last``: one row for each conversation and number of turns,
    from none; ``words`` counts those of the last turn, ``last`` marks the whole conversation."""
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("said"))
            .unionByName(conversations.select("conv_id").distinct().withColumn("said", F.lit(False)),
                         allowMissingColumns=True))
    order = Window.partitionBy("conv_id").orderBy("said", F.asc_nulls_first("turn"), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
            .withColumn("a", F.bit_xor(F.xxhash64("depth", "role", "text")).over(so_far))
            .withColumn("b", F.bit_xor(F.xxhash64(F.lit("b"), "text", "role", "depth")).over(so_far))
            .select("conv_id", *NODE, F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
                    F.lead("conv_id").over(order).isNull().alias("last")))


def _end_digests(ends: DataFrame) -> DataFrame:
    """``depth, a, b, ends_sha256``: the digest of the ids that end at each node, in order and
    joined by commas. Ids pass one after another, so a list of any length needs no memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, conv in zip(*(batch.column(c).to_pylist() for c in (*NODE, "conv_id"))):
                if key == node:
                    digest.update(b",%d" % conv)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(b"%d" % conv)
            yield rows(done)
        if node:
            yield rows([(*node, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * 4
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
            [*NODE, "ends_sha256"])

    return (ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(run, "depth long, a long, b long, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the one without turns.

    ``turns`` holds ``conv_id, turn, role, text``. A conversation is ordered by ``turn``, null
    first, and turns of the same number by role and text; a null role or text counts as empty and
    a repeated row as one more turn. ``conversations`` may name all ``conv_id``, those without
    turns included. Without any conversation the tree is empty.

    Returns ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words of repeated turns in
    the subtree) and ``ends_sha256`` (a digest of the conversations that end there).
    """
    paths = tables.keep_table(beginnings(turns, turns if conversations is None else conversations),
                              "conversation_tree")
    ends = paths.where("last")
    sequences = tables.keep_table(ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"),
                                                          F.count("*").alias("weight")), "conversation_tree")
    leaves = sequences.join(paths.where("not last").select(*NODE).distinct(), NODE, "left_anti")
    weighted = sequences.select("conv_id", "weight").join(
        leaves.select("conv_id", F.lit(1).alias("leaf")), "conv_id", "left")
    prefixes = tables.keep_table(paths.drop("last").join(weighted, "conv_id"), "conversation_tree")
    nodes = tables.keep_table(prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves")), "conversation_tree")

    # Each node is one row of the sequence that it belongs to; deeper rows come first here.
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    own = nodes.select("conv_id", "depth", (F.col("n_convs") - 1).alias("repeats"))
    placed = tables.keep_table(
        prefixes.select("conv_id", *NODE, "words").join(own, ["conv_id", "depth"], "left")
        .select("conv_id", *NODE, F.col("repeats").isNotNull().alias("own"),
                F.sum(F.coalesce(F.col("repeats") * F.col("words"), F.lit(0))).over(upwards).alias("saved"),
                F.lag(F.col("repeats").isNotNull()).over(upwards).alias("child"),
                F.lead("a").over(upwards).alias("parent_a"), F.lead("b").over(upwards).alias("parent_b"),
                F.lead(F.col("repeats").isNull()).over(upwards).alias("branches")), "conversation_tree")
    sums = placed.groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens"),
                                     F.count_if("child").alias("n_children"))
    parents = (placed.where("own and branches")
               .select("conv_id", "depth", F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
               .join(nodes.select((F.col("depth") + 1).alias("depth"), "a", "b",
                                  F.col("conv_id").alias("parent")), NODE)
               .select("conv_id", "depth", "parent"))
    return (nodes.join(sums, NODE).join(_end_digests(ends), NODE, "left").join(parents, ["conv_id", "depth"], "left")
            .select("conv_id", "depth",
                    F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
