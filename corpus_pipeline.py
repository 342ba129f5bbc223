"""From raw documents to a training mix: toxicity, exact and near copies, benchmark passages,
source weights.

Each stage takes ``(spark, docs, sf_dir)``: the documents its predecessor kept, and the folder of
the other tables. Between stages the documents are written as Parquet and read back, so a run
that loses executors repeats one stage at most.

Each row is judged by its own text, also where its ``doc_id`` is null or repeated; of rows equal in
id and text one stays. Null texts count as empty, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import decontamination, exact_dedup, mixing, near_dedup, tables, toxicity
from plateflow.session import state_dir
from plateflow.sources.tables import read_table


#: The column that keeps a document's own id while a stage decides.
GIVEN = "given doc_id"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ids that tell texts apart: rows whose ``doc_id`` is null or repeated get one from
    a hash of id and text, so only rows that agree in both share it. ``GIVEN`` keeps the old id."""
    again = tables.keep_table(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
                              .select(F.col("doc_id").alias(GIVEN), F.lit(True).alias("again")), "pipeline")
    renamed = docs.withColumnRenamed("doc_id", GIVEN)
    own = -F.shiftrightunsigned(F.xxhash64(f"d.{GIVEN}", "d.text"), 2) - 1
    return (renamed.alias("d").join(again.alias("r"), F.col(f"d.{GIVEN}").eqNullSafe(F.col(f"r.{GIVEN}")), "left")
            .select("d.*", F.when(F.col("r.again"), own).otherwise(F.col(f"d.{GIVEN}")).alias("doc_id")))


def _without(docs: DataFrame, find: Callable[[DataFrame], DataFrame], once: bool = False) -> DataFrame:
    """``docs`` without the documents that ``find`` names; ``once`` keeps one of equal rows."""
    rows = _numbered(docs)
    if once:
        changed = ~F.col("doc_id").eqNullSafe(F.col(GIVEN))
        rows = rows.where(~changed).unionByName(rows.where(changed).dropDuplicates(["doc_id"]))
    kept = rows.join(find(rows.drop(GIVEN)).select("doc_id").distinct(), "doc_id", "left_anti")
    return kept.drop("doc_id").withColumnRenamed(GIVEN, "doc_id").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return _without(docs, lambda rows: exact_dedup.deduplicate(rows, state_dir(spark, "digest_index"))
                    .where("not kept"), once=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, lambda rows: near_dedup.near_duplicates(rows).where("doc_id != group_id"), once=True)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return _without(docs, lambda rows: decontamination.find_benchmark(rows, read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with how often (``copies``) and how many words
    (``taken``) beside the size and target of their source. Columns of these names in ``docs``
    give way to the mix's own."""
    new = ["size", "source_size", "target", "copies", "taken"]
    rows = _numbered(docs).drop(*new)
    taken = mixing.mix(rows).where("copies > 0").select("doc_id", *new).dropDuplicates(["doc_id"])
    return (rows.join(taken, "doc_id").drop("doc_id").withColumnRenamed(GIVEN, "doc_id")
            .select(*[c for c in docs.columns if c not in new], *new))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = tables.keep_table(stage(spark, docs, sf_dir), "pipeline")
    return docs
