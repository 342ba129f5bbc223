"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by the SHA-256 of the normalised text. A new
batch is reduced to one row for each digest, anti-joined with the index bucket by bucket (the
index is never shuffled), and the digests not seen before are appended. A batch that is run
again after a failure finds its own digests in the index and appends nothing twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import tables
from plateflow.session import state_dir

SPACE = r"[\x20\x09-\x0D]"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, n_points``: two texts are equal if they differ in ASCII white
    space only; null counts as empty."""
    return tables.texts(docs).select(
        "doc_id",
        F.sha2(F.regexp_replace("text", SPACE, ""), 256).alias("text_sha256"),
        F.length("text").cast("long").alias("n_points"))


def open_index(spark: SparkSession, path: str, buckets: int = 64) -> str:
    """The name of the index table at ``path``, which is created if it is not there.

    ``buckets`` is fixed when an index is made; choose it so that a bucket stays at a few
    hundred MB.
    """
    name = "text_digests_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} (text_sha256 STRING, keep_id BIGINT)
        USING parquet
        CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {int(buckets)} BUCKETS
        LOCATION '{path}'""")
    return name


def deduplicate(docs: DataFrame, index_path: str, buckets: int = 64) -> DataFrame:
    """Which documents stay: ``doc_id, keep_id, group_size, kept, text_sha256``, one row for
    each row of ``docs``; texts new to the index are added to it.

    Of equal texts the one with the most code points before normalising stays, then the
    smallest ``doc_id``. A text that was in the index before keeps the document noted there.
    ``group_size`` counts the equal texts of this batch.
    """
    spark = docs.sparkSession
    digests = tables.keep_table(text_digests(docs), "exact_dedup")
    # One row for each digest, combined before the shuffle: copies of one text never meet.
    groups = digests.groupBy("text_sha256").agg(
        F.count("*").alias("group_size"),
        F.max_by("doc_id", F.struct(F.col("n_points"), -F.col("doc_id"))).alias("own_id"))
    groups = tables.keep_table(groups, "exact_dedup")

    index = open_index(spark, index_path, buckets)
    new = groups.join(spark.table(index), "text_sha256", "left_anti")
    (new.select("text_sha256", F.col("own_id").alias("keep_id"))
     .repartition(buckets, "text_sha256").write.insertInto(index))
    keepers = tables.keep_table(groups.join(spark.table(index), "text_sha256")
                                .select("text_sha256", "keep_id", "group_size"), "exact_dedup")
    # Both sides are plain tables here, so a digest with very many copies can be split.
    return digests.join(keepers, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate all documents against an index that starts empty."""
    return deduplicate(tables.documents(spark, tables_dir), state_dir(spark, "digest_index"))
