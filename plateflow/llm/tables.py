"""Reading the corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.session import state_dir
from plateflow.sources.sinks import materialize
from plateflow.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``$TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, with null texts as empty ones."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def keep_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the cluster's checkpoint folder and read it back.

    Later steps share one computation, and an executor lost later costs no recomputation.
    """
    return materialize(df, state_dir(df.sparkSession, job))


def bounded_sample(ids: DataFrame, rows: int, seed: int = 0) -> DataFrame:
    """At most ``rows`` rows of ``ids``, those whose ``doc_id`` hashes lowest: the same ones
    however the table is dealt, and few enough to broadcast."""
    return F.broadcast(keep_table(
        ids.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(rows), "sample"))
