"""Spark session helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime broadcast of
# small sides and skew-join splitting), Arrow for pandas batches, and
# joins that reuse a partitioning on a prefix of their keys: the assay tables are
# partitioned by plate once, and every later join keyed by plate and more keeps it.
PLATE_JOINS = "spark.sql.requireAllClusterKeysForCoPartition"
RECOMMENDED_CONF = {
    PLATE_JOINS: "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Per-plate stages are CPU-heavy (array sorts, curve fits) on little data; coalescing
    # would pack them into a few large tasks. Size spark.sql.shuffle.partitions instead.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "plateflow", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Without ``shuffle_partitions`` the cluster's own number of partitions stays.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def keep_plate_partitions(spark: SparkSession) -> None:
    """Let joins on plate and more use tables that are partitioned by plate alone.

    Sessions made elsewhere lack this setting; each such join would shuffle every result again.
    """
    spark.conf.set(PLATE_JOINS, "false")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory). Jobs that
    keep state between runs (streams, upserts, quarantine tables) write below it. Only a
    local-mode session without the setting gets a fresh folder of its own; on a cluster the
    setting is required, since a machine-local folder is not shared by the executors.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        value = tempfile.mkdtemp(prefix="plateflow-state-")
        spark.conf.set("spark.checkpoint.dir", value)
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def state_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a stateful job, below the checkpoint folder."""
    import uuid
    return f"{checkpoint_dir(spark)}/{job}/{uuid.uuid4().hex}"
