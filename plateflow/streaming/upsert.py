"""Upsert of multiplex exports into a results table keyed by plate, location and analyte.

A re-export of a well replaces the earlier row: per key the row with the latest ``loaded_at``
wins, and on equal ``loaded_at`` the greatest value text (NULL lowest). The winner is chosen by
a ``max`` aggregate, which is partial (map-side), so a hot key never gathers its rows in
one place. Merging the same batch again yields the same table.

The target is a plain Parquet table that only grows: a merge appends the arrivals that beat what
their keys hold, and a reader takes the latest row of each key. Nothing is rewritten, so a merge
that failed half-way is simply run again: what it had written already is the same as what the next
run would write. The table is partitioned by ranges of plate ids, and a merge reads only the
ranges its arrivals touch, however many plates the table holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["plate_id", "location", "analyte"]
COLUMNS = ["plate_id", "location", "analyte", "sample", "value", "total_events", "loaded_at"]
SCHEMA = ("plate_id bigint, location string, analyte string, sample string, value string, "
          "total_events int, loaded_at timestamp")
PLATES_PER_PARTITION = 1000


def _version() -> Column:
    """All columns outside the key, in the order that decides which row is later."""
    return F.struct("loaded_at", "value", "sample", "total_events")


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The winning row of every key."""
    won = rows.repartition("plate_id").groupBy(*KEY).agg(F.max(_version()).alias("won"))
    return won.select(*KEY, "won.*").select(*COLUMNS)


def _stored(spark: SparkSession, target: str) -> DataFrame:
    """Every row ever merged, with the range of plates it is stored under."""
    return spark.read.schema(f"{SCHEMA}, plates bigint").parquet(target)


def read_results(spark: SparkSession, target: str) -> DataFrame:
    """The current content of the target table."""
    return latest_per_key(_stored(spark, target))


def upsert_results(spark: SparkSession, target: str, arrivals: DataFrame) -> None:
    """Merge ``arrivals`` into the target, which is created if it does not exist."""
    arriving = arrivals.select(*COLUMNS).withColumn(
        "plates", F.floor(F.col("plate_id") / PLATES_PER_PARTITION).cast("bigint"))
    arriving.limit(0).write.mode("append").partitionBy("plates").parquet(target)
    # One number for each thousand plates that arrive.
    touched = [r[0] for r in arriving.select("plates").distinct().collect()]
    stored = _stored(spark, target).where(F.col("plates").isin(touched))
    both = (stored.withColumn("arrives", F.lit(False))
            .unionByName(arriving.withColumn("arrives", F.lit(True))))
    # Dealt out once, by the ranges that the rows are stored under.
    versions = both.repartition("plates").groupBy("plates", *KEY).agg(
        F.max(F.when(F.col("arrives"), _version())).alias("new"),
        F.max(F.when(~F.col("arrives"), _version())).alias("old"))
    later = versions.where("new is not null and (old is null or new > old)")
    (later.select(*KEY, "plates", "new.*").select(*COLUMNS, "plates")
     .write.mode("append").partitionBy("plates").parquet(target))


def results_merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the multiplex export year by year of ``loaded_at`` into a persistent table."""
    from plateflow.session import state_dir
    from plateflow.sources import tables

    target = state_dir(spark, "results_upsert")
    mx = tables.read_table(spark, tables_dir, "multiplex_results")
    year = F.year(F.col("loaded_at"))
    years = [r[0] for r in mx.select(year.alias("y")).distinct().orderBy("y").collect()]
    for y in years:
        upsert_results(spark, target, mx.where(year == y))
    return read_results(spark, target)


# DuckDB reference SQL: the final target, stated over the raw table.

RESULTS_MERGE_UPSERT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY plate_id, location, analyte
                               ORDER BY loaded_at DESC, value DESC NULLS LAST,
                                        sample DESC NULLS LAST, total_events DESC NULLS LAST) AS rk
  FROM (SELECT DISTINCT plate_id, location, analyte, sample, value, total_events, loaded_at
        FROM multiplex_results))
SELECT plate_id, location, analyte, sample, value, total_events, loaded_at
FROM ranked WHERE rk = 1"""

REFERENCE_SQL = {"results_merge_upsert": RESULTS_MERGE_UPSERT_SQL}
