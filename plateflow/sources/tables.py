"""The assay tables as Spark DataFrames.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``:

* ``assay_plates``      -- one row per workbook file (plate id, path, assay kind, panel, settings)
* ``plate_layouts``     -- layout sheet, one row per plate row with labels ``c1..c12``
* ``plate_reads``       -- reader grids, one row per plate, read and plate row with ``c1..c12``
* ``analysis_results``  -- single-analyte instrument export, one row per exported well
* ``multiplex_results`` -- multiplex instrument export, one row per well and analyte
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.session import keep_plate_partitions

GRID_COLUMNS = [f"c{j}" for j in range(1, 13)]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once (partial dedupe runs map-side before the shuffle)."""
    return df.dropDuplicates()


def plate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows, hash-partitioned by plate.

    Repeats of a row share its plate, so they meet in the partition of their plate and are removed
    there. Every later per-plate join and aggregate (their keys all start with the plate) keeps the
    partitioning too: layouts, readings and results shuffle once each. A plate is at most 96 wells
    (times its analytes), so no partition is dominated by one key.
    """
    keep_plate_partitions(df.sparkSession)
    return distinct_rows(df.repartition("plate_id"))


def nan_to_null(c: Column) -> Column:
    """Instrument NaN becomes NULL so averages and null checks treat it as missing."""
    return F.when(~F.isnan(c), c)


def plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "assay_plates")


def layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plate_rows(read_table(spark, tables_dir, "plate_layouts"))


def reads(spark: SparkSession, tables_dir: str, read: str | list[str] | None = None) -> DataFrame:
    """Distinct reader grid rows, optionally only some reads (pushed into the scan)."""
    df = read_table(spark, tables_dir, "plate_reads")
    if read is not None:
        df = df.where(F.col("read").isin([read] if isinstance(read, str) else list(read)))
    return plate_rows(df)


def analysis_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plate_rows(read_table(spark, tables_dir, "analysis_results"))


def multiplex_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plate_rows(read_table(spark, tables_dir, "multiplex_results"))


def plates_of_assay(spark: SparkSession, tables_dir: str, assay: str) -> DataFrame:
    """Plate ids of one assay kind, for semi-joins that restrict grids to that kind."""
    return plates(spark, tables_dir).where(F.col("assay") == assay).select("plate_id")
