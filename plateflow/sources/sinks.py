"""Writers: one CSV per workbook or plate, and quarantine tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def write_per_group(df: DataFrame, out_dir: str, group: Sequence[str], sort: Sequence[str] = (),
                    null_value: str = "", mode: str = "overwrite") -> None:
    """Write one CSV per value of the ``group`` columns (folders ``<column>=<value>/``, one file each).

    Rows are hash-partitioned on the group, so each group's rows land in one task and one
    file, sorted within it; a group is one workbook or plate, so its size is bounded. NULL is
    written as ``null_value``; quotes are escaped by doubling and spaces are kept. Tasks move their
    own files into place: one by one at the end, the files of many plates would take hours.
    """
    ordered = [F.col(c).asc_nulls_last() for c in sort]
    (df.repartition(*group).sortWithinPartitions(*group, *ordered)
     .write.mode(mode).partitionBy(*group)
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .option("header", True).option("escape", '"').option("nullValue", null_value)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(out_dir))


def with_row_numbers(df: DataFrame, group: str, order: Sequence[str], name: str = "row") -> DataFrame:
    """Number rows from 1 within each group (a plate), in the given order."""
    w = Window.partitionBy(group).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn(name, F.row_number().over(w))


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table (used for clean and quarantine outputs)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back: later writers and readers share one
    computation, and the lineage is cut at a folder every executor can reach."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
