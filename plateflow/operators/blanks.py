"""Blank correction: subtract each plate's mean blank reading from its wells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions.labels import is_blank


def blank_means(wells: DataFrame, keys: Sequence[str] = ("plate_id", "read"),
                label: str = "sample", value: str = "od") -> DataFrame:
    """Per group with at least one blank well: ``n_blanks`` and ``blank``, the mean reading.

    ``blank`` is NULL when any blank reading is NULL. The aggregate is partial (map-side), so
    only one small row per plate and partition crosses the shuffle.
    """
    return (wells.where(is_blank(F.col(label)))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_blanks"),
                 F.when(F.count(value) == F.count(F.lit(1)), F.avg(value)).alias("blank")))


def correct_blanks(wells: DataFrame, keys: Sequence[str] = ("plate_id", "read"),
                   label: str = "sample", value: str = "od") -> DataFrame:
    """Subtract the group's blank from every well and drop the blank wells.

    Negative results are kept. A group without a usable blank gets NULL readings. Adding a
    constant to every well of a plate leaves the output unchanged.
    """
    means = blank_means(wells, keys, label, value).select(*keys, "blank")
    return (wells.where(~is_blank(F.col(label)))
            .join(means, list(keys), "left")
            .withColumn(value, F.col(value) - F.col("blank"))
            .drop("blank"))
