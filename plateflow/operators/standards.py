"""Standards and unknowns of a plate.

Two kinds of plate carry standards:

* dilution-series plates label standards ``S1``..``Sn``; level ``k`` has the nominal
  concentration ``start_conc / standard_dilution^(k-1)`` and replicates are averaged;
* labelled-standard plates name each standard with its own concentration, such as
  ``Standard 3 [25 ng/uL]``; replicates stay separate.

Every well that is not a standard is an unknown, unlabelled wells included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions.labels import (bracket_concentration, is_labelled_standard,
                                        is_series_standard, series_level, standard_name)


def series_concentration(start_conc: F.Column, factor: F.Column, level: F.Column) -> F.Column:
    return F.try_divide(start_conc, F.pow(factor, level - 1))


def dilution_series_levels(config: DataFrame, levels: int = 8) -> DataFrame:
    """Nominal concentration of levels 1..``levels`` for plates with both settings."""
    return (config.where(F.col("start_conc").isNotNull() & F.col("standard_dilution").isNotNull())
            .select("plate_id", F.explode(F.sequence(F.lit(1), F.lit(levels))).alias("level"),
                    "start_conc", "standard_dilution")
            .select("plate_id", "level", F.concat(F.lit("S"), F.col("level").cast("string"))
                    .alias("label"),
                    series_concentration(F.col("start_conc"), F.col("standard_dilution"),
                                         F.col("level")).alias("conc")))


def series_standards(wells: DataFrame, config: DataFrame,
                     keys: Sequence[str] = ("plate_id",)) -> DataFrame:
    """Averaged dilution-series standards, one row per plate and level.

    ``wells`` lists replicate well ids by position joined by `` & ``; ``od`` is the mean
    reading, NULL if any replicate is NULL; ``n`` counts the replicates. ``config`` supplies
    ``start_conc`` and ``standard_dilution`` per plate.
    """
    levels = (wells.where(is_series_standard(F.col("sample")))
              .withColumn("level", series_level(F.col("sample")))
              .groupBy(*keys, "level")
              .agg(F.min("sample").alias("sample"),
                   F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "well"))),
                                            lambda s: s["well"]), " & ").alias("wells"),
                   F.when(F.count("od") == F.count(F.lit(1)), F.avg("od")).alias("od"),
                   F.count(F.lit(1)).alias("n")))
    cfg = config.select("plate_id", "start_conc", "standard_dilution")
    return (levels.join(cfg, "plate_id", "left")
            .withColumn("conc", series_concentration(F.col("start_conc"),
                                                     F.col("standard_dilution"), F.col("level")))
            .select(*keys, "sample", "level", "wells", "od", "conc", "n"))


def series_unknowns(wells: DataFrame) -> DataFrame:
    """Every well that is not a dilution-series standard, NULL and junk labels included."""
    return wells.where(~is_series_standard(F.col("sample")))


def series_level_counts(layout_cells: DataFrame) -> DataFrame:
    """Distinct ``S<digits>`` labels per plate (replicates once; ``s1`` is not one); 0 if none."""
    return (layout_cells.groupBy("plate_id")
            .agg(F.count_distinct(F.when(is_series_standard(F.col("label")), F.col("label")))
                 .alias("levels")))


def labelled_standards(wells: DataFrame, require_name: bool = True) -> DataFrame:
    """Wells whose label names a standard with its concentration, replicates separate.

    Adds ``standard`` (``Standard 10`` keeps both digits) and ``concentration`` (the leading
    number inside the first brackets, whatever the unit). Rows missing the concentration or
    the reading are dropped, and so are rows without a standard name when ``require_name``.
    """
    out = (wells.where(is_labelled_standard(F.col("sample")))
           .withColumn("standard", standard_name(F.col("sample")))
           .withColumn("concentration", bracket_concentration(F.col("sample")))
           .where(F.col("concentration").isNotNull() & F.col("od").isNotNull()))
    return out.where(F.col("standard").isNotNull()) if require_name else out


def labelled_unknowns(wells: DataFrame) -> DataFrame:
    """Wells whose label does not name a standard; a NULL label counts as an unknown."""
    return wells.where(~is_labelled_standard(F.col("sample")))
