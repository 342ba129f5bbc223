"""Table loaders shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.files import file_name, is_lock_file
from plateflow.operators.blanks import correct_blanks
from plateflow.operators.grids import join_grids
from plateflow.operators.standards import series_standards, series_unknowns
from plateflow.sources import tables


def plate_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-plate settings: kind, file, run time and dilution settings."""
    return tables.plates(spark, tables_dir).select(
        "plate_id", "file_path", file_name(F.col("file_path")).alias("file_name"), "assay",
        "panel", "run_at", "start_conc", "standard_dilution", "sample_dilution")


def workbooks(spark: SparkSession, tables_dir: str, assay: str | None = None) -> DataFrame:
    """Plates a directory job processes: lock files (``~`` in the name) are skipped."""
    cfg = plate_config(spark, tables_dir).where(~is_lock_file(F.col("file_path")))
    return cfg if assay is None else cfg.where(F.col("assay") == assay)


def plate_wells(spark: SparkSession, tables_dir: str, read: str | list[str] | None = None,
                assay: str | None = None, how: str = "reads") -> DataFrame:
    """Layout labels joined to readings: ``plate_id, read, pos, well, row, col, sample, od``.

    ``read`` and ``assay`` restrict the plates before the join, so the scan reads only the
    wanted reads and the shuffle carries only the wanted plates.
    """
    lay = tables.layouts(spark, tables_dir)
    rd = tables.reads(spark, tables_dir, read)
    if assay is not None:
        kind = tables.plates_of_assay(spark, tables_dir, assay)
        lay = lay.join(kind, "plate_id", "left_semi")
        rd = rd.join(kind, "plate_id", "left_semi")
    return join_grids(lay, rd, how)


def singleplex_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank-corrected OD wells of singleplex plates (blank wells dropped)."""
    w = plate_wells(spark, tables_dir, read="OD", assay="singleplex")
    return correct_blanks(w, ("plate_id", "read"))


def singleplex_standards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Averaged dilution-series standards of singleplex plates, one row per level."""
    return series_standards(singleplex_corrected(spark, tables_dir),
                            plate_config(spark, tables_dir))


def singleplex_unknowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_unknowns(singleplex_corrected(spark, tables_dir))
