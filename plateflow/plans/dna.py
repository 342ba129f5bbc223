"""Labelled-standard plates (DNA quantification): straight-line calibration per read.

Standards name their own concentration (``Standard 3 [25 ng/uL]``); each read of a plate is
calibrated on its own, and the TOP and BOTTOM reads of a dual-read plate are then averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators import linear, loess
from plateflow.operators.grids import join_grids
from plateflow.operators.standards import labelled_standards as _labelled_standards
from plateflow.operators.standards import labelled_unknowns as _labelled_unknowns
from plateflow.plans import sqlparts as Q
from plateflow.plans.common import plate_wells
from plateflow.session import state_dir
from plateflow.sources import sinks, tables

KEYS = ("plate_id", "read")
DUAL_READS = ["TOP", "BOTTOM"]


def _fit_points(spark: SparkSession, tables_dir: str, read=None) -> DataFrame:
    """Standards used by the line fit: a concentration and a reading, name optional."""
    return _labelled_standards(plate_wells(spark, tables_dir, read=read), require_name=False)


def labelled_standards(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _labelled_standards(plate_wells(spark, tables_dir), require_name=True)
    return out.select("plate_id", "read", "pos", "standard", "concentration", "od")


def labelled_unknowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well without a labelled standard, for each read of the plates that have readings.

    A well that a read lacks has no ``od``, and one that the layout lacks no ``sample``.
    """
    wells = join_grids(tables.layouts(spark, tables_dir), tables.reads(spark, tables_dir), "full", every_read=True)
    return _labelled_unknowns(wells.where(F.col("read").isNotNull())).select(
        "plate_id", "read", "pos", "sample", "od")


def linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of concentration on reading per plate and read, replicates unaveraged."""
    return linear.fit_linear(_fit_points(spark, tables_dir), KEYS).select(
        "plate_id", "read", "slope", "intercept", "n")


def _quantified(spark: SparkSession, tables_dir: str, read=None) -> DataFrame:
    return quantify_wells(plate_wells(spark, tables_dir, read=read))


def quantify_wells(wells: DataFrame) -> DataFrame:
    """Concentrations of all unknown wells by their plate and read's own calibration line."""
    models = linear.fit_linear(_labelled_standards(wells, require_name=False), KEYS)
    return linear.predict_linear(models, _labelled_unknowns(wells), KEYS)


def linear_quantify(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quantified(spark, tables_dir).select(
        "plate_id", "read", "pos", "sample", "od", "concentration")


def linear_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear.linear_band(_fit_points(spark, tables_dir), KEYS)


def loess_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loess.loess_curve(_fit_points(spark, tables_dir), KEYS)


def loess_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loess.loess_band(_fit_points(spark, tables_dir), KEYS)


def dual_read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TOP and BOTTOM predictions paired by sample label and averaged.

    Labels pair many-to-many, as the lab's workbooks do (a sample in two wells gives four
    rows, NULL labels pair with each other); a well with no partner stays alone. The pairing
    is an equi-join on plate and label, so its size is bounded by one plate's wells.
    Returns ``plate_id, top_pos, bottom_pos, sample, concentration``.
    """
    return pair_reads(_quantified(spark, tables_dir, read=DUAL_READS))


def pair_reads(q: DataFrame) -> DataFrame:
    """:func:`dual_read_pairs` for given predictions."""
    top = q.where(F.col("read") == "TOP").select(
        "plate_id", F.col("pos").alias("top_pos"), F.col("sample").alias("t_sample"),
        F.col("concentration").alias("top"))
    bottom = q.where(F.col("read") == "BOTTOM").select(
        F.col("plate_id").alias("b_plate"), F.col("pos").alias("bottom_pos"),
        F.col("sample").alias("b_sample"), F.col("concentration").alias("bottom"))
    cond = (top["plate_id"] == bottom["b_plate"]) & top["t_sample"].eqNullSafe(bottom["b_sample"])
    pairs = top.join(bottom, cond, "full")
    return pairs.select(F.coalesce("plate_id", "b_plate").alias("plate_id"), "top_pos",
                        "bottom_pos",
                        F.when(F.col("plate_id").isNotNull(), F.col("t_sample"))
                        .otherwise(F.col("b_sample")).alias("sample"),
                        ((F.col("top") + F.col("bottom")) / 2).alias("concentration"))


def dual_read_dna_quantify(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """The dual-read job: averaged concentrations, one numbered CSV per plate.

    Rows are numbered from 1 within each plate in well order (TOP well, then BOTTOM well)
    and written to ``out_dir/csv/plate_id=<id>/`` with ``NA`` for NULL; ``out_dir`` defaults
    to a fresh folder under the checkpoint folder. Returns ``plate_id, sample, concentration``.
    """
    out = out_dir or state_dir(spark, "dual_read")
    numbered = sinks.with_row_numbers(dual_read_pairs(spark, tables_dir), "plate_id",
                                      ["top_pos", "bottom_pos"])
    table = sinks.materialize(numbered.select("plate_id", "row", "sample", "concentration"),
                              f"{out}/table")
    sinks.write_per_group(table, f"{out}/csv", ["plate_id"], ["row"], null_value="NA")
    return table.select("plate_id", "sample", "concentration")


def dual_read_by_well(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TOP and BOTTOM predictions of each unknown well averaged, paired by well position."""
    q = _quantified(spark, tables_dir, read=DUAL_READS)
    top = q.where(F.col("read") == "TOP").select("plate_id", "pos", F.col("sample").alias("ts"),
                                                 F.col("concentration").alias("top"))
    bottom = q.where(F.col("read") == "BOTTOM").select("plate_id", "pos",
                                                       F.col("sample").alias("bs"),
                                                       F.col("concentration").alias("bottom"))
    return (top.join(bottom, ["plate_id", "pos"], "full")
            .select("plate_id", "pos", F.coalesce("ts", "bs").alias("sample"), "top", "bottom",
                    ((F.col("top") + F.col("bottom")) / 2).alias("concentration")))


def replicate_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate spread of every labelled sample per plate and read."""
    w = plate_wells(spark, tables_dir).where(F.col("sample").isNotNull())
    return (w.groupBy("plate_id", "read", "sample")
            .agg(F.count(F.lit(1)).alias("n"), F.count("od").alias("n_read"),
                 F.avg("od").alias("mean"), F.stddev_samp("od").alias("sd"))
            .withColumn("sd", F.when(F.col("n_read") >= 2, F.col("sd")))
            .withColumn("cv", F.when(F.col("mean") != 0, F.try_divide(F.col("sd"), F.col("mean")))))


# DuckDB reference SQL: what each job above returns, stated over the raw tables.

LABELLED_STANDARDS_SQL = f"""
WITH {Q.LABELLED}
SELECT plate_id, "read", pos, standard, concentration, od FROM lstd
WHERE standard IS NOT NULL AND concentration IS NOT NULL AND od IS NOT NULL"""

LABELLED_UNKNOWNS_SQL = f"""
WITH {Q.LAYOUT_CELLS}, {Q.READ_CELLS},
lay AS (
  SELECT c.*, n."read" FROM lay_cells c
  JOIN (SELECT DISTINCT plate_id, "read" FROM plate_reads) n ON n.plate_id = c.plate_id)
SELECT coalesce(r.plate_id, l.plate_id) AS plate_id, coalesce(r."read", l."read") AS "read",
       {Q.pos('coalesce(r."row", l.row_label)', 'coalesce(r.col, l.col)')} AS pos, l.label AS sample, r.od
FROM read_cells r FULL JOIN lay l
  ON l.plate_id = r.plate_id AND l."read" = r."read" AND upper(l.row_label) = upper(r."row") AND l.col = r.col
WHERE NOT coalesce(regexp_matches(l.label, '[Ss]tandard'), false)"""

LINEAR_FIT_SQL = f"""
WITH {Q.LABELLED}
SELECT plate_id, "read", slope, intercept, n FROM lfit"""

LINEAR_QUANTIFY_SQL = f"""
WITH {Q.LABELLED}
SELECT plate_id, "read", pos, sample, od, concentration FROM lpred"""

DUAL_READ_BY_WELL_SQL = f"""
WITH {Q.LABELLED},
t AS (SELECT * FROM lpred WHERE "read" = 'TOP'),
b AS (SELECT * FROM lpred WHERE "read" = 'BOTTOM')
SELECT coalesce(t.plate_id, b.plate_id) AS plate_id, coalesce(t.pos, b.pos) AS pos,
       coalesce(t.sample, b.sample) AS sample, t.concentration AS top,
       b.concentration AS bottom, (t.concentration + b.concentration) / 2 AS concentration
FROM t FULL JOIN b ON b.plate_id = t.plate_id AND b.pos = t.pos"""

DUAL_READ_DNA_QUANTIFY_SQL = f"""
WITH {Q.LABELLED},
t AS (SELECT * FROM lpred WHERE "read" = 'TOP'),
b AS (SELECT * FROM lpred WHERE "read" = 'BOTTOM')
SELECT coalesce(t.plate_id, b.plate_id) AS plate_id,
       CASE WHEN t.plate_id IS NOT NULL THEN t.sample ELSE b.sample END AS sample,
       (t.concentration + b.concentration) / 2 AS concentration
FROM t FULL JOIN b ON b.plate_id = t.plate_id AND b.sample IS NOT DISTINCT FROM t.sample"""

REPLICATE_CV_SQL = f"""
WITH {Q.WELLS},
g AS (
  SELECT plate_id, "read", sample, count(*) AS n, count(od) AS n_read, avg(od) AS mean,
         CASE WHEN count(od) >= 2 THEN stddev_samp(od) END AS sd
  FROM wells WHERE sample IS NOT NULL GROUP BY plate_id, "read", sample)
SELECT *, CASE WHEN mean <> 0 THEN sd / mean END AS cv FROM g"""

REFERENCE_SQL = {
    "labelled_standards": LABELLED_STANDARDS_SQL,
    "labelled_unknowns": LABELLED_UNKNOWNS_SQL,
    "linear_fit": LINEAR_FIT_SQL,
    "linear_quantify": LINEAR_QUANTIFY_SQL,
    "dual_read_by_well": DUAL_READ_BY_WELL_SQL,
    "dual_read_dna_quantify": DUAL_READ_DNA_QUANTIFY_SQL,
    "replicate_cv": REPLICATE_CV_SQL,
}
