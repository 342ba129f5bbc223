"""ELISA (singleplex) jobs: blank correction, dilution series, linear and 5PL quantification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.files import is_lock_file, utc_month
from plateflow.operators import blanks, linear, logistic
from plateflow.operators.standards import dilution_series_levels as series_levels
from plateflow.plans import sqlparts as Q
from plateflow.session import state_dir
from plateflow.sources import sinks
from plateflow.plans.common import (plate_config, plate_wells,
                                    singleplex_standards, singleplex_unknowns)


def blank_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean blank reading per plate and read, for every read of every plate."""
    return blanks.blank_means(plate_wells(spark, tables_dir), ("plate_id", "read"))


def blank_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank well with its plate and read's mean blank subtracted."""
    out = blanks.correct_blanks(plate_wells(spark, tables_dir), ("plate_id", "read"))
    return out.select("plate_id", "read", "pos", "well", "sample", "od")


def blank_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly distribution of per-plate blank OD across singleplex plates with an OD read."""
    w = plate_wells(spark, tables_dir, read="OD", assay="singleplex")
    per_plate = w.select("plate_id").distinct().join(
        blanks.blank_means(w, ("plate_id",)).select("plate_id", "blank"), "plate_id", "left")
    cfg = plate_config(spark, tables_dir).select("plate_id", utc_month(F.col("run_at")).alias("month"))
    return (per_plate.join(cfg, "plate_id", "inner").groupBy("month")
            .agg(F.count(F.lit(1)).alias("plates"), F.count("blank").alias("with_blank"),
                 F.avg("blank").alias("mean_blank"), F.min("blank").alias("min_blank"),
                 F.max("blank").alias("max_blank")))


def dilution_series_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nominal concentration of levels S1..S8 from each plate's top standard and factor."""
    return series_levels(plate_config(spark, tables_dir))


def dilution_standards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Averaged replicate standards of each singleplex plate with nominal concentrations."""
    return singleplex_standards(spark, tables_dir).select(
        "plate_id", "sample", "level", "wells", "od", "conc", "n")


def series_unknowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank-corrected unknown wells of singleplex plates, unaveraged."""
    return singleplex_unknowns(spark, tables_dir).select("plate_id", "pos", "well", "sample", "od")


def elisa_linear_quantify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight line of concentration on OD through each plate's averaged standards."""
    std = singleplex_standards(spark, tables_dir)
    models = linear.fit_linear(std, ("plate_id",), x="od", y="conc")
    unk = singleplex_unknowns(spark, tables_dir)
    return linear.predict_linear(models, unk, ("plate_id",), x="od", out="conc").select(
        "plate_id", "pos", "well", "sample", "od", "conc")


def logistic_start_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistic.start_values(singleplex_standards(spark, tables_dir))


def fitted_models(spark: SparkSession, tables_dir: str, standards: DataFrame | None = None,
                  path: str | None = None) -> DataFrame:
    """The 5PL model of every singleplex plate, fitted once and kept as a table.

    The fit is the one Python stage of the ELISA jobs; writing its result (below the
    cluster's checkpoint folder unless ``path`` is given) cuts the lineage, so every job that
    reads the models reuses the same fit and a lost executor never refits plates.
    """
    std = singleplex_standards(spark, tables_dir) if standards is None else standards
    target = path or f"{state_dir(spark, 'logistic_models')}/models"
    sinks.write_table(logistic.fit_logistic(std), target)
    return spark.read.parquet(target)


def logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 5PL model row per singleplex plate with at least one usable standard level."""
    return fitted_models(spark, tables_dir).where(F.col("n") > 0)


def logistic_fit_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    std = singleplex_standards(spark, tables_dir)
    return logistic.fit_metrics(fitted_models(spark, tables_dir, std), std)


def _parameter_table(models: DataFrame, standards: DataFrame) -> DataFrame:
    return logistic.parameter_table(models, logistic.fit_metrics(models, standards))


def logistic_parameter_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    std = singleplex_standards(spark, tables_dir)
    return _parameter_table(fitted_models(spark, tables_dir, std), std)


def estimate_display_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parameter table's display text, one row per plate and term."""
    return logistic_parameter_table(spark, tables_dir).select("plate_id", "term", "display")


def _logistic_unknowns(spark: SparkSession, tables_dir: str, models: DataFrame) -> DataFrame:
    cfg = plate_config(spark, tables_dir).select("plate_id", "sample_dilution")
    unk = singleplex_unknowns(spark, tables_dir).join(cfg, "plate_id", "left")
    out = logistic.predict_logistic(models, unk, factor=F.col("sample_dilution"))
    return out.join(models.select("plate_id", "status"), "plate_id", "left")


def logistic_quantify(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _logistic_unknowns(spark, tables_dir, fitted_models(spark, tables_dir)).select(
        "plate_id", "pos", "sample", "od", "conc_diluted", "conc_undiluted")


def elisa_logistic_quantify(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """End-to-end ELISA: blanks, averaged series, 5PL fit, every unknown's concentration.

    Writes, below ``out_dir`` (a fresh folder under the checkpoint folder by default), the
    averaged ``standards``, the fitted ``models`` with each plate's status and the seven-row
    ``parameters`` table with R^2 and MSE. Failed plates stay in the result with NULL
    concentrations.
    """
    out = out_dir or state_dir(spark, "elisa_logistic")
    std = sinks.materialize(singleplex_standards(spark, tables_dir), f"{out}/standards")
    models = fitted_models(spark, tables_dir, std, f"{out}/models")
    sinks.write_table(_parameter_table(models, std), f"{out}/parameters")
    result = _logistic_unknowns(spark, tables_dir, models)
    return result.select("plate_id", "pos", "well", "sample", "od", "conc_diluted",
                         "conc_undiluted", F.coalesce(F.col("status"), F.lit(logistic.FAILED))
                         .alias("status"))


def logistic_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    std = singleplex_standards(spark, tables_dir)
    return logistic.curve_points(fitted_models(spark, tables_dir, std), std)


def standard_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    std = singleplex_standards(spark, tables_dir)
    return logistic.standard_recovery(fitted_models(spark, tables_dir, std), std)


def plate_drift(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Top-standard signal per analyte and month, to track kit lots and reader drift.

    Per singleplex plate, the averaged blank-corrected OD of level 1 (``S1``); the analyte is
    the workbook name's text before `` - ``. Per analyte and UTC month of ``run_at``:
    ``plates`` with a top standard, approximate ``median_top`` (``percentile_approx``, rank
    error at most ``plates / accuracy``), exact ``min_top`` and ``max_top``.
    """
    top = singleplex_standards(spark, tables_dir).where(
        (F.col("level") == 1) & F.col("od").isNotNull())
    cfg = plate_config(spark, tables_dir).select(
        "plate_id", utc_month(F.col("run_at")).alias("month"),
        F.substring_index(F.col("file_name"), " - ", 1).alias("analyte"))
    return (top.join(cfg, "plate_id", "inner").groupBy("analyte", "month")
            .agg(F.count(F.lit(1)).alias("plates"),
                 F.percentile_approx("od", 0.5, accuracy).alias("median_top"),
                 F.min("od").alias("min_top"), F.max("od").alias("max_top")))


def standard_curve_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each averaged standard against its plate's fitted 5PL curve: the fitted od, the
    residual ``od - fitted`` and the relative error of the back-calculated concentration, to
    review curve shape level by level beyond R^2. Converged plates only."""
    std = singleplex_standards(spark, tables_dir)
    return logistic.standard_residuals(fitted_models(spark, tables_dir, std), std)


def range_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknowns whose corrected OD lies outside the span of the plate's averaged standards."""
    std = singleplex_standards(spark, tables_dir)
    unk = singleplex_unknowns(spark, tables_dir)
    return logistic.range_flags(unk, std).select("plate_id", "pos", "sample", "od", "lo", "hi",
                                                 "flag")


def fit_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly count of singleplex plates and of logistic fits converged or failed."""
    cfg = (plate_config(spark, tables_dir)
           .where((F.col("assay") == "singleplex") & ~is_lock_file(F.col("file_path")))
           .select("plate_id", utc_month(F.col("run_at")).alias("month")))
    models = fitted_models(spark, tables_dir).select("plate_id", "status")
    return (cfg.join(models, "plate_id", "left").groupBy("month")
            .agg(F.count(F.lit(1)).alias("plates"), F.count("status").alias("fitted"),
                 F.count(F.when(F.col("status") == logistic.CONVERGED, 1)).alias("converged"),
                 F.count(F.when(F.col("status") == logistic.FAILED, 1)).alias("failed")))


# DuckDB reference SQL: what each job above returns, stated over the raw tables.

BLANK_MEANS_SQL = f"""
WITH {Q.CORRECTED}
SELECT plate_id, "read", n_blanks, blank FROM blanks"""

BLANK_CORRECTION_SQL = f"""
WITH {Q.CORRECTED}
SELECT plate_id, "read", pos, well, sample, od FROM corrected"""

BLANK_TREND_SQL = f"""
WITH {Q.WELLS},
sp AS (
  SELECT w.* FROM wells w JOIN assay_plates p ON p.plate_id = w.plate_id
  WHERE p.assay = 'singleplex' AND w."read" = 'OD'),
per_plate AS (
  SELECT plate_id,
         CASE WHEN count(CASE WHEN contains(sample, 'BLANK') THEN 1 END) > 0
               AND count(CASE WHEN contains(sample, 'BLANK') THEN od END)
                   = count(CASE WHEN contains(sample, 'BLANK') THEN 1 END)
              THEN avg(CASE WHEN contains(sample, 'BLANK') THEN od END) END AS blank
  FROM sp GROUP BY plate_id)
SELECT CAST(date_trunc('month', p.run_at) AS DATE) AS month, count(*) AS plates,
       count(b.blank) AS with_blank, avg(b.blank) AS mean_blank, min(b.blank) AS min_blank,
       max(b.blank) AS max_blank
FROM per_plate b JOIN assay_plates p ON p.plate_id = b.plate_id
GROUP BY 1"""

DILUTION_SERIES_LEVELS_SQL = """
SELECT plate_id, CAST(k AS INTEGER) AS level, 'S' || k AS label,
       start_conc / pow(standard_dilution, k - 1) AS conc
FROM assay_plates, range(1, 9) t(k)
WHERE start_conc IS NOT NULL AND standard_dilution IS NOT NULL"""

DILUTION_STANDARDS_SQL = f"""
WITH {Q.SERIES}
SELECT plate_id, sample, level, wells, od, conc, n FROM standards"""

SERIES_UNKNOWNS_SQL = f"""
WITH {Q.SERIES}
SELECT plate_id, pos, well, sample, od FROM unknowns"""

ELISA_LINEAR_QUANTIFY_SQL = f"""
WITH {Q.SERIES},
fit AS (
  SELECT plate_id,
         CASE WHEN count(DISTINCT od) >= 2 THEN regr_slope(conc, od) END AS slope,
         CASE WHEN count(DISTINCT od) >= 2 THEN regr_intercept(conc, od) END AS intercept
  FROM standards WHERE od IS NOT NULL AND conc IS NOT NULL GROUP BY plate_id)
SELECT u.plate_id, u.pos, u.well, u.sample, u.od, f.intercept + f.slope * u.od AS conc
FROM unknowns u LEFT JOIN fit f ON f.plate_id = u.plate_id"""

LOGISTIC_START_VALUES_SQL = f"""
WITH {Q.SERIES},
lv AS (SELECT * FROM standards WHERE od IS NOT NULL AND conc IS NOT NULL),
agg AS (
  SELECT plate_id, min(od) AS a0, max(od) AS d0,
         arg_min(od, sample) AS first_od, arg_min(conc, sample) AS first_conc,
         arg_max(od, sample) AS last_od, arg_max(conc, sample) AS last_conc
  FROM lv GROUP BY plate_id),
ranked AS (
  SELECT lv.plate_id, lv.conc,
         row_number() OVER (PARTITION BY lv.plate_id
                            ORDER BY abs(lv.od - (a.d0 - a.a0) / 2), lv.sample) AS rk
  FROM lv JOIN agg a ON a.plate_id = lv.plate_id)
SELECT a.plate_id, a.a0,
       CASE WHEN a.last_conc <> a.first_conc
            THEN sign((a.last_od - a.first_od) / (a.last_conc - a.first_conc)) END AS b0,
       r.conc AS c0, a.d0, 1.0 AS e0
FROM agg a JOIN ranked r ON r.plate_id = a.plate_id AND r.rk = 1"""

RANGE_FLAGS_SQL = f"""
WITH {Q.SERIES},
span AS (SELECT plate_id, min(od) AS lo, max(od) AS hi FROM standards GROUP BY plate_id)
SELECT u.plate_id, u.pos, u.sample, u.od, s.lo, s.hi,
       CASE WHEN u.od IS NULL OR s.lo IS NULL OR s.hi IS NULL THEN NULL
            WHEN u.od < s.lo THEN 'below' WHEN u.od > s.hi THEN 'above' ELSE 'inside' END AS flag
FROM unknowns u LEFT JOIN span s ON s.plate_id = u.plate_id"""

REFERENCE_SQL = {
    "blank_means": BLANK_MEANS_SQL,
    "blank_correction": BLANK_CORRECTION_SQL,
    "blank_trend": BLANK_TREND_SQL,
    "dilution_series_levels": DILUTION_SERIES_LEVELS_SQL,
    "dilution_standards": DILUTION_STANDARDS_SQL,
    "series_unknowns": SERIES_UNKNOWNS_SQL,
    "elisa_linear_quantify": ELISA_LINEAR_QUANTIFY_SQL,
    "logistic_start_values": LOGISTIC_START_VALUES_SQL,
    "range_flags": RANGE_FLAGS_SQL,
}
