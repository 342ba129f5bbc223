"""Validation of layouts and reader grids before calibration, with quarantine outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.wells import ROW_LETTERS
from plateflow.plans import sqlparts as Q
from plateflow.plans.common import workbooks
from plateflow.session import state_dir
from plateflow.sources import sinks, tables
from plateflow.sources.tables import GRID_COLUMNS


def layout_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plate: distinct letters A..H, letters with conflicting rows, rows with bad letters."""
    letter = F.upper(F.col("row"))
    valid = letter.isin(list(ROW_LETTERS))
    per_letter = (tables.layouts(spark, tables_dir)
                  .groupBy("plate_id", letter.alias("letter"))
                  .agg(F.count(F.lit(1)).alias("rows")))
    valid = F.col("letter").isin(list(ROW_LETTERS))
    per_plate = (per_letter.groupBy("plate_id")
                 .agg(F.count(F.when(valid, 1)).cast("int").alias("n_rows"),
                      F.count(F.when(valid & (F.col("rows") > 1), 1)).cast("int").alias("conflicts"),
                      F.coalesce(F.sum(F.when(~valid, F.col("rows"))), F.lit(0)).cast("int")
                      .alias("bad_letters")))
    plates = workbooks(spark, tables_dir).select("plate_id")
    out = plates.join(per_plate, "plate_id", "left").na.fill(0, ["n_rows", "conflicts", "bad_letters"])
    ok = (F.col("n_rows") == 8) & (F.col("conflicts") == 0) & (F.col("bad_letters") == 0)
    return out.withColumn("ok", ok).select("plate_id", "n_rows", "conflicts", "bad_letters", "ok")


def reads_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plate and read: repeated rows, letters present, NULL, NaN and negative cells."""
    raw = tables.read_table(spark, tables_dir, "plate_reads")
    counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    cells = [F.col(c) for c in GRID_COLUMNS]
    n_null = sum((F.when(c.isNull(), 1).otherwise(0) for c in cells), F.lit(0))
    n_nan = sum((F.when(F.isnan(c), 1).otherwise(0) for c in cells), F.lit(0))
    n_neg = sum((F.when(c < 0, 1).otherwise(0) for c in cells), F.lit(0))
    letter = F.upper(F.col("row"))
    out = (counted.groupBy("plate_id", "read")
           .agg(F.sum("copies").alias("grid_rows"), F.count(F.lit(1)).alias("distinct_rows"),
                F.count_distinct(F.when(letter.isin(list(ROW_LETTERS)), letter)).alias("letters"),
                F.sum(n_null).alias("nulls"), F.sum(n_nan).alias("nans"),
                F.sum(n_neg).alias("negatives")))
    ok = ((F.col("letters") == 8) & (F.col("grid_rows") == F.col("distinct_rows"))
          & (F.col("nulls") + F.col("nans") == 0))
    return out.withColumn("ok", ok)


def write_quarantine(validation: DataFrame, path: str) -> None:
    """Write the groups that failed validation (``ok`` false) to a quarantine table."""
    sinks.write_table(validation.where(~F.col("ok")), path)


def _validated(checks: DataFrame, out: str) -> DataFrame:
    table = sinks.materialize(checks, f"{out}/checks")
    write_quarantine(table, f"{out}/quarantine")
    return table


def layout_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Layout checks of every workbook; plates with ``ok`` false go to ``out_dir/quarantine``."""
    return _validated(layout_checks(spark, tables_dir),
                      out_dir or state_dir(spark, "layout_validation"))


def reads_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reader grid checks; grids with ``ok`` false go to ``out_dir/quarantine``."""
    return _validated(reads_checks(spark, tables_dir),
                      out_dir or state_dir(spark, "reads_validation"))


# DuckDB reference SQL: what each job above returns, stated over the raw tables.

LAYOUT_VALIDATION_SQL = f"""
WITH lay AS (SELECT DISTINCT * FROM plate_layouts),
letters AS (
  SELECT plate_id, upper("row") AS letter, count(*) AS n FROM lay GROUP BY 1, 2),
per_plate AS (
  SELECT plate_id,
         count(*) FILTER (WHERE letter IN ('A','B','C','D','E','F','G','H')) AS n_rows,
         count(*) FILTER (WHERE letter IN ('A','B','C','D','E','F','G','H') AND n > 1) AS conflicts,
         coalesce(sum(n) FILTER (WHERE letter NOT IN ('A','B','C','D','E','F','G','H')), 0)
           AS bad_letters
  FROM letters GROUP BY plate_id),
books AS (SELECT plate_id FROM assay_plates WHERE NOT contains({Q.file_name('file_path')}, '~'))
SELECT b.plate_id, CAST(coalesce(p.n_rows, 0) AS INTEGER) AS n_rows,
       CAST(coalesce(p.conflicts, 0) AS INTEGER) AS conflicts,
       CAST(coalesce(p.bad_letters, 0) AS INTEGER) AS bad_letters,
       coalesce(p.n_rows, 0) = 8 AND coalesce(p.conflicts, 0) = 0
         AND coalesce(p.bad_letters, 0) = 0 AS ok
FROM books b LEFT JOIN per_plate p ON p.plate_id = b.plate_id"""

def _cell_count(test: str) -> str:
    """Cells of a grid row that pass ``test``, a template over the cell's column name."""
    return " + ".join("CASE WHEN " + test.format(c=f"c{j}") + " THEN 1 ELSE 0 END"
                      for j in range(1, 13))

READS_VALIDATION_SQL = f"""
WITH d AS (SELECT *, count(*) AS copies FROM plate_reads GROUP BY ALL)
SELECT plate_id, "read", sum(copies) AS grid_rows, count(*) AS distinct_rows,
       count(DISTINCT CASE WHEN upper("row") IN ('A','B','C','D','E','F','G','H')
                           THEN upper("row") END) AS letters,
       sum({_cell_count("{c} IS NULL")}) AS nulls,
       sum({_cell_count(Q.is_nan("{c}"))}) AS nans,
       sum({_cell_count("{c} < 0")}) AS negatives,
       count(DISTINCT CASE WHEN upper("row") IN ('A','B','C','D','E','F','G','H')
                           THEN upper("row") END) = 8
         AND sum(copies) = count(*)
         AND sum({_cell_count("{c} IS NULL")}) + sum({_cell_count(Q.is_nan("{c}"))}) = 0
         AS ok
FROM d GROUP BY plate_id, "read" """

REFERENCE_SQL = {
    "layout_validation": LAYOUT_VALIDATION_SQL,
    "reads_validation": READS_VALIDATION_SQL,
}
