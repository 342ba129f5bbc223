"""Plate catalogue jobs: workbooks, rosters, monthly throughput and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.files import is_lock_file, output_name, roster_size, utc_month
from plateflow.operators.reports import roster
from plateflow.plans import sqlparts as Q
from plateflow.plans.common import plate_config, workbooks
from plateflow.sources import tables

LATE_LAG_DAYS = 7


def workbook_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks a directory job would process, with roster size, factor and output name."""
    return workbooks(spark, tables_dir).select(
        "plate_id", "file_name", "assay", roster_size(F.col("file_path")).alias("roster_size"),
        F.col("sample_dilution").alias("factor"),
        output_name(F.col("file_path")).alias("output_name"))


def plate_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per workbook and expected patient."""
    return roster(workbooks(spark, tables_dir))


def plate_inventory_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = plate_config(spark, tables_dir)
    lock = is_lock_file(F.col("file_path"))
    return (cfg.groupBy(utc_month(F.col("run_at")).alias("month"), "assay")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count(F.when(lock, 1)).alias("lock_files"),
                 F.count(F.when(~lock, 1)).alias("plates"),
                 F.count(F.when(~lock & F.col("file_path").contains("GT#"), 1)).alias("gt_cohort"),
                 F.count(F.when(~lock & F.col("sample_dilution").isNull(), 1)).alias("no_factor")))


def late_arrivals(spark: SparkSession, tables_dir: str, lag_days: int = LATE_LAG_DAYS) -> DataFrame:
    """Plates whose rows reached a table more than ``lag_days`` after the plate was run."""
    run = plate_config(spark, tables_dir).select("plate_id", "run_at")
    lag = F.lit(lag_days * 86_400_000_000)

    def per_plate(name: str) -> DataFrame:
        rows = tables.plate_rows(tables.read_table(spark, tables_dir, name))
        late = (F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("run_at"))) > lag
        return (rows.select("plate_id", "loaded_at").join(run, "plate_id", "inner")
                .groupBy("plate_id")
                .agg(F.count(F.when(late, 1)).alias("late_rows"), F.count(F.lit(1)).alias("rows"),
                     F.min(F.when(late, F.col("loaded_at"))).alias("first_late"),
                     F.max(F.when(late, F.col("loaded_at"))).alias("last_late"))
                .where(F.col("late_rows") > 0)
                .select(F.lit(name).alias("source"), "*"))

    return per_plate("plate_reads").unionByName(per_plate("multiplex_results"))


# DuckDB reference SQL: what each job above returns, stated over the raw tables.

_BOOKS = f"""
books AS (
  SELECT *, {Q.file_name('file_path')} AS file_name,
         CASE WHEN contains(file_path, 'GT#') THEN 106 ELSE 210 END AS roster_size
  FROM assay_plates WHERE NOT contains({Q.file_name('file_path')}, '~'))"""

WORKBOOK_CATALOG_SQL = f"""
WITH {_BOOKS}
SELECT plate_id, file_name, assay, CAST(roster_size AS INTEGER) AS roster_size,
       sample_dilution AS factor,
       CASE WHEN strpos(file_name, '.xlsx') > 0
            THEN substr(file_name, 1, strpos(file_name, '.xlsx') - 1) || '.csv'
                 || substr(file_name, strpos(file_name, '.xlsx') + 5)
            ELSE file_name END AS output_name
FROM books"""

PLATE_ROSTERS_SQL = f"""
WITH {_BOOKS}
SELECT plate_id, CAST(p AS INTEGER) AS patient FROM books, range(1, 211) t(p)
WHERE p <= roster_size"""

PLATE_INVENTORY_BY_MONTH_SQL = f"""
WITH f AS (SELECT *, contains({Q.file_name('file_path')}, '~') AS lock FROM assay_plates)
SELECT CAST(date_trunc('month', run_at) AS DATE) AS month, assay, count(*) AS files,
       count(*) FILTER (WHERE lock) AS lock_files, count(*) FILTER (WHERE NOT lock) AS plates,
       count(*) FILTER (WHERE NOT lock AND contains(file_path, 'GT#')) AS gt_cohort,
       count(*) FILTER (WHERE NOT lock AND sample_dilution IS NULL) AS no_factor
FROM f GROUP BY 1, 2"""

LATE_ARRIVALS_SQL = f"""
WITH r AS (
  SELECT 'plate_reads' AS source, plate_id, loaded_at FROM (SELECT DISTINCT * FROM plate_reads)
  UNION ALL
  SELECT 'multiplex_results', plate_id, loaded_at FROM (SELECT DISTINCT * FROM multiplex_results)),
j AS (SELECT r.*, r.loaded_at - p.run_at > INTERVAL {LATE_LAG_DAYS} DAY AS late
      FROM r JOIN assay_plates p ON p.plate_id = r.plate_id)
SELECT source, plate_id, count(*) FILTER (WHERE late) AS late_rows, count(*) AS "rows",
       min(loaded_at) FILTER (WHERE late) AS first_late,
       max(loaded_at) FILTER (WHERE late) AS last_late
FROM j GROUP BY source, plate_id HAVING count(*) FILTER (WHERE late) > 0"""

REFERENCE_SQL = {
    "workbook_catalog": WORKBOOK_CATALOG_SQL,
    "plate_rosters": PLATE_ROSTERS_SQL,
    "plate_inventory_by_month": PLATE_INVENTORY_BY_MONTH_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
}
