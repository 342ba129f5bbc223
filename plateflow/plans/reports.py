"""Patient-by-visit reports for single-analyte and multiplex workbooks.

* :func:`directory_singleplex_report` -- dilution-scaled values per patient and visit
* :func:`directory_multiplex_report`  -- one roster-padded block per analyte of any panel,
  patients read from ``Pt``-prefixed labels
* :func:`fixed_panel_multiplex_report` -- the first five analytes of each panel, bare
  patient labels, a roster of 106

:func:`write_directory_report` writes one CSV per workbook, as the lab's directory job does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.files import GT_ROSTER_SIZE, output_name, roster_size
from plateflow.functions.labels import (end_visit, first_visit, location_well, patient_bare,
                                        patient_optional_prefix, patient_pt_prefix, strip_spaces)
from plateflow.functions.numbers import number_text, parse_dilution_number
from plateflow.operators.grids import layout_wells
from plateflow.operators.reports import VISIT_COLUMNS, VISITS, pad_groups, visit_cells
from plateflow.plans.common import plate_config, workbooks
from plateflow.session import state_dir
from plateflow.plans import sqlparts as Q
from plateflow.sources import sinks, tables


def singleplex_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown results of single-analyte workbooks joined to their layout labels.

    Returns ``plate_id, pos, line, well, label, patient, visit, value``.
    """
    return single_analyte_rows(workbooks(spark, tables_dir, "singleplex"), tables.layouts(spark, tables_dir),
                               tables.analysis_results(spark, tables_dir))


def single_analyte_rows(books: DataFrame, layouts: DataFrame, results: DataFrame) -> DataFrame:
    """:func:`singleplex_rows` for the workbooks ``books`` (``plate_id, sample_dilution``)."""
    lay = (layout_wells(layouts)
           .select("plate_id", "well", "pos", strip_spaces(F.col("label")).alias("label"))
           .where(F.col("label").isNotNull())
           .withColumn("patient", patient_optional_prefix(F.col("label")))
           .withColumn("visit", end_visit(F.col("label"))))
    res = (results
           .where(F.coalesce(F.col("role").contains("Unknown"), F.lit(False)))
           .join(books.select("plate_id", "sample_dilution"), "plate_id", "inner")
           .withColumn("value", parse_dilution_number(F.col("conc")) * F.col("sample_dilution"))
           .where(F.col("value").isNotNull())
           .select("plate_id", "line", "well", "value"))
    return res.join(lay, ["plate_id", "well"], "inner").select(
        "plate_id", "well", "line", "value", "pos", "label", "patient", "visit")


def singleplex_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dilution-scaled ``patient, t1..t4`` per single-analyte workbook, padded to its roster."""
    return single_analyte_report(workbooks(spark, tables_dir, "singleplex"), tables.layouts(spark, tables_dir),
                                 tables.analysis_results(spark, tables_dir))


def single_analyte_report(books: DataFrame, layouts: DataFrame, results: DataFrame) -> DataFrame:
    """:func:`singleplex_report` for the workbooks ``books`` (``plate_id, file_path,
    sample_dilution``)."""
    rows = (single_analyte_rows(books, layouts, results).where(F.col("visit").isin(list(VISITS)))
            .withColumn("text", number_text(F.col("value"))))
    cells = visit_cells(rows, ["plate_id", "patient"], "text",
                        order=F.struct(F.col("pos"), F.col("line"), F.col("text"))).drop("joined")
    names = books.select("plate_id", output_name(F.col("file_path")).alias("output_name"),
                         roster_size(F.col("file_path")).alias("roster"))
    return pad_groups(cells, ["plate_id"], "roster", names).select(
        "plate_id", "output_name", "patient", *VISIT_COLUMNS)


def _multiplex_rows(layout: DataFrame, results: DataFrame, plate_analytes: DataFrame) -> DataFrame:
    """Full join of layout labels and Unknown results on plate and well.

    A layout well without results counts once for every analyte of its plate, with a NULL
    value; a result without a layout label keeps a NULL label. Both sides are gathered by well,
    which holds a panel of results at most: unlike a full join, this keeps the rows dealt out by
    plate, so later steps per plate need not shuffle them again.
    """
    per_plate = (plate_analytes.groupBy("plate_id")
                 .agg(F.array_sort(F.collect_set("analyte")).alias("analytes")))
    result = F.struct("location", "value", "analyte")
    wells = (results.select("plate_id", "well", result.alias("result"))
             .unionByName(layout.select("plate_id", "well", "label"), allowMissingColumns=True)
             .groupBy("plate_id", "well")
             .agg(F.collect_list("result").alias("results"), F.collect_list("label").alias("labels"))
             .join(per_plate, "plate_id", "left"))
    rows = (wells.select("plate_id", "well", "labels", "analytes", F.explode_outer("results").alias("result"))
            .select("plate_id", "well", "analytes", "result.*", F.explode_outer("labels").alias("label")))
    analyte = F.explode(F.when(F.col("analyte").isNotNull(), F.array("analyte"))
                        .when(F.col("label").isNotNull(), F.col("analytes")))
    return rows.select("plate_id", "well", "location", "value", "label", analyte.alias("analyte"))


def multiplex_rows(spark: SparkSession, tables_dir: str, analytes: DataFrame | None = None,
                   results: DataFrame | None = None) -> DataFrame:
    """Layout labels (well = row as given plus column) with Unknown multiplex results.

    ``analytes`` (``plate_id, analyte``) restricts the analytes and sets those a layout-only
    well counts for; by default every analyte a plate's export holds. ``results`` replaces the
    multiplex table (distinct rows), as the streaming report does.
    """
    mx = tables.multiplex_results(spark, tables_dir) if results is None else results
    return panel_rows(tables.layouts(spark, tables_dir), mx, analytes)


def panel_rows(layouts: DataFrame, mx: DataFrame, analytes: DataFrame | None = None) -> DataFrame:
    """:func:`multiplex_rows` for given layout grids and results."""
    lay = (layout_wells(layouts, upper=False)
           .where(F.col("label").isNotNull()).select("plate_id", "well", "label"))
    res = (mx.where(F.coalesce(F.col("sample").contains("Unknown"), F.lit(False)))
           .withColumn("well", location_well(F.col("location")))
           .where(F.col("well").isNotNull()))
    if analytes is None:
        analytes = mx.select("plate_id", "analyte").distinct()
    else:
        res = res.join(analytes, ["plate_id", "analyte"], "left_semi")
    res = res.select("plate_id", "well", "location", "analyte", "value")
    return _multiplex_rows(lay, res, analytes)


def labelled_multiplex_results(spark: SparkSession, tables_dir: str, **read: Column) -> DataFrame:
    """Unknown multiplex results that sit in a labelled layout well (an inner join on plate
    and the well of the location): ``plate_id, well, location, analyte, value, label``.

    ``read`` names further columns made from the label, once per well and not once per result;
    wells where one of them is NULL are left out.
    """
    lay = (layout_wells(tables.layouts(spark, tables_dir), upper=False)
           .where(F.col("label").isNotNull()).select("plate_id", "well", "label")
           .withColumns(read).dropna(subset=list(read)))
    res = (tables.multiplex_results(spark, tables_dir)
           .where(F.coalesce(F.col("sample").contains("Unknown"), F.lit(False)))
           .withColumn("well", location_well(F.col("location")))
           .where(F.col("well").isNotNull())
           .select("plate_id", "well", "location", "analyte", "value"))
    return res.join(lay, ["plate_id", "well"], "inner")


def well_order() -> Column:
    """Sorts the values of a report cell by their wells: row letter, then column number."""
    return F.struct(F.substring("well", 1, 1), F.expr("try_cast(substring(well, 2) AS int)"), F.col("value"))


def any_panel_report(books: DataFrame, rows: DataFrame, order: Column | None = None) -> DataFrame:
    """Blocks of the workbooks ``books`` (``plate_id, file_path``) from their labelled results.

    Every analyte of a plate has a row for each patient of the roster; they are added within the
    plate's own groups, so the results are read and joined once.
    """
    rows = (rows.join(books.select("plate_id"), "plate_id", "left_semi")
            .withColumn("patient", patient_pt_prefix(F.col("label")))
            .withColumn("visit", end_visit(F.col("label"))))
    cells = visit_cells(rows, ["plate_id", "analyte", "patient"], "value", order=well_order() if order is None else order)
    cells = cells.withColumn("name", F.when(F.col("joined") > 0, F.col("analyte"))).drop("joined")
    names = books.select("plate_id", output_name(F.col("file_path")).alias("output_name"),
                         roster_size(F.col("file_path")).alias("roster"))
    return pad_groups(cells.join(names, "plate_id"), ["plate_id", "output_name", "analyte"], "roster").select(
        "plate_id", "output_name", "analyte", "patient", "name", *VISIT_COLUMNS)


def multiplex_report(spark: SparkSession, tables_dir: str, results: DataFrame | None = None,
                     order: Column | None = None) -> DataFrame:
    """Roster-padded ``patient, name, t1..t4`` blocks per analyte of every multiplex workbook.

    ``results`` (rows of the multiplex table) limits the report to the plates it holds; ``order``
    sorts the values of a cell, by default by the text of their location.
    """
    books = workbooks(spark, tables_dir, "multiplex")
    if results is not None:
        books = books.join(results.select("plate_id").distinct(), "plate_id", "left_semi")
    by_location = F.struct(F.col("location"), F.col("value"))
    return any_panel_report(books, multiplex_rows(spark, tables_dir, results=results),
                            by_location if order is None else order)


def panel_analytes(spark: SparkSession, tables_dir: str, first: int = 5) -> DataFrame:
    """The first ``first`` analytes of each multiplex workbook's panel (split on ``"; "``)."""
    cfg = plate_config(spark, tables_dir).where(F.col("assay") == "multiplex")
    return (cfg.select("plate_id", F.posexplode(F.split(F.col("panel"), "; ")).alias("k", "analyte"))
            .where(F.col("k") < first).select("plate_id", "analyte").distinct())


def fixed_panel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks for the first five panel analytes, bare patient labels, a roster of 106.

    Every multiplex plate of the catalogue has its blocks, also one without any data yet.
    """
    analytes = panel_analytes(spark, tables_dir)
    rows = (multiplex_rows(spark, tables_dir, analytes)
            .join(analytes.select("plate_id").distinct(), "plate_id", "left_semi")
            .withColumn("patient", patient_bare(F.col("label")))
            .withColumn("visit", first_visit(F.col("label"))))
    keys = ["plate_id", "analyte"]
    cells = visit_cells(rows, [*keys, "patient"], "value", order=F.struct(F.col("location"), F.col("value")))
    cells = cells.withColumn("name", F.when(F.col("joined") > 0, F.col("analyte"))).drop("joined")
    return pad_groups(cells, keys, "roster", analytes.withColumn("roster", F.lit(GT_ROSTER_SIZE))).select(
        "plate_id", "analyte", "patient", "name", *VISIT_COLUMNS)


def directory_singleplex_report(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """The single-analyte directory job: every workbook's report, one CSV per workbook.

    Writes ``out_dir/table`` (the typed report) and ``out_dir/csv/output_name=<name>/plate_id=<id>/``;
    ``out_dir`` defaults to a fresh folder under the checkpoint folder. Returns the report.
    """
    out = out_dir or state_dir(spark, "singleplex_reports")
    report = sinks.materialize(singleplex_report(spark, tables_dir), f"{out}/table")
    write_directory_report(report, f"{out}/csv")
    return report


def directory_multiplex_report(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """The multiplex directory job: analyte blocks stacked, one CSV per workbook."""
    out = out_dir or state_dir(spark, "multiplex_reports")
    report = sinks.materialize(multiplex_report(spark, tables_dir, order=well_order()), f"{out}/table")
    write_directory_report(report, f"{out}/csv")
    return report


def fixed_panel_multiplex_report(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """The fixed-panel job: five analyte blocks stacked, one CSV per plate."""
    out = out_dir or state_dir(spark, "fixed_panel_reports")
    report = sinks.materialize(fixed_panel_report(spark, tables_dir), f"{out}/table")
    write_plate_report(report, f"{out}/csv")
    return report


def write_directory_report(report: DataFrame, out_dir: str, key: str = "plate_id") -> None:
    """One CSV per workbook, below its ``output_name`` and plate, so workbooks of the same name in
    different folders stay apart; analytes stacked, NULL as empty."""
    sort = [c for c in ("analyte", "patient") if c in report.columns]
    sinks.write_per_group(report, out_dir, ["output_name", key], sort)


def write_plate_report(report: DataFrame, out_dir: str) -> None:
    """One CSV per plate (``plate_id=<id>/``), analytes stacked, NULL as empty."""
    sort = [c for c in ("analyte", "patient") if c in report.columns]
    sinks.write_per_group(report, out_dir, ["plate_id"], sort)


def singleplex_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-analyte results matched to layout labels (spaces removed) by plate and well."""
    lay = (layout_wells(tables.layouts(spark, tables_dir))
           .select("plate_id", "well", strip_spaces(F.col("label")).alias("label"))
           .where(F.col("label").isNotNull()))
    res = tables.analysis_results(spark, tables_dir)
    return res.join(lay, ["plate_id", "well"], "inner").select(
        "plate_id", "line", "well", "label", "role", "conc")


def multiplex_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiplex results and layout labels fully joined on plate and well."""
    from plateflow.functions.labels import location_part_well

    lay = (layout_wells(tables.layouts(spark, tables_dir), upper=False)
           .where(F.col("label").isNotNull()).select("plate_id", "well", "label"))
    res = (tables.multiplex_results(spark, tables_dir)
           .withColumn("well", location_part_well(F.col("location")))
           .where(F.col("well").isNotNull()).select("plate_id", "well", "sample", "analyte", "value"))
    return res.join(lay, ["plate_id", "well"], "full").select(
        "plate_id", "well", "label", "sample", "analyte", "value")


# DuckDB reference SQL: what each job above returns, stated over the raw tables.

DIRECTORY_SINGLEPLEX_REPORT_SQL = f"""
WITH {Q.SP_LAYOUT},{Q.BOOKS},
sp_books AS (SELECT * FROM books WHERE assay = 'singleplex'),
vals AS (
  SELECT r.plate_id, r.line, r.well, {Q.dilution_number('r.conc')} * b.sample_dilution AS value
  FROM (SELECT DISTINCT * FROM analysis_results) r JOIN sp_books b ON b.plate_id = r.plate_id
  WHERE contains(r.role, 'Unknown')),
j AS (
  SELECT v.*, l.pos, {Q.patient_optional('l.label')} AS patient, {Q.end_visit('l.label')} AS visit
  FROM vals v JOIN sp_lay l ON l.plate_id = v.plate_id AND l.well = v.well
  WHERE v.value IS NOT NULL),
cells AS (
  SELECT plate_id, patient, {Q.visit_lists('txt', 'pos, line, txt')}
  FROM (SELECT *, {Q.number_text('value')} AS txt FROM j
        WHERE visit IN ('T1', 'T2', 'T3', 'T4'))
  GROUP BY plate_id, patient),
expected AS (
  SELECT plate_id, CAST(k AS INTEGER) AS patient FROM sp_books, range(1, 211) t(k)
  WHERE k <= roster_size),
padded AS (
  SELECT coalesce(e.plate_id, c.plate_id) AS plate_id, coalesce(e.patient, c.patient) AS patient,
         c.t1, c.t2, c.t3, c.t4
  FROM expected e FULL JOIN cells c ON c.plate_id = e.plate_id AND c.patient = e.patient)
SELECT p.plate_id, b.output_name, p.patient, p.t1, p.t2, p.t3, p.t4
FROM padded p JOIN sp_books b ON b.plate_id = p.plate_id"""

DIRECTORY_MULTIPLEX_REPORT_SQL = f"""
WITH {Q.any_panel_report("substr(well, 1, 1), TRY_CAST(substr(well, 2) AS INTEGER), value")}
SELECT r.plate_id, b.output_name, r.analyte, r.patient, r.name, r.t1, r.t2, r.t3, r.t4
FROM report r JOIN books b ON b.plate_id = r.plate_id"""

_FIXED_PANEL = Q.multiplex_report(
    "SELECT plate_id, 106 AS roster_size FROM assay_plates WHERE assay = 'multiplex'",
    """SELECT DISTINCT plate_id, analyte FROM (
         SELECT plate_id, unnest(string_split(panel, '; ')) AS analyte,
                unnest(range(len(string_split(panel, '; ')))) AS k
         FROM assay_plates WHERE assay = 'multiplex') WHERE k < 5""",
    Q.patient_bare("label"), Q.first_visit("label"), padded="FROM r_analytes")

FIXED_PANEL_MULTIPLEX_REPORT_SQL = f"""
WITH {_FIXED_PANEL}
SELECT plate_id, analyte, patient, name, t1, t2, t3, t4 FROM report"""

SINGLEPLEX_WELLS_SQL = f"""
WITH {Q.SP_LAYOUT}
SELECT r.plate_id, r.line, r.well, l.label, r.role, r.conc
FROM (SELECT DISTINCT * FROM analysis_results) r
JOIN sp_lay l ON l.plate_id = r.plate_id AND l.well = r.well"""

_PART_WELL = r"^([0-9]+)\(([0-9]+),(.*)\)$"
MULTIPLEX_WELLS_SQL = f"""
WITH {Q.LAYOUT_CELLS},
lay AS (SELECT plate_id, row_label || col AS well, label FROM lay_cells WHERE label IS NOT NULL),
res AS (SELECT plate_id, {Q.group('location', _PART_WELL, 3)} AS well, sample, analyte, value
        FROM (SELECT DISTINCT * FROM multiplex_results))
SELECT coalesce(r.plate_id, l.plate_id) AS plate_id, coalesce(r.well, l.well) AS well, l.label,
       r.sample, r.analyte, r.value
FROM (SELECT * FROM res WHERE well IS NOT NULL) r
FULL JOIN lay l ON l.plate_id = r.plate_id AND l.well = r.well"""

REFERENCE_SQL = {
    "directory_singleplex_report": DIRECTORY_SINGLEPLEX_REPORT_SQL,
    "directory_multiplex_report": DIRECTORY_MULTIPLEX_REPORT_SQL,
    "fixed_panel_multiplex_report": FIXED_PANEL_MULTIPLEX_REPORT_SQL,
    "singleplex_wells": SINGLEPLEX_WELLS_SQL,
    "multiplex_wells": MULTIPLEX_WELLS_SQL,
}
