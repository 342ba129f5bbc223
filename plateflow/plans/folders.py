"""Jobs that start from the raw workbooks of a lab's folders (see :mod:`plateflow.sources.sheets`).

* :func:`workbook_folder_reports`     -- sorts mixed workbooks by the sheets they hold and builds the
  patient-by-visit report of every multiplex and single-analyte one
* :func:`separate_layout_dna_report` -- quantifies DNA plates whose layout is a workbook of its own
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.files import file_name, is_lock_file, output_name
from plateflow.operators.grids import join_grids
from plateflow.operators.reports import VISIT_COLUMNS
from plateflow.plans.dna import DUAL_READS, pair_reads, quantify_wells
from plateflow.plans.reports import any_panel_report, panel_rows, single_analyte_report, write_directory_report
from plateflow.session import state_dir
from plateflow.sources import sinks, tables
from plateflow.sources.sheets import cell, distinct_lines, grids, number, sheet

#: Columns of a multiplex export that are no analyte.
EXPORT_COLUMNS = ("Location", "Sample", "Total Events")
REPORT_COLUMNS = ("kind", "analyte", "patient", "name", *VISIT_COLUMNS)


def _files(workbooks: DataFrame) -> DataFrame:
    """The workbooks as plates, without the lock files that editors leave."""
    return workbooks.where(~is_lock_file(F.col("file_path"))).withColumnRenamed("workbook_id", "plate_id")


def sorted_workbooks(workbooks: DataFrame) -> DataFrame:
    """``workbooks`` without lock files, with ``kind``: ``multiplex`` if the export in ``Results``
    (or else ``Analysis``) has a ``Location`` column, ``single`` for other files with a layout and an
    analysis, or ``other``; ``export`` holds the rows of a multiplex export."""
    export = F.coalesce(sheet("Results"), sheet("Analysis"))
    multiplex = F.coalesce(F.array_contains(F.get("export", F.lit(0)), "Location"), F.lit(False))
    single = sheet("Layout").isNotNull() & sheet("Analysis").isNotNull()
    return _files(workbooks).withColumn("export", export).withColumn(
        "kind", F.when(multiplex, "multiplex").when(single, "single").otherwise("other"))


def export_results(books: DataFrame) -> DataFrame:
    """Wide multiplex exports as long results: ``plate_id, location, sample, analyte, value``.

    Each file has its own header row, so analytes are read from it and not from the schema.
    """
    header = F.get("export", F.lit(0))
    rows = distinct_lines(books.withColumn("header", header), F.col("export"), 2, "plate_id", "header")

    def named(name: str) -> F.Column:
        return F.get("cells", F.array_position("header", name).cast("int") - 1)

    return (rows.select("plate_id", "cells", named("Location").alias("location"),
                        F.when(F.array_contains("header", "Sample"), named("Sample")).alias("sample"),
                        F.posexplode("header").alias("at", "analyte"))
            .where(F.col("analyte").isNotNull() & ~F.col("analyte").isin(*EXPORT_COLUMNS))
            .select("plate_id", "location", "sample", "analyte", F.get("cells", F.col("at")).alias("value")))


def folder_reports(workbooks: DataFrame) -> DataFrame:
    """Report rows of every workbook: ``plate_id, output_name, kind, analyte, patient, name, t1..t4``.

    A workbook of another kind gives one row with NULL after ``kind``, so none is lost.
    """
    books = sorted_workbooks(workbooks)
    panels = books.where("kind = 'multiplex'")
    analytes = (panels.select("plate_id", F.explode(F.get("export", F.lit(0))).alias("analyte"))
                .where(~F.col("analyte").isin(*EXPORT_COLUMNS)).distinct())
    multiplex = any_panel_report(
        panels, panel_rows(grids(panels, sheet("Layout"), 2, "plate_id"), export_results(panels), analytes))

    singles = books.where("kind = 'single'").withColumn("sample_dilution", number(cell(sheet("Analysis"), "G37")))
    lines = distinct_lines(singles, sheet("Analysis"), 39, "plate_id").select(
        "plate_id", "line", *[F.get("cells", F.lit(i)).alias(c) for i, c in ((1, "role"), (2, "well"), (6, "conc"))])
    single = single_analyte_report(singles, grids(singles, sheet("Layout"), 3, "plate_id"), lines)

    others = books.where("kind = 'other'").select("plate_id", output_name(F.col("file_path")).alias("output_name"), "kind")
    out = (multiplex.withColumn("kind", F.lit("multiplex"))
           .unionByName(single.withColumn("kind", F.lit("single")), allowMissingColumns=True)
           .unionByName(others, allowMissingColumns=True))
    return out.select("plate_id", "output_name", *REPORT_COLUMNS)


def workbook_folder_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reports straight from a folder of mixed workbooks, one CSV for each multiplex or
    single-analyte one below ``out_dir/csv``; ``out_dir/table`` also lists all other files."""
    out = out_dir or state_dir(spark, "folder_reports")
    report = folder_reports(tables.read_table(spark, tables_dir, "workbooks")).withColumnRenamed("plate_id", "workbook_id")
    report = sinks.materialize(report, f"{out}/table")
    write_directory_report(report.where("kind != 'other'").drop("kind"), f"{out}/csv", key="workbook_id")
    return report


def matched_layouts(workbooks: DataFrame) -> DataFrame:
    """Readings files and layout files side by side: ``number, plate_id, sheets, layout_id, layout``.

    A plate's files share the number before the first ``_`` of their names. Of several layouts the
    one saved last counts, then the one with the highest id. Files without a partner stay, with
    NULL on the other side.
    """
    number_part = F.when(file_name(F.col("file_path")).contains("_"), F.substring_index(file_name(F.col("file_path")), "_", 1))
    files = _files(workbooks).withColumn("number", number_part)
    is_layout = F.col("file_path").contains("/Plate-Layouts/")
    readings = files.where(sheet("TOP").isNotNull() & sheet("BOTTOM").isNotNull()).select("number", "plate_id", "sheets")
    layouts = (files.where(is_layout).groupBy("number")
               .agg(F.max_by(F.struct("plate_id", F.get("sheets", F.lit(0))["rows"].alias("rows")),
                             F.struct("modified_at", "plate_id")).alias("last"))
               .select("number", F.col("last.plate_id").alias("layout_id"), F.col("last.rows").alias("layout")))
    return readings.join(layouts, "number", "full")


def paired_concentrations(matched: DataFrame) -> DataFrame:
    """``plate_id, n, sample, concentration`` for every readings file that has a layout."""
    both = matched.where(F.col("plate_id").isNotNull() & F.col("layout_id").isNotNull())
    reads = None
    for read in DUAL_READS:
        grid = grids(both, sheet(read), 2, "plate_id", numeric=True).withColumn("read", F.lit(read))
        reads = grid if reads is None else reads.unionByName(grid)
    wells = join_grids(grids(both, F.col("layout"), 2, "plate_id"), reads)
    by_column = [F.struct((F.col(c) % 12).alias("col"), F.col(c).alias("pos")) for c in ("top_pos", "bottom_pos")]
    pairs = pair_reads(quantify_wells(wells)).select(
        "*", *[F.when(F.col(c).isNotNull(), s).alias(o) for c, s, o in zip(("top_pos", "bottom_pos"), by_column, ("top", "bottom"))])
    return sinks.with_row_numbers(pairs, "plate_id", ["top", "bottom"], "n").select("plate_id", "n", "sample", "concentration")


def separate_layout_dna_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """DNA concentrations from readings and layouts that arrive in separate workbooks.

    Writes one numbered CSV for each readings file below ``out_dir/csv`` (``NA`` for NULL) and the
    files without a partner to ``out_dir/unmatched`` (``workbook_id, lacks``).
    """
    out = out_dir or state_dir(spark, "separate_layouts")
    matched = sinks.materialize(matched_layouts(tables.read_table(spark, tables_dir, "workbooks")), f"{out}/matched")
    lacks = F.when(F.col("layout_id").isNull(), "layout").when(F.col("plate_id").isNull(), "readings")
    sinks.write_table(matched.select(F.coalesce("plate_id", "layout_id").alias("workbook_id"), lacks.alias("lacks"))
                      .where("lacks is not null"), f"{out}/unmatched")
    table = sinks.materialize(paired_concentrations(matched).withColumnRenamed("plate_id", "workbook_id"), f"{out}/table")
    sinks.write_per_group(table, f"{out}/csv", ["workbook_id"], ["n"], null_value="NA")
    return table
