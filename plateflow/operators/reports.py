"""Patient-by-visit report tables.

A report has one row per patient (per plate, and per analyte for multiplex plates) with the
visit columns ``t1..t4``. A cell lists every value of that patient and visit in a fixed order
joined by ``", "`` -- replicates are listed, not averaged. Reports are padded to the plate's
cohort roster; patients off the roster, and rows without a readable patient, are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.files import output_name, roster_size

VISITS = ("T1", "T2", "T3", "T4")
VISIT_COLUMNS = tuple(v.lower() for v in VISITS)


def visit_cells(rows: DataFrame, keys: Sequence[str], value: str = "text",
                order: Column | None = None, keep_items: bool = False) -> DataFrame:
    """One row per ``keys`` group (which includes the patient) with cells ``t1..t4``.

    ``rows`` carries ``visit`` and ``value``; rows of other visits still make their patient
    appear, with empty cells. ``joined`` counts the group's rows. The values of all four
    visits are gathered in one list per group (one aggregation buffer, not four) and split
    by visit afterwards; ``keep_items`` keeps that list as ``items`` (``o, visit, v``).
    """
    o = order if order is not None else F.col(value)
    keep = F.col(value).isNotNull() & F.col("visit").isin(list(VISITS))
    items = F.array_sort(F.collect_list(F.when(keep, F.struct(
        o.alias("o"), F.col("visit").alias("visit"), F.col(value).alias("v")))))
    out = rows.groupBy(*keys).agg(items.alias("items"), F.count(F.lit(1)).alias("joined"))

    def cell(v: str) -> Column:
        chosen = F.filter("items", lambda x: x["visit"] == v)
        return F.when(F.size(chosen) > 0,
                      F.array_join(F.transform(chosen, lambda x: x["v"]), ", "))

    cells = [cell(v).alias(c) for v, c in zip(VISITS, VISIT_COLUMNS)]
    out = out.select(*keys, *cells, "joined", "items")
    return out if keep_items else out.drop("items")


def roster(workbooks: DataFrame, size: Column | None = None) -> DataFrame:
    """One row per workbook and expected patient 1..roster size (from the file name)."""
    n = roster_size(F.col("file_path")) if size is None else size
    return workbooks.select("plate_id", F.explode(F.sequence(F.lit(1), n)).alias("patient"))


def pad_to_roster(cells: DataFrame, expected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full join of report cells to the expected (roster) rows on ``keys`` (patient included).

    Roster patients without values get empty cells; other patients and the NULL patient keep
    their rows, since NULL never matches in the join.
    """
    return expected.join(cells, list(keys), "full")


def pad_groups(cells: DataFrame, keys: Sequence[str], size: str, groups: DataFrame | None = None) -> DataFrame:
    """``cells`` with a row of NULLs for each patient from 1 to the ``size`` column that a ``keys``
    group lacks.

    A group is one plate's analyte, at most a plate of wells, so its rows fit in one array. With
    ``groups``, which then holds the ``size`` column, groups without any cell are padded too.
    """
    values = [f for f in cells.schema if f.name not in (*keys, size, "patient")]
    rows = F.collect_list(F.struct("patient", *[f.name for f in values])).alias("rows")
    if groups is None:
        held = cells.groupBy(*keys, size).agg(rows)
    else:
        held = groups.join(cells.groupBy(*keys).agg(rows), list(keys), "left")
        held = held.withColumn("rows", F.coalesce("rows", F.array().cast(held.schema["rows"].dataType)))
        keys = [c for c in groups.columns if c != size]
    missing = F.array_except(F.sequence(F.lit(1), F.col(size)), F.transform("rows", lambda r: r["patient"]))
    empty = F.transform(missing, lambda p: F.struct(
        p.alias("patient"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in values]))
    return held.select(*keys, F.inline(F.concat("rows", empty)))


def workbook_names(workbooks: DataFrame) -> DataFrame:
    return workbooks.select("plate_id", output_name(F.col("file_path")).alias("output_name"))
