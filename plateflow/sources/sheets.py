"""Workbooks kept as nested rows: one row per file, its sheets as arrays of text cells.

A table of such files has ``sheets`` (``array<struct<name, rows array<array<string>>>>``); row 1 of a
sheet is its first array, cells start at column A, and rows may end early. Everything here is a
column expression or one generator, so files of any number are read where they lie.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.numbers import parse_decimal
from plateflow.sources.tables import GRID_COLUMNS
from plateflow.sources.workbooks import column_number


def sheet(name: str) -> Column:
    """The rows of the first sheet of that name; NULL if the workbook has none."""
    return F.get(F.filter("sheets", lambda s: s["name"] == name), F.lit(0))["rows"]


def cell(rows: Column, ref: str) -> Column:
    """The text of a cell such as ``G37``; NULL where it is empty or its row ends before it."""
    column, row = re.fullmatch(r"([A-Z]+)([0-9]+)", ref).groups()
    return F.get(F.get(rows, F.lit(int(row) - 1)), F.lit(column_number(column) - 1))


def number(text: Column) -> Column:
    """Cell text read leniently: NULL if it is no number."""
    return parse_decimal(F.trim(text))


def distinct_lines(books: DataFrame, rows: Column, start: int, *keep: str) -> DataFrame:
    """``*keep, line, cells`` for the sheet rows from row ``start`` on, with ``line`` counting from 1.

    A row that repeats an earlier one counts once, at the place of the first.
    """
    width = F.array_max(F.transform("rows", lambda r: F.size(r)))
    full = F.transform("rows", lambda r: F.concat(r, F.array_repeat(F.lit(None).cast("string"), F.col("width") - F.size(r))))
    return (books.select(*keep, rows.alias("rows")).where(F.size("rows") >= start)
            .withColumn("width", width)
            .select(*keep, F.posexplode(F.slice(full, start, F.size("rows"))).alias("at", "cells"))
            .groupBy(*keep, "cells").agg((F.min("at") + 1).alias("line")))


def grids(books: DataFrame, rows: Column, start: int, *keep: str, numeric: bool = False) -> DataFrame:
    """A plate grid as ``*keep, row, c1..c12``: sheet rows from ``start`` on hold a row letter and
    twelve cells; rows without a letter are dropped."""
    def value(i: int) -> Column:
        text = F.get("cells", F.lit(i))
        return number(text) if numeric else text

    return (distinct_lines(books, rows, start, *keep)
            .select(*keep, F.get("cells", F.lit(0)).alias("row"), *[value(i).alias(c) for i, c in enumerate(GRID_COLUMNS, 1)])
            .where(F.col("row").isNotNull()).distinct())
