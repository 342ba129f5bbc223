"""Plate grids to well tables.

Layouts and reader grids arrive as one row per plate row with twelve cells ``c1..c12``. Joins
between them happen at grid-row level, on the plate and the row letter, and the twelve cells
are unpacked afterwards with one generator: twelve times fewer rows cross the shuffle than a
well-level join, and the result is the same because a well is fixed by its letter and column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions.wells import N_COLUMNS, well_id, well_pos
from plateflow.sources.tables import nan_to_null

_COLS = range(1, N_COLUMNS + 1)


def _cells(fields: dict[str, callable]) -> F.Column:
    """One struct per column 1..12 holding ``col`` and the named per-column values."""
    return F.inline(F.array(*[
        F.struct(F.lit(j).alias("col"), *[make(j).alias(name) for name, make in fields.items()])
        for j in _COLS]))


def layout_wells(layout: DataFrame, upper: bool = True) -> DataFrame:
    """One row per layout cell: ``plate_id, pos, well, row_label, col, label``.

    Empty wells are kept with a NULL label. ``well`` upper-cases the row letter unless
    ``upper`` is False; ``pos`` is NULL for a letter outside A..H.
    """
    out = layout.select("plate_id", F.col("row").alias("row_label"),
                        _cells({"label": lambda j: F.col(f"c{j}")}))
    return out.select("plate_id", well_pos(F.col("row_label"), F.col("col")).alias("pos"),
                      well_id(F.col("row_label"), F.col("col"), upper).alias("well"),
                      "row_label", "col", "label")


def read_wells(reads: DataFrame) -> DataFrame:
    """One row per reader cell: ``plate_id, read, pos, well, row, col, od, read_at, loaded_at``.

    NaN readings become NULL; NULL cells stay as NULL readings.
    """
    out = reads.select("plate_id", "read", "row", "read_at", "loaded_at",
                       _cells({"od": lambda j: nan_to_null(F.col(f"c{j}"))}))
    return out.select("plate_id", "read", well_pos(F.col("row"), F.col("col")).alias("pos"),
                      well_id(F.col("row"), F.col("col")).alias("well"), "row", "col", "od",
                      "read_at", "loaded_at")


_HOW = {"full": "full", "reads": "left", "layout": "right", "inner": "inner"}


def join_grids(layout: DataFrame, reads: DataFrame, how: str = "reads",
               by_coordinate: bool = False, every_read: bool = False) -> DataFrame:
    """Join layout labels to readings well by well.

    ``how`` is ``reads`` (every reading, NULL label where the layout lacks the row), ``full``
    (also layout rows with no reading, with ``read`` and ``od`` NULL), ``layout`` or ``inner``.
    The join is on plate and upper-cased row letter, or on the row text as given when
    ``by_coordinate`` is True. A plate with two different grid rows for one letter yields
    every combination. With ``every_read`` the whole layout meets each read of its plate, so a
    well that a read lacks keeps the read's name.

    Returns ``plate_id, read, pos, well, row, col, sample, od``.
    """
    letter = (lambda c: c) if by_coordinate else F.upper
    r = reads.select("plate_id", "read", letter(F.col("row")).alias("letter"),
                     F.col("row").alias("r_row"), *[F.col(f"c{j}").alias(f"r{j}") for j in _COLS])
    lay = layout.select("plate_id", letter(F.col("row")).alias("letter"),
                        F.col("row").alias("l_row"),
                        *[F.col(f"c{j}").alias(f"l{j}") for j in _COLS])
    keys = ["plate_id", "letter"]
    if every_read:
        lay = lay.join(reads.select("plate_id", "read").distinct(), "plate_id", "left")
        keys.append("read")
    joined = r.join(lay, keys, _HOW[how])
    row_text = F.coalesce(F.col("l_row"), F.col("r_row")) if by_coordinate else F.col("letter")
    out = joined.select("plate_id", "read", row_text.alias("row"),
                        _cells({"sample": lambda j: F.col(f"l{j}"),
                                "od": lambda j: nan_to_null(F.col(f"r{j}"))}))
    return out.select("plate_id", "read", well_pos(F.col("row"), F.col("col")).alias("pos"),
                      well_id(F.col("row"), F.col("col")).alias("well"), "row", "col",
                      "sample", "od")
