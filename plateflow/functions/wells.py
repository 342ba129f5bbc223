"""Well coordinates on a 96-well plate: rows A..H, columns 1..12."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_LETTERS = "ABCDEFGH"
N_COLUMNS = 12


def row_index(row: Column) -> Column:
    """0 for A (or a) .. 7 for H; NULL for any other row text."""
    up = F.upper(row)
    return F.when(up.isin(list(ROW_LETTERS)), F.ascii(up) - F.lit(65))


def well_pos(row: Column, col: Column) -> Column:
    """Row-major well index ``row_index * 12 + column - 1``."""
    return (row_index(row) * N_COLUMNS + col - 1).cast("int")


def well_id(row: Column, col: Column, upper: bool = True) -> Column:
    """``A`` and ``3`` give ``A3``; the row letter is upper-cased unless ``upper`` is False."""
    letter = F.upper(row) if upper else row
    return F.concat(letter, col.cast("string"))
