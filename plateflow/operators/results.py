"""Instrument exports: wide multiplex results to the long table the jobs read.

A multiplex instrument writes one row per well with one column per analyte (and a
``Total Events`` column); the jobs work on the long form, one row per well and analyte. The
analytes are whatever columns the export holds beside the identifying ones, so any panel
works.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_results(wide: DataFrame, ids: Sequence[str] = ("plate_id", "location", "sample"),
                 drop: Sequence[str] = ("total_events",), analytes: Sequence[str] | None = None,
                 name: str = "analyte", value: str = "value") -> DataFrame:
    """One row per identifying row and analyte column: ``*ids, analyte, value``.

    ``analytes`` picks the analyte columns (by default every column outside ``ids`` and
    ``drop``); cells are cast to text first, since results mix numbers and censored text,
    and empty cells are kept as NULL values.
    """
    keep = list(ids)
    cols = list(analytes) if analytes is not None else [
        c for c in wide.columns if c not in keep and c not in drop]
    text = wide.select(*keep, *[F.col(f"`{c}`").cast("string").alias(c) for c in cols])
    return text.unpivot(keep, cols, name, value)
