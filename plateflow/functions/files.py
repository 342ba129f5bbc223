"""Workbook file names: lock files, cohort rosters and output names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cohort rule of the lab: a file name with the exact text GT# has a roster of patients
# 1..106; any other name 1..210.
GT_COHORT_TAG = "GT#"
GT_ROSTER_SIZE = 106
DEFAULT_ROSTER_SIZE = 210


def file_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_lock_file(path: Column) -> Column:
    """Editor lock files (``~$name.xlsx``) hold no data: a ``~`` in the file name."""
    return file_name(path).contains("~")


def roster_size(path: Column) -> Column:
    return (F.when(path.contains(GT_COHORT_TAG), F.lit(GT_ROSTER_SIZE))
            .otherwise(F.lit(DEFAULT_ROSTER_SIZE)).cast("int"))


def output_name(path: Column) -> Column:
    """The file name with its first ``.xlsx`` replaced by ``.csv`` (unchanged if absent)."""
    name = file_name(path)
    pos = F.instr(name, ".xlsx")
    return F.when(pos > 0, F.concat(F.substr(name, F.lit(1), pos - 1), F.lit(".csv"),
                                    F.substr(name, pos + 5))).otherwise(name)


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")
