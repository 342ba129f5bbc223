"""Instrument results cross the network once, and rosters only as padding, in any session."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from plateflow.operators.reports import pad_groups
from plateflow.plans import inventory, reports
from plateflow.session import PLATE_JOINS
from plateflow.sources import tables

# Made up for the tests: one plate with a repeated result.
CELLS = ", ".join(f"c{j} string" for j in range(1, 13))


@pytest.fixture
def folder(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    write("plate_layouts", [(1, "A", "Pt1T1", "Pt2T1", *[None] * 10)], f"plate_id long, row string, {CELLS}")
    write("multiplex_results", [(1, "1(1,A1)", "Unknown1", "IL-6", "5.5", 90)] * 2 + [(1, "2(1,A2)", "Unknown2", "IL-6", "< 2", 90)],
          "plate_id long, location string, sample string, analyte string, value string, total_events int")
    write("assay_plates", [(1, "/x/GT#1.xlsx", "multiplex", "IL-6", dt.datetime(2025, 1, 1), None, None, 1.0)],
          "plate_id long, file_path string, assay string, panel string, run_at timestamp, start_conc double, "
          "standard_dilution double, sample_dilution double")
    before = {k: spark.conf.get(k) for k in (PLATE_JOINS, "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set(PLATE_JOINS, "true")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield str(tmp_path)
    for key, value in before.items():
        spark.conf.set(key, value)


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _keys(df) -> set[str]:
    """The columns that rows are dealt out by, for every shuffle of the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)}


def test_results_and_layouts_are_shuffled_once_each(spark, folder):
    assert _shuffles(tables.multiplex_results(spark, folder)) == 1
    joined = reports.labelled_multiplex_results(spark, folder)
    assert _shuffles(joined) == 2
    assert sorted((r.well, r.value, r.label) for r in joined.collect()) == [("A1", "5.5", "Pt1T1"), ("A2", "< 2", "Pt2T1")]


def test_groups_without_cells_are_padded(spark):
    cells = spark.createDataFrame([(1, 2, "5"), (1, None, "6")], "plate_id long, patient int, t1 string")
    groups = spark.createDataFrame([(1, 2), (3, 1)], "plate_id long, roster int")
    out = pad_groups(cells, ["plate_id"], "roster", groups).collect()
    assert sorted(map(tuple, out), key=str) == [(1, 1, None), (1, 2, "5"), (1, None, "6"), (3, 1, None)]


def test_multiplex_report_deals_rows_out_by_plate_only(spark, folder):
    out = reports.multiplex_report(spark, folder)
    assert _keys(out) == {"plate_id"}
    rows = {r.patient: (r.name, r.t1) for r in out.collect()}
    assert len(rows) == 106 and rows[1] == ("IL-6", "5.5") and rows[2] == ("IL-6", "< 2") and rows[3] == (None, None)


def test_late_arrivals_shuffle_by_plate_only(spark, folder):
    at = "plate_id long, loaded_at timestamp"
    late = [(1, dt.datetime(2025, 2, 1))] * 2
    for name in ("plate_reads", "multiplex_results"):
        spark.createDataFrame(late, at).write.mode("overwrite").parquet(tables.table_path(folder, name))
    out = inventory.late_arrivals(spark, folder)
    assert _keys(out) == {"plate_id"}
    assert sorted((r.source, r.late_rows, r.rows) for r in out.collect()) == [("multiplex_results", 1, 1), ("plate_reads", 1, 1)]
