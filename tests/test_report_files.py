"""The CSV files that report jobs write."""

from __future__ import annotations

import csv
from pathlib import Path

from plateflow.plans.reports import write_directory_report


def test_one_file_per_workbook(spark, tmp_path):
    rows = [(1, "Plate #1", 2, "5, 6", None), (1, "Plate #1", 1, None, ' a "b"'), (1, "Plate #1", None, "7", None),
            (2, "Plate #1", 1, "8", None), (3, "Other", 1, "9", None)]
    report = spark.createDataFrame(rows, "plate_id long, output_name string, patient int, t1 string, t2 string")
    write_directory_report(report, str(tmp_path / "csv"))
    files = {f.parent.name: list(csv.reader(f.open())) for f in (tmp_path / "csv").rglob("*.csv")}
    head = ["patient", "t1", "t2"]
    assert files == {"plate_id=1": [head, ["1", "", ' a "b"'], ["2", "5, 6", ""], ["", "7", ""]],
                     "plate_id=2": [head, ["1", "8", ""]], "plate_id=3": [head, ["1", "9", ""]]}
