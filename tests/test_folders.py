"""Reports from raw workbooks; all workbooks here are made up for the test."""

from __future__ import annotations

import csv
import datetime

from plateflow.plans import folders
from plateflow.sources.sheets import cell, grids, sheet

FILES = ("workbook_id long, file_path string, modified_at timestamp, "
         "sheets array<struct<name string, rows array<array<string>>>>")
HEAD = [None, *map(str, range(1, 13))]
DAY = datetime.datetime(2024, 1, 1)


def book(spark, tmp_path, *files):
    rows = [(i, path, DAY + datetime.timedelta(days=day), list(sheets.items())) for i, path, day, sheets in files]
    spark.createDataFrame(rows, FILES).write.parquet(str(tmp_path / "workbooks.parquet"))
    return str(tmp_path)


def analysis(*rows, g37="20"):
    return [["Report"], *[[]] * 35, [None] * 6 + [g37] if g37 else ["x"], ["No.", "Sample", "Well"], *rows]


def test_mixed_folder(spark, tmp_path):
    layout = [HEAD, ["A", "S1", "Pt2T1", "Pt2T1", "Pt107T2"], ["b", None, "Pt3T1"], [None, "Pt9T1"]]
    results = [["Location", "Sample", "IL-6", "PAI 1", "Total Events"],
               ["9(1,A3)", "Unknown1", "5", "< 1", "90"], ["10(1,A2)", "Unknown1", "7"],
               ["9(1,A3)", "Unknown1", "5", "< 1", "90"], ["3(1,A1)", "Standard1", "4", "4", "3"], ["1(1,b2)", "Unknown2", None, "8"]]
    single = analysis(["1", "Unknown1", "A2", None, None, None, "2"], ["2", "Unknown1", "A2", None, None, None, "2"],
                      ["2", "Unknown1", "A2", None, None, None, "2"], ["3", "Unknown2", "B2", None, None, None, "NaN"],
                      ["4", "Unknown2", "A3", None, None, None, "-"], ["5", "Unknown2"])
    titled = [["Layout"], HEAD, ["a", None, "PT#2 T1", "2T3"], ["B", None, "4T1"]]
    folder = book(spark, tmp_path,
                  (1, "/in/P 1 GT#.xlsx", 0, {"Layout": layout, "Results": results}),
                  (2, "/in/P 2 GT#.xlsx", 0, {"OD": [HEAD], "Layout": titled, "Analysis": single}),
                  (3, "/in/~$P 2 GT#.xlsx", 0, {}), (4, "/in/Orders.xlsx", 0, {"Sheet1": [["Item"]]}), (5, "/in/empty", 0, {}),
                  (6, "/in/P 6 GT#.xlsx", 0, {"Layout": titled, "Analysis": analysis(*single[38:], g37=None)}))
    got = folders.workbook_folder_reports(spark, folder, str(tmp_path / "out")).collect()
    rows = {(r.workbook_id, r.analyte, r.patient): tuple(r)[5:] for r in got}
    assert len(rows) == len(got) == 2 * 108 + 106 + 106 + 2
    assert {k: v for k, v in rows.items() if any(v)} == {
        (1, "IL-6", 2): ("IL-6", "7, 5", None, None, None), (1, "PAI 1", 2): ("PAI 1", "< 1", None, None, None),
        (1, "IL-6", 3): ("IL-6", None, None, None, None), (1, "PAI 1", 3): ("PAI 1", "8", None, None, None),
        (1, "IL-6", 107): ("IL-6", None, None, None, None), (1, "PAI 1", 107): ("PAI 1", None, None, None, None),
        # the standard's well has a label, but no patient and no unknown result
        (1, "IL-6", None): ("IL-6", None, None, None, None), (1, "PAI 1", None): ("PAI 1", None, None, None, None),
        (2, None, 2): (None, "40, 40", None, "0", None)}
    assert [tuple(r)[:5] for r in got if r.kind == "other"] == [(4, "Orders.csv", "other", None, None), (5, "empty", "other", None, None)]
    assert {f.parent.name for f in (tmp_path / "out/csv").rglob("part-*.csv")} == {"workbook_id=1", "workbook_id=2", "workbook_id=6"}


def test_separate_layouts(spark, tmp_path):
    def layout(first):
        return {"Study": [HEAD, ["A", "Standard 1 [10 ng/uL]", "Standard 2 [20 ng/uL]", first, "s"], ["B", "s"]]}

    reads = {"TOP": [HEAD, ["A", "1", "2", "3", "bad"], ["B", "4"]], "BOTTOM": [HEAD, ["a", "2", "4", "6", "8"], ["B", "10"]]}
    folder = book(spark, tmp_path,
                  (1, "/in/Plate-Readings/11_x.xlsx", 0, reads), (2, "/in/Plate-Layouts/11_old.xlsx", 1, layout("old")),
                  (3, "/in/Plate-Layouts/11_new.xlsx", 2, layout("new")), (4, "/in/Plate-Layouts/~$11_new.xlsx", 3, layout("lock")),
                  (5, "/in/Plate-Readings/12_x.xlsx", 0, reads), (6, "/in/Plate-Layouts/13_x.xlsx", 0, layout("alone")))
    got = folders.separate_layout_dna_report(spark, folder, str(tmp_path / "out")).where("sample is not null").collect()
    # B1 comes first: rows go column by column
    assert [(r.workbook_id, r.sample, r.concentration and round(r.concentration, 6)) for r in sorted(got, key=lambda r: r.n)] == [
        (1, "s", 45.0), (1, "s", 40.0), (1, "new", 30.0), (1, "s", None), (1, "s", None)]
    lost = spark.read.parquet(str(tmp_path / "out/unmatched")).collect()
    assert {tuple(r) for r in lost} == {(5, "layout"), (6, "readings")}
    [file] = (tmp_path / "out/csv").rglob("part-*.csv")
    lines = list(csv.reader(file.open()))
    assert lines[0] == ["n", "sample", "concentration"] and [x[0] for x in lines[1:]] == [str(i) for i in range(1, len(lines))]
    assert ["NA", "NA"] in [x[1:] for x in lines]


def test_cells(spark):
    rows = [(1, [("S", [[], ["x", None, "7"], ["A", "1e2", "oops"]])]), (2, [])]
    books = spark.createDataFrame(rows, "plate_id long, sheets array<struct<name string, rows array<array<string>>>>")
    got = books.select(cell(sheet("S"), "C2"), cell(sheet("S"), "D2"), cell(sheet("S"), "A9"), cell(sheet("T"), "A1")).collect()
    assert [tuple(r) for r in got] == [("7", None, None, None), (None, None, None, None)]
    assert [tuple(r)[:5] for r in grids(books, sheet("S"), 3, "plate_id", numeric=True).collect()] == [(1, "A", 100.0, None, None)]
