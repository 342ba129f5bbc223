"""Stream ingest and upsert: repeats removed, bad rows quarantined, restarts lose nothing."""

# Sample labels, readings and instrument rows below are made up for the tests.

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from plateflow.streaming import upsert

MX = ("plate_id long, location string, sample string, analyte string, value string, "
      "total_events int, loaded_at timestamp")
T0 = dt.datetime(2025, 1, 1)


def _rows(first: int, count: int):
    return [(1, f"{i}(1,A{i % 12 + 1})", "Unknown1", "IL-6", f"{i}.5", 50, T0)
            for i in range(first, first + count)]


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, MX).coalesce(1).write.parquet(os.path.join(folder, name))


def test_upsert_later_rows_win_and_reruns_change_nothing(spark, tmp_path):
    target = str(tmp_path / "target")
    t1, t2 = T0, T0 + dt.timedelta(days=30)
    first = spark.createDataFrame([(1, "1(1,A1)", "Unknown1", "IL-6", "1.0", 5, t1),
                                   (1, "2(1,A2)", "Unknown1", "IL-6", "2.0", 5, t1)], MX)
    second = spark.createDataFrame([(1, "1(1,A1)", "Unknown1", "IL-6", "9.0", 6, t2),
                                    (1, "3(1,A3)", "Unknown1", "IL-6", None, None, t2),
                                    (1, "3(1,A3)", "Unknown1", "IL-6", "0.5", None, t2)], MX)
    upsert.upsert_results(spark, target, first)
    upsert.upsert_results(spark, target, second)
    once = sorted(tuple(r) for r in upsert.read_results(spark, target).collect())
    upsert.upsert_results(spark, target, second)
    twice = sorted(tuple(r) for r in upsert.read_results(spark, target).collect())
    assert once == twice
    values = {r[1]: r[4] for r in once}
    assert values == {"1(1,A1)": "9.0", "2(1,A2)": "2.0", "3(1,A3)": "0.5"}


def test_upsert_order_of_arrivals_does_not_matter(spark, tmp_path):
    rows = [(1, "1(1,A1)", "Unknown1", "IL-6", v, 5, T0 + dt.timedelta(days=d))
            for v, d in (("1.0", 0), ("3.0", 2), ("2.0", 1), ("4.0", 2))]
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    for r in rows:
        upsert.upsert_results(spark, a, spark.createDataFrame([r], MX))
    for r in reversed(rows):
        upsert.upsert_results(spark, b, spark.createDataFrame([r], MX))
    ra = upsert.read_results(spark, a).select("value").collect()
    rb = upsert.read_results(spark, b).select("value").collect()
    assert [r.value for r in ra] == [r.value for r in rb] == ["4.0"]
    assert upsert.read_results(spark, a).where(F.col("value") == "4.0").count() == 1


def test_upsert_appends_only_what_changes(spark, tmp_path):
    """A merge adds rows for new and later versions only; one that is run again adds none."""
    target = str(tmp_path / "target")
    stored = lambda: spark.read.parquet(target).count()
    rows = [(p, "1(1,A1)", "Unknown1", "IL-6", "1.0", 5, T0) for p in range(0, 4000, 100)]
    upsert.upsert_results(spark, target, spark.createDataFrame(rows, MX))
    assert stored() == 40 and len([d for d in os.listdir(target) if d.startswith("plates=")]) == 4
    later = [(700, "1(1,A1)", "Unknown1", "IL-6", "2.0", 5, T0 + dt.timedelta(days=1)),
             (800, "1(1,A1)", "Unknown1", "IL-6", "0.5", 5, T0 - dt.timedelta(days=1)),
             (900, "1(1,A1)", "Unknown1", "IL-6", None, 5, T0)]
    for _ in range(2):
        upsert.upsert_results(spark, target, spark.createDataFrame(later + rows[:3], MX))
        assert stored() == 41
    out = {r.plate_id: r.value for r in upsert.read_results(spark, target).collect()}
    assert len(out) == 40 and out[700] == "2.0" and out[800] == out[900] == "1.0"


def test_upsert_of_nothing_creates_an_empty_table(spark, tmp_path):
    target = str(tmp_path / "target")
    upsert.upsert_results(spark, target, spark.createDataFrame([], MX))
    assert upsert.read_results(spark, target).count() == 0
