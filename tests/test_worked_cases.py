"""Small numeric cases worked by hand from the formulas, on rows the tests build."""

# Sample labels, readings and instrument rows below are made up for the tests.

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from plateflow.functions import labels as L
from plateflow.functions.numbers import (censor_mark, censored_number, number_text,
                                         parse_dilution_number)
from plateflow.operators import blanks, loess
from plateflow.operators.standards import series_standards

WELLS = "plate_id long, read string, pos int, well string, sample string, od double"


def test_blank_correction_subtracts_mean_blank_and_drops_blanks(spark):
    wells = spark.createDataFrame([(1, "OD", 0, "A1", "BLANK", 0.04),
                                   (1, "OD", 1, "A2", "BLANK", 0.06),
                                   (1, "OD", 2, "A3", "98T1", 0.55)], WELLS)
    out = blanks.correct_blanks(wells).collect()
    assert [(r.sample, round(r.od, 12)) for r in out] == [("98T1", 0.5)]


def test_blank_correction_without_blank_gives_null(spark):
    wells = spark.createDataFrame([(1, "OD", 2, "A3", "Blank", 0.55)], WELLS)
    assert [r.od for r in blanks.correct_blanks(wells).collect()] == [None]


def test_series_standard_averages_replicates(spark):
    wells = spark.createDataFrame([(1, "OD", 25, "C2", "S3", 1.2),
                                   (1, "OD", 24, "C1", "S3", 1.0),
                                   (1, "OD", 30, "C7", "Sample", 0.3)], WELLS)
    config = spark.createDataFrame([(1, 1000.0, 2.0)],
                                   "plate_id long, start_conc double, standard_dilution double")
    [row] = series_standards(wells, config).collect()
    assert (row.sample, row.level, row.wells, row.n) == ("S3", 3, "C1 & C2", 2)
    assert row.od == pytest.approx(1.1) and row.conc == 250.0


def test_series_standard_with_null_replicate_is_null(spark):
    wells = spark.createDataFrame([(1, "OD", 24, "C1", "S3", 1.0),
                                   (1, "OD", 25, "C2", "S3", None)], WELLS)
    config = spark.createDataFrame([(1, 1000.0, 2.0)],
                                   "plate_id long, start_conc double, standard_dilution double")
    assert series_standards(wells, config).collect()[0].od is None


POINTS = [(0.1, 0.0), (0.3, 5.0), (0.4, 10.0), (0.9, 20.0)]


def _points(spark):
    return spark.createDataFrame([(1, "TOP", x, y) for x, y in POINTS],
                                 "plate_id long, read string, od double, concentration double")


def _planted_standards(spark):
    """Eight blank-corrected standards of a planted curve, in duplicate."""
    rows = []
    for r in range(8):
        conc = 1000 / 2 ** r
        od = 3.0 - 3.0 / (1 + (conc / 100) ** 1.2) ** 0.8
        rows += [(1, "OD", conc, od), (1, "OD", conc, od)]
    return spark.createDataFrame(rows, "plate_id long, read string, concentration double, od double")


def test_loess_curve_values(spark):
    curve = loess.local_fit(
        loess._points(_planted_standards(spark), ("plate_id", "read"), "concentration", "od")
        .select("*", F.explode(F.array(*[F.lit(v) for v in (10.0, 100.0, 500.0, 1000.0)]))
                .alias("x")), "x", loess.SPAN)
    got = {r.x: r.fit for r in curve.collect()}
    expected = {10.0: 0.143936951, 100.0: 1.287069553, 500.0: 2.425407315, 1000.0: 2.686246202}
    for x, v in expected.items():
        assert got[x] == pytest.approx(v, abs=1e-8)


def test_loess_curve_has_80_points(spark):
    out = loess.loess_curve(_planted_standards(spark)).collect()
    assert sorted(r.i for r in out) == list(range(80))


MODEL = "plate_id long, a double, b double, c double, d double, e double, status string"


def _model(spark):
    return spark.createDataFrame([(1, 0.05, 1.2, 100.0, 3.05, 0.8, "converged")], MODEL)


def test_dilution_scaling(spark):
    df = spark.createDataFrame([("-",), ("2.5",), ("-5.2",), ("abc",), ("7.9E-2",), ("NaN",),
                                ("> 500",), (None,)], "conc string")
    out = [r.v for r in df.select((parse_dilution_number(F.col("conc")) * 10).alias("v")).collect()]
    assert out[:3] == [0.0, 25.0, -52.0]
    assert out[4] == pytest.approx(0.79)
    assert out[3] is None and out[5:] == [None, None, None]


def test_number_text(spark):
    df = spark.createDataFrame([(62040.0,), (1e7,), (0.1 + 0.2,), (1.5e-10,), (None,),
                                (2120.312794612015,), (100000.0,), (1e15,)], "v double")
    out = [r.t for r in df.select(number_text(F.col("v")).alias("t")).collect()]
    assert out == ["62040", "10000000", "0.3", "1.5e-10", None, "2120.31279461201", "100000",
                   "1e+15"]


def test_number_text_agrees_with_printf(spark):
    import random
    import re

    rng = random.Random(7)
    values = [rng.uniform(0, 1000) * 10 ** rng.randint(-12, 18) for _ in range(3000)]
    values += [round(rng.uniform(0, 5000), rng.randint(0, 13)) for _ in range(3000)]
    values += [float(rng.randint(0, 10 ** rng.randint(1, 18))) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(number_text(F.col("v")).alias("t")).collect()]
    trim = re.compile(r"(\.\d*[1-9])0+(?=e|$)|\.0+(?=e|$)")
    want = [trim.sub(r"\1", "%.15g" % v) for v in values]
    assert got == want


def test_censored_values(spark):
    df = spark.createDataFrame([("< 1.220703125",), (">8000",), ("12.5",), ("NaN",), ("***",),
                                (" 4.9E+02 ",)], "value string")
    out = df.select(censor_mark(F.col("value")).alias("c"),
                    censored_number(F.col("value")).alias("n")).collect()
    assert [(r.c, r.n) for r in out] == [("lt", 1.220703125), ("gt", 8000.0), (None, 12.5),
                                         (None, None), (None, None), (None, 490.0)]


def test_patient_grammars(spark):
    df = spark.createDataFrame([("98T1",), ("PT#7T4",), ("Pt12t3",), ("pt7T1",)], "label string")
    out = df.select(L.patient_bare(F.col("label")).alias("bare"),
                    L.patient_optional_prefix(F.col("label")).alias("opt"),
                    L.patient_pt_prefix(F.col("label")).alias("pt")).collect()
    assert [r.bare for r in out] == [98, None, None, None]
    assert [r.opt for r in out] == [98, 7, 12, None]
    assert [r.pt for r in out] == [None, None, 12, None]


def test_visit_markers(spark):
    df = spark.createDataFrame([("Pt12T3",), ("98t1",), ("QC low",), ("98T5",)], "label string")
    out = df.select(L.first_visit(F.col("label")).alias("f"),
                    L.end_visit(F.col("label")).alias("e")).collect()
    assert [(r.f, r.e) for r in out] == [("T1", "T3"), ("T1", "T1"), (None, None), ("T5", "T5")]


def test_label_concentrations(spark):
    df = spark.createDataFrame([("Standard 3 [25 ng/uL]",), ("Standard 10 [0.5 ng/mL]",),
                                ("standard 2 [5ng/µL]",), ("Standard",)], "label string")
    out = df.select(L.standard_name(F.col("label")).alias("s"),
                    L.bracket_concentration(F.col("label")).alias("c"),
                    L.bracket_unit(F.col("label")).alias("u")).collect()
    assert [(r.s, r.c, r.u) for r in out] == [("Standard 3", 25.0, "ng/uL"),
                                              ("Standard 10", 0.5, "ng/mL"),
                                              ("standard 2", 5.0, "ng/µL"), (None, None, None)]


def test_loess_band_surrounds_the_curve(spark):
    noisy = _planted_standards(spark).withColumn(
        "od", F.col("od") + F.when(F.rand(5) > 0.5, 0.02).otherwise(-0.02))
    band = {r.i: r for r in loess.loess_band(noisy).collect()}
    curve = {r.i: r for r in loess.loess_curve(noisy).collect()}
    assert sorted(band) == list(range(80))
    for i, r in band.items():
        assert r.fit == pytest.approx(curve[i].fit, rel=1e-9, abs=1e-12)
        if r.fit is not None and r.lower is not None:
            assert r.lower <= r.fit <= r.upper
            assert r.upper - r.fit == pytest.approx(r.fit - r.lower, rel=1e-9, abs=1e-12)


def test_wide_results_to_long(spark):
    from plateflow.operators.results import long_results

    # Made-up instrument rows for the test.
    wide = spark.createDataFrame(
        [(1, "17(1,A3)", "Unknown1", "12.5", "< 1.22", 40), (1, "18(1,A4)", "Unknown2", None, "3", 41)],
        "plate_id long, location string, sample string, `IL-1 beta` string, `M-CSF` string, "
        "total_events int")
    out = sorted(tuple(r) for r in long_results(wide).collect())
    assert out == [(1, "17(1,A3)", "Unknown1", "IL-1 beta", "12.5"),
                   (1, "17(1,A3)", "Unknown1", "M-CSF", "< 1.22"),
                   (1, "18(1,A4)", "Unknown2", "IL-1 beta", None),
                   (1, "18(1,A4)", "Unknown2", "M-CSF", "3")]
