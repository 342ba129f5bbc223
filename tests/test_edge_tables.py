"""Inputs at the edge of what a job can fit, report or ingest."""

from __future__ import annotations

import pytest

from plateflow.operators.standards import dilution_series_levels
from plateflow.plans import dna, reports
from plateflow.sources.tables import plates, read_table


@pytest.mark.parametrize("job", [dna.loess_curve, dna.loess_band])
def test_plates_without_a_curve_do_not_stop_the_others(spark, odd_dir, job):
    rows = job(spark, odd_dir).collect()  # evaluates every column
    assert any(r.fit is None for r in rows) and any(r.fit is not None for r in rows)


def test_dilution_factor_of_zero(spark):
    config = spark.createDataFrame([(1, 100.0, 0.0), (2, 100.0, 2.0)],
                                   "plate_id long, start_conc double, standard_dilution double")
    got = {(r.plate_id, r.level): r.conc for r in dilution_series_levels(config).collect()}
    assert got[1, 2] is None and got[2, 2] == 50.0


def test_every_multiplex_plate_has_its_roster(spark, small_dir):
    wanted = {r[0] for r in plates(spark, small_dir).where("assay = 'multiplex' and panel is not null")
              .select("plate_id").collect()}
    assert {r[0] for r in reports.fixed_panel_multiplex_report(spark, small_dir).select("plate_id")
            .distinct().collect()} == wanted
