"""Jobs whose results no SQL states exactly, checked against brute force or round trips on
the smallest table set."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from plateflow.plans import elisa


def test_quantified_unknowns_lie_on_their_curve(spark, tables_dir):
    models = {m.plate_id: m for m in elisa.logistic_fit(spark, tables_dir).collect()}
    rows = elisa.logistic_quantify(spark, tables_dir).where(
        F.col("conc_diluted").isNotNull()).collect()
    assert rows
    for r in rows:
        m = models[r.plate_id]
        assert m.status == "converged"
        # The power of the sum by logarithms: very large E and very steep curves need it.
        z = m.b * math.log(r.conc_diluted / m.c)
        od = m.d + (m.a - m.d) * math.exp(-m.e * (max(z, 0.0) + math.log1p(math.exp(-abs(z)))))
        assert od == pytest.approx(r.od, rel=1e-6, abs=1e-9)


def test_parameter_table_has_seven_terms_per_converged_plate(spark, tables_dir):
    models = {m.plate_id: m for m in elisa.logistic_fit(spark, tables_dir).collect()
              if m.status == "converged"}
    table = elisa.logistic_parameter_table(spark, tables_dir).collect()
    by_plate: dict[int, dict[str, object]] = {}
    for r in table:
        by_plate.setdefault(r.plate_id, {})[r.term] = r
    assert set(by_plate) == set(models)
    for pid, terms in by_plate.items():
        assert sorted(terms) == sorted(["A", "B", "C", "D", "E", "R^2", "MSE"])
        m = models[pid]
        for term, name in (("A", "a"), ("B", "b"), ("C", "c"), ("D", "d"), ("E", "e")):
            assert terms[term].estimate == pytest.approx(getattr(m, name), rel=1e-12)
            shown = float(terms[term].display)
            assert shown == pytest.approx(getattr(m, name), rel=0.05, abs=1e-12)
        assert "e" in terms["MSE"].display


def test_fit_status_summary_adds_up(spark, tables_dir):
    fits = elisa.logistic_fit(spark, tables_dir).collect()
    out = elisa.fit_status_summary(spark, tables_dir).collect()
    for r in out:
        assert r.converged + r.failed == r.fitted <= r.plates
    assert sum(r.converged for r in out) == sum(1 for f in fits if f.status == "converged")


def test_standard_recovery_round_trip(spark, tables_dir):
    rows = elisa.standard_recovery(spark, tables_dir).collect()
    assert rows
    for r in rows:
        if r.back is not None:
            assert r.recovery == pytest.approx(r.back / r.conc, rel=1e-12)
            assert math.isfinite(r.back)
        else:
            assert r.recovery is None
