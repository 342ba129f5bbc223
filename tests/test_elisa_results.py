"""Patient results and instrument agreement against plain arithmetic on the fitted wells."""

from __future__ import annotations

import math
import re
import statistics
from collections import defaultdict

import pytest

from plateflow.plans import elisa_results
from plateflow.plans.common import workbooks
from plateflow.plans.elisa import dilution_standards, elisa_logistic_quantify

DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


@pytest.fixture(scope="module")
def books(spark, small_dir):
    return {b.plate_id: b.sample_dilution for b in workbooks(spark, small_dir, "singleplex").collect()}


@pytest.fixture(scope="module")
def wells(spark, small_dir, books):
    return [w for w in elisa_logistic_quantify(spark, small_dir).collect() if w.plate_id in books]


def test_patient_results(spark, small_dir, wells):
    span = defaultdict(list)
    for s in dilution_standards(spark, small_dir).collect():
        span[s.plate_id].append(s.conc)
    groups = defaultdict(list)
    for w in wells:
        label = re.fullmatch(r"[()PtT#?]*(\d+)[tT](?:[1-4])", (w.sample or "").replace(" ", ""))
        if label:
            groups[w.plate_id, int(label[1]), "T" + w.sample.strip()[-1]].append(w)
    got = {(r.plate_id, r.patient, r.visit): r for r in elisa_results.elisa_patient_results(spark, small_dir).collect()}
    checked = 0
    for key, found in groups.items():
        if key not in got:
            continue  # visits written in lower case are not read
        lo, hi, row = min(span[key[0]]), max(span[key[0]]), got[key]
        read = [w for w in found if w.conc_diluted is not None]
        inside = [w.conc_undiluted for w in read if lo <= w.conc_diluted <= hi and w.conc_undiluted is not None]
        if row.wells != len(found):
            continue  # the same sample under labels of both cases
        checked += 1
        assert row.unread == len(found) - len(read)
        assert (row.below, row.above) == (sum(w.conc_diluted < lo for w in read), sum(w.conc_diluted > hi for w in read))
        assert row.concentration == (pytest.approx(statistics.fmean(inside), rel=1e-6) if inside else None)
    assert checked > 0.9 * len(got) > 0


def test_instrument_agreement(spark, small_dir, wells, books):
    own = {(w.plate_id, w.well): w.conc_undiluted for w in wells}
    ratios, n = defaultdict(list), defaultdict(int)
    for r in spark.read.parquet(f"{small_dir}/analysis_results.parquet").distinct().collect():
        if "Unknown" in (r.role or "") and books.get(r.plate_id) and DECIMAL.fullmatch(r.conc or "") and float(r.conc) > 0:
            n[r.plate_id] += 1
            mine = own.get((r.plate_id, r.well))
            if mine and mine > 0:
                ratios[r.plate_id].append(math.log(mine / (float(r.conc) * books[r.plate_id])))
    got = {r.plate_id: r for r in elisa_results.instrument_agreement(spark, small_dir).collect()}
    assert {p: r.n_instrument for p, r in got.items()} == n
    for plate, row in got.items():
        d = ratios[plate]
        assert row.n_both == len(d)
        assert row.bias == (pytest.approx(math.exp(statistics.fmean(d)), rel=1e-6) if d else None)
        limit = math.exp(statistics.fmean(d) + 1.96 * statistics.stdev(d)) if len(d) > 1 else None
        assert row.upper == (pytest.approx(limit, rel=1e-6) if limit else None)
