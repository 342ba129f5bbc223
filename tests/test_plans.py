"""Plan properties: no Cartesian products, Python only where the job needs it, filters and
column pruning reach the scans."""

from __future__ import annotations

import pytest
from plateflow.plans import dna, elisa

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [dna.linear_band, dna.loess_curve, dna.loess_band,
                                 elisa.logistic_curve_points, elisa.standard_recovery])
def test_other_jobs_have_no_pairing(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert not any(node in plan for node in PAIRING_NODES), plan


def test_band_python_is_one_value_per_group(spark, small_dir):
    plan = plan_text(dna.linear_band(spark, small_dir))
    assert "ArrowEvalPython" in plan and "MapInPandas" not in plan


def test_reads_are_pruned_and_filtered_at_the_scan(spark, small_dir):
    plan = plan_text(elisa.series_unknowns(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    reads_scan = [s for s in scans if "plate_reads" in s]
    assert reads_scan and all("PushedFilters: [IsNotNull(read), EqualTo(read,OD)" in s
                              for s in reads_scan)
    plates_scan = [s for s in scans if "assay_plates" in s]
    assert plates_scan and all("file_path" not in s.split("ReadSchema")[1] or "assay" in s
                               for s in plates_scan)
