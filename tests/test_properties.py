"""Properties that hold whatever the data: offsets vanish after blank correction, results
do not depend on partitioning, row order or other plates."""

# Sample labels, readings and instrument rows below are made up for the tests.

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plateflow.operators import blanks
from plateflow.plans import elisa, reports

WELLS = "plate_id long, read string, pos int, well string, sample string, od double"


def _wells(spark, offset=0.0):
    rows = []
    for plate in (1, 2):
        for pos in range(24):
            label = "BLANK" if pos < 2 else (f"S{pos // 2}" if pos < 16 else f"{pos}T1")
            od = None if (plate, pos) == (2, 20) else 0.05 + 0.1 * pos + 0.01 * plate
            rows.append((plate, "OD", pos, f"A{pos + 1}", label,
                         None if od is None else od + offset * plate))
    return spark.createDataFrame(rows, WELLS)


def _rows(df):
    return sorted((r.plate_id, r.pos, None if r.od is None else round(r.od, 9))
                  for r in df.collect())


def test_constant_offset_vanishes_after_blank_correction(spark):
    assert _rows(blanks.correct_blanks(_wells(spark))) == \
        _rows(blanks.correct_blanks(_wells(spark, offset=0.37)))


def test_plates_do_not_affect_each_other(spark):
    both = blanks.correct_blanks(_wells(spark)).where(F.col("plate_id") == 1)
    alone = blanks.correct_blanks(_wells(spark).where(F.col("plate_id") == 1))
    assert _rows(both) == _rows(alone)


def _stable(row) -> str:
    """A row's text with floats at 10 significant digits: partial aggregates merge in
    partition order, which moves the last bits of a sum."""
    return repr(tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row))


@pytest.mark.parametrize("job", [elisa.elisa_linear_quantify, reports.singleplex_report])
def test_results_do_not_depend_on_shuffle_partitions(spark, small_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(_stable, job(spark, small_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(_stable, job(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_plate_drift_counts_every_top_standard(spark, small_dir):
    out = elisa.plate_drift(spark, small_dir).collect()
    tops = (elisa.dilution_standards(spark, small_dir)
            .where((F.col("level") == 1) & F.col("od").isNotNull()).count())
    assert sum(r.plates for r in out) == tops
    for r in out:
        assert r.min_top <= r.median_top <= r.max_top
