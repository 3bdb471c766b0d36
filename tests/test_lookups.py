"""Band assignment: the first matching band wins, whatever the number of bands."""

from __future__ import annotations

from postlens.operators.lookups import assign_bands

SCHEMA = "band_pos int, label string, lo double, hi double"


def test_closed_ranges_and_gaps(spark):
    bands = spark.createDataFrame([(1, "low", 0.0, 10.0), (2, "high", 20.0, 30.0)], SCHEMA)
    df = spark.createDataFrame([(0.0,), (10.0,), (15.0,), (20.0,), (31.0,), (None,)], "v double")
    got = [tuple(r) for r in assign_bands(df, "v", bands, "label", "pos").collect()]
    assert got == [(0.0, "low", 1), (10.0, "low", 1), (15.0, None, None), (20.0, "high", 2), (31.0, None, None), (None, None, None)]


def test_many_overlapping_bands_never_double_a_row(spark):
    bands = spark.createDataFrame([(i, f"b{i}", float(i), float(i + 50)) for i in range(300, 0, -1)], SCHEMA)
    df = spark.createDataFrame([(float(v),) for v in range(400)], "v double")
    got = {r.v: r.follower_strata for r in assign_bands(df, "v", bands).collect()}
    assert len(got) == 400
    assert got == {float(v): f"b{max(1, v - 50)}" if 1 <= v <= 350 else None for v in range(400)}
