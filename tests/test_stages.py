"""Saved stages: the newest complete run is read, unfinished runs are ignored."""

from __future__ import annotations

import os
import tempfile

from postlens.sources import stages


def test_newest_complete_run_wins(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="stage-test-", dir="/tmp"), "t")
    stages.write_stage(spark.range(3), table, "20200101T000000000000-aaaa")
    stages.write_stage(spark.range(5), table, "20200102T000000000000-bbbb")
    assert stages.read_stage(spark, table).count() == 5
    # A later run whose write never finished (no _SUCCESS marker) is not read.
    unfinished = stages.run_path(table, "20200103T000000000000-cccc")
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(unfinished)
    assert not os.path.exists(os.path.join(unfinished, "_SUCCESS"))
    assert stages.complete_runs(spark, table) == ["20200101T000000000000-aaaa", "20200102T000000000000-bbbb"]
    assert stages.read_stage(spark, table).count() == 5


def test_missing_stage(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="stage-test-", dir="/tmp"), "none")
    assert not stages.stage_exists(spark, missing)
    assert stages.file_listing(spark, missing) == []
