"""Adding a release to the store: reruns change nothing and a half-written run is ignored."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import rows_of
from postlens.plans import incremental as INC
from postlens.plans import merging as M
from postlens.sources import stages, tables

RELEASE = "rel_2020_08"


def _rows(df):
    return rows_of(df.toPandas())


def test_reapply_and_restart_give_the_full_rebuild(spark, small_dir):
    full = _rows(M.merge_releases(spark, small_dir))
    store_dir = tempfile.mkdtemp(prefix="store-test-", dir="/tmp")
    store = INC.build_store(spark, small_dir, os.path.join(store_dir, "s"), exclude=[RELEASE])
    bands = tables.follower_bands(spark, small_dir)
    without = _rows(store.combined(bands))
    assert without != full

    assert _rows(INC.add_release(spark, small_dir, store, RELEASE)) == full
    # Applying the same release again replaces its rows and changes nothing.
    assert _rows(INC.add_release(spark, small_dir, store, RELEASE)) == full

    # A later run stopped after its first part: only the presence part exists.
    kept = INC.kept_release(spark, small_dir, RELEASE)
    _, presence = M.release_parts(kept)
    stopped = presence.withColumn("_first_language", F.lit("en")).withColumn("_last_language", F.lit("ru"))
    stages.write_stage(stopped, f"{store.store_dir}/presence", stages.new_run_id(), partition_by=["dataset"])
    assert _rows(store.combined(bands)) == full
    # A run stopped while it wrote its second part: files are there, but the write didn't finish.
    run = stages.new_run_id()
    stages.write_stage(stopped, f"{store.store_dir}/presence", run, partition_by=["dataset"])
    half = stages.write_stage(M.release_parts(kept)[0].limit(3), f"{store.store_dir}/rolled", run, partition_by=["dataset"])
    os.remove(os.path.join(half, "_SUCCESS"))
    assert _rows(store.combined(bands)) == full
    # Restarting the stopped run completes it with the same result.
    assert _rows(INC.add_release(spark, small_dir, store, RELEASE)) == full
