"""Streams resume from their checkpoint: files arriving after a stop are added once, nothing twice."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import rows_of
from postlens.plans import reference_sql
from postlens.sources import stages
from postlens.streaming import jobs as STREAM


def _arrivals(small_dir: str, parts: int = 3):
    """A folder for arriving files, the release lookup already in it, and the post files to deliver."""
    folder = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    pq.write_table(pq.read_table(os.path.join(small_dir, "release_files.parquet")), os.path.join(folder, "release_files.parquet"))
    posts = pq.read_table(os.path.join(small_dir, "posts_raw.parquet"))
    step = -(-posts.num_rows // parts)
    chunks = [posts.slice(i * step, step) for i in range(parts)]
    return folder, chunks


def _deliver(folder: str, chunk, n: int) -> None:
    pq.write_table(chunk, os.path.join(folder, f"posts_raw_{n:03d}.parquet"))


def _oracle(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW posts_raw AS SELECT * FROM read_parquet('{folder}/posts_raw_*.parquet')")
    con.execute(f"CREATE VIEW release_files AS SELECT * FROM read_parquet('{folder}/release_files.parquet')")
    return con.execute(sql).df()


def test_rollup_stream_resumes_after_a_stop(spark, small_dir):
    folder, chunks = _arrivals(small_dir)
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    _deliver(folder, chunks[0], 0)
    _deliver(folder, chunks[1], 1)
    STREAM.rollup_stream(spark, folder, out, max_files=1)
    # Stopped; one more file arrives; the stream is started again on the same folders.
    _deliver(folder, chunks[2], 2)
    resumed = STREAM.rollup_stream(spark, folder, out, max_files=1)
    want = _oracle(folder, reference_sql.STREAM_ACCOUNT_DAY_ROLLUP_SQL)
    assert rows_of(resumed.toPandas()) == rows_of(want)
    # A restart with nothing new changes nothing.
    again = STREAM.rollup_stream(spark, folder, out)
    assert rows_of(again.toPandas()) == rows_of(want)


def _as_folders(small_dir: str, name: str, parts: int = 4) -> tuple[str, list]:
    """A data folder whose table is a folder of part files, as large tables are saved, and the parts to deliver."""
    folder = tempfile.mkdtemp(prefix="stream-folder-", dir="/tmp")
    os.mkdir(os.path.join(folder, f"{name}.parquet"))
    pq.write_table(pq.read_table(os.path.join(small_dir, "release_files.parquet")), os.path.join(folder, "release_files.parquet"))
    whole = pq.read_table(os.path.join(small_dir, f"{name}.parquet"))
    step = -(-whole.num_rows // parts)
    return folder, [whole.slice(i * step, step) for i in range(parts)]


@pytest.mark.parametrize(("stream", "name", "sql"), [
    (STREAM.rollup_stream, "posts_raw", reference_sql.STREAM_ACCOUNT_DAY_ROLLUP_SQL),
    (STREAM.daily_volume_stream, "posts_raw", reference_sql.STREAM_DAILY_VOLUME_BY_LANGUAGE_SQL),
    (STREAM.csv_ingest_stream, "release_csv", reference_sql.STREAM_CSV_RELEASE_INGEST_SQL),
])
def test_streams_read_folders_of_part_files_and_resume(spark, small_dir, duckdb_views, stream, name, sql):
    folder, chunks = _as_folders(small_dir, name)
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    for n, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"{name}.parquet", f"part-{n}.parquet"))
        if n in (1, 3):  # started, stopped, and started again with new files
            found = stream(spark, folder, out, max_files=1)
    assert rows_of(found.toPandas()) == rows_of(duckdb_views(small_dir).execute(sql).df())


def test_unfinished_attempts_are_ignored(spark):
    table = tempfile.mkdtemp(prefix="attempts-", dir="/tmp")
    finished = f"{0:0{STREAM.BATCH_DIGITS}d}-1"
    stages.write_stage(spark.range(100), table, finished)
    stopped = stages.write_stage(spark.range(3), table, f"{0:0{STREAM.BATCH_DIGITS}d}-9")
    os.remove(os.path.join(stopped, "_SUCCESS"))
    assert STREAM.read_batches(spark, table).count() == 100


def test_daily_volume_stream_resumes_after_a_stop(spark, small_dir):
    folder, chunks = _arrivals(small_dir)
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    _deliver(folder, chunks[0], 0)
    STREAM.daily_volume_stream(spark, folder, out)
    _deliver(folder, chunks[1], 1)
    _deliver(folder, chunks[2], 2)
    resumed = STREAM.daily_volume_stream(spark, folder, out, max_files=1)
    want = _oracle(folder, reference_sql.STREAM_DAILY_VOLUME_BY_LANGUAGE_SQL)
    assert rows_of(resumed.toPandas()) == rows_of(want)
