"""Saved stages: where intermediate and output tables are written and read back.

Outputs are never overwritten in place. Each run of a job writes a new
folder ``<table>/run=<run id>`` (run ids sort by start time), and readers take
the newest complete run. A rerun after a stop therefore replaces the visible
output without appending to it twice, and no existing files are removed.
Spark writes each folder through its output committer, so a stopped write
leaves only ``_temporary`` files, which readers ignore.

Scratch tables live under the shared folder named by ``spark.checkpoint.dir``;
that setting is read from the session and never changed here.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RUN_COLUMN = "run"


def checkpoint_base(spark: SparkSession) -> str:
    """The shared scratch folder of the session (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        # A context-level folder is a subfolder chosen by Spark; use its parent.
        current = spark.sparkContext.getCheckpointDir()
        base = current.rsplit("/", 1)[0] if current else None
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return base.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this library's tables under the session's shared scratch folder."""
    return "/".join([checkpoint_base(spark), "postlens", *parts])


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same partitions twice (for
    example numbering rows by partition), so a recomputation after a lost
    executor cannot produce a different layout.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_base(spark))
    return df.checkpoint(eager=True)


def keep(frame: DataFrame) -> DataFrame:
    """Write a frame below the session's checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``: later steps survive lost executors without repeating the work, row
    numbers stay as they are, and the planner knows the size. Parquet takes a fraction of a checkpoint's space.
    """
    spark = frame.sparkSession
    path = work_dir(spark, "kept", uuid.uuid4().hex)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def new_run_id() -> str:
    """A run id that sorts by start time and is unique across concurrent runs."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_path(table_dir: str, run_id: str) -> str:
    return f"{table_dir.rstrip('/')}/{RUN_COLUMN}={run_id}"


def write_stage(
    df: DataFrame,
    table_dir: str,
    run_id: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as Parquet into a new run folder of ``table_dir``; returns that folder."""
    path = run_path(table_dir, run_id or new_run_id())
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, table_dir: str, run_id: str | None = None) -> str:
    """Write ``df`` as CSV into a new run folder of ``table_dir`` (see :func:`write_csv_folder`)."""
    return write_csv_folder(df, run_path(table_dir, run_id or new_run_id()))


def write_csv_folder(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV into the new folder ``path``: header, ``NA`` for NULL, quoted multi-line text."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def _file_system(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path`` (any scheme the cluster supports)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def file_listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """``(file, bytes, modification time)`` of every file under ``path``, sorted; empty if absent.

    Read from the file system's listing, without opening any file.
    """
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), int(status.getLen()), int(status.getModificationTime())))
    return sorted(found)


def complete_runs(spark: SparkSession, table_dir: str) -> list[str]:
    """Run ids of ``table_dir`` whose write finished (``_SUCCESS`` present), oldest first."""
    fs, hpath = _file_system(spark, table_dir)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    runs = []
    prefix = RUN_COLUMN + "="
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                runs.append(name[len(prefix):])
    return sorted(runs)


def read_stage(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete run of a table written by :func:`write_stage`.

    The run is picked from the folder listing, so no data is scanned to find it.
    """
    runs = complete_runs(spark, table_dir)
    if not runs:
        raise FileNotFoundError(f"no complete run under {table_dir}")
    return read_run(spark, run_path(table_dir, runs[-1]))


def read_run(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """One run folder written by :func:`write_stage`.

    ``schema`` fixes the column types, partition columns included, instead of
    inferring them from folder names.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def stage_exists(spark: SparkSession, table_dir: str) -> bool:
    """True when ``table_dir`` holds at least one complete run."""
    return bool(complete_runs(spark, table_dir))


def export_deidentified(df: DataFrame, table_dir: str, run_id: str | None = None) -> str:
    """Save a table without ``user_screen_name``.

    Named accounts keep their handle in ``user_name``: this drops a column and
    does not anonymise them.
    """
    return write_stage(df.drop("user_screen_name"), table_dir, run_id)
