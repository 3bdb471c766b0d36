"""Typed post records and the selection of one batch.

A *batch* is either the original archive (``original``) or all later releases
(``new``); ``release_files`` says which file belongs to which. The CSV
documents of ``release_csv`` belong to the later releases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import columns as C
from postlens.operators.lookups import BROADCAST_MAX_ROWS
from postlens.sources import csv_documents, tables

ORIGINAL = "original"
NEW = "new"
BATCHES = (ORIGINAL, NEW)

# Alias numbering of each batch starts after this offset; later releases are
# numbered after the hashed accounts of the original archive.
ALIAS_OFFSETS = {ORIGINAL: 0, NEW: 2942}

TYPED_COLUMNS = (
    "tweetid",
    "source_file",
    "line_no",
    "batch",
    "dataset",
    "user_screen_name",
    "user_reported_location",
    "follower_count",
    "account_creation_date",
    "account_language",
    "tweet_language",
    "tweet_text",
    "date_time",
    "quote_count",
    "reply_count",
    "like_count",
    "retweet_count",
)


@dataclass(frozen=True)
class ReleaseFiles:
    """Batch and release label of each release file.

    File names (one short row per file, like a folder listing) become literals of the batch filter, so it always reaches
    the Parquet scan. Labels are joined: a label then costs the same, however many files there are.
    """

    rows: tuple[tuple[str, str, str], ...]
    labels: DataFrame

    @classmethod
    def load(cls, release_files: DataFrame) -> ReleaseFiles:
        table = release_files.select("file_name", "batch", "dataset").dropDuplicates(["file_name"])
        rows = tuple((r.file_name, r.batch, r.dataset) for r in table.toLocalIterator())
        labels = table.select(
            F.col("file_name").alias("_file"),
            F.col("batch").alias("_batch"),
            F.when(F.col("batch") == ORIGINAL, ORIGINAL).otherwise(F.col("dataset")).alias("_dataset"),
        )
        return cls(rows, F.broadcast(labels) if len(rows) <= BROADCAST_MAX_ROWS else labels)

    def files_of(self, batch: str) -> list[str]:
        return [f for f, b, _ in self.rows if b == batch]

    def label_columns(self, df: DataFrame, file_col: str = "source_file") -> DataFrame:
        """Add ``batch`` and ``dataset`` by file name.

        ``dataset`` is ``original`` for the first archive and the release label
        of the file otherwise.
        """
        labelled = df.join(self.labels, F.col(file_col) == F.col("_file"), "left")
        return labelled.withColumns({"batch": F.col("_batch"), "dataset": F.col("_dataset")}).drop("_file", "_batch", "_dataset")


def type_posts(raw: DataFrame, files: ReleaseFiles) -> DataFrame:
    """Typed columns for raw post records; one row per record, repeats kept.

    Counts and follower counts become bigint when they are integer text, the
    creation date a date when valid, the post time a zone-free timestamp from
    its leading minutes; anything unparsable is NULL. The location is trimmed
    with empty and ``NA`` as NULL. ``dataset`` is ``original`` for the first
    archive and the release label otherwise.
    """
    labelled = files.label_columns(raw)
    tweetid = F.col("tweetid")
    if dict(raw.dtypes)["tweetid"] == "string":
        tweetid = C.parse_count(tweetid)
    return labelled.select(
        tweetid.alias("tweetid"),
        "source_file",
        F.col("line_no").cast("bigint").alias("line_no"),
        "batch",
        "dataset",
        "user_screen_name",
        C.clean_text("user_reported_location").alias("user_reported_location"),
        C.parse_count("follower_count").alias("follower_count"),
        C.parse_date("account_creation_date").alias("account_creation_date"),
        "account_language",
        "tweet_language",
        "tweet_text",
        C.parse_post_time("tweet_time").alias("date_time"),
        *[C.parse_count(c).alias(c) for c in tables.COUNT_COLUMNS],
    )


def typed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``posts_raw`` record with typed columns (repeats kept)."""
    files = ReleaseFiles.load(tables.release_files(spark, data_dir))
    return type_posts(tables.posts_raw(spark, data_dir), files)


def ingest_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanly parsed records of the ``release_csv`` documents (string columns)."""
    parsed = csv_documents.parse_documents(tables.release_csv(spark, data_dir))
    return csv_documents.parsed_records(parsed)


def batch_posts(
    spark: SparkSession,
    data_dir: str,
    batch: str,
    releases: list[str] | None = None,
    csv_records: DataFrame | None = None,
) -> DataFrame:
    """Typed records of one batch: its ``posts_raw`` files and, for ``new``, the CSV documents.

    ``releases`` optionally restricts the batch to some release labels; the
    restriction becomes a file-name filter that reaches the Parquet scan.
    ``csv_records`` gives already parsed records of the CSV documents (as
    written by the ingest job) so they are not parsed again.
    """
    if batch not in BATCHES:
        raise ValueError(f"batch must be one of {BATCHES}, got {batch!r}")
    files = ReleaseFiles.load(tables.release_files(spark, data_dir))
    names = files.files_of(batch)
    if releases is not None:
        names = [f for f, _, d in files.rows if f in names and d in releases]
    raw = tables.posts_raw(spark, data_dir).where(F.col("source_file").isin(names))
    typed = type_posts(raw, files).where(F.col("batch") == batch)
    if batch == NEW:
        if csv_records is None:
            docs = tables.release_csv(spark, data_dir)
            if releases is not None:
                docs = docs.where(_of_releases("file_name", files, releases))
            csv_records = csv_documents.parsed_records(csv_documents.parse_documents(docs))
        elif releases is not None:
            csv_records = csv_records.where(_of_releases("source_file", files, releases))
        typed = typed.unionByName(type_later_records(csv_records, files))
    if releases is not None:
        typed = typed.where(F.col("dataset").isin(releases))
    return typed


def _of_releases(file_col: str, files: ReleaseFiles, releases: list[str]) -> Column:
    listed = [f for f, _, d in files.rows if d in releases]
    return F.col(file_col).isin(listed) | C.dataset_from_filename(file_col).isin(releases)


def type_later_records(records: DataFrame, files: ReleaseFiles) -> DataFrame:
    """Typed CSV records of later releases. The label of a file that isn't listed follows from its name."""
    dataset = F.coalesce(F.col("dataset"), C.dataset_from_filename("source_file"))
    return type_posts(records, files).withColumns({"batch": F.lit(NEW), "dataset": dataset})
