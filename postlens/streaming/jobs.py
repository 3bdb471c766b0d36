"""Structured Streaming versions of ingest and rollup.

All three streams read their table as a file stream (new Parquet files in a
folder are new input), keep their progress in a checkpoint folder, and write
through ``foreachBatch``: every micro-batch writes its output into a folder
named by the batch id (plus a unique attempt suffix), and readers keep one
attempt per batch id. A restart after a stop resumes from the checkpoint, and
a micro-batch that is replayed after a failure is counted once - nothing is
lost or doubled.

* :func:`daily_volume_stream` - a running count of kept posts per language
  and day, held in Spark's state store (update mode), so each micro-batch
  writes only the days it changed; readers take the latest row per day.
* :func:`rollup_stream` - the later releases' account-day rollup. Each
  micro-batch pre-aggregates its own records per account-day (text pieces
  keep their file position) and appends that partial. The rollup is the merge
  of all partials, made when it is read, so each arrival costs only its own
  size. No record is dropped for lateness: a late record simply joins
  its account-day's partials. Aliases and bilingual classes are derived from
  all arrived records when the rollup is built.
* :func:`csv_ingest_stream` - parses arriving CSV documents (stateless; the
  record numbers already follow file order, so documents may arrive in any
  order) and writes parsed and quarantined records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.functions import columns as C
from postlens.plans import cleaning as CL
from postlens.plans import posts as P
from postlens.sources import csv_documents, stages, tables

BATCH_DIGITS = 20
# Files that one micro-batch reads at most.
FILES_PER_BATCH = 1000


def _batch_run(batch_id: int) -> str:
    return f"{batch_id:0{BATCH_DIGITS}d}-{uuid.uuid4().hex[:8]}"


def read_batches(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame:
    """All micro-batch outputs of a table, one finished attempt per batch id."""
    attempts = {run[:BATCH_DIGITS]: run for run in stages.complete_runs(spark, table_dir)}
    reader = spark.read.option("basePath", table_dir)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*[stages.run_path(table_dir, run) for run in attempts.values()]).drop(stages.RUN_COLUMN)


def _file_stream(spark: SparkSession, folder: str, name: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """A table as a stream, whether it is one file, several files or folders of part files."""
    reader = spark.readStream.schema(tables.SCHEMAS[name]).option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{name}*.parquet")


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ daily volume


def daily_volume_stream(spark: SparkSession, data_dir: str, out_dir: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Run the daily-volume stream over the ``posts_raw`` files of ``data_dir``; return the counts."""
    raw = _file_stream(spark, data_dir, "posts_raw", max_files)
    kept = raw.where(C.is_kept_language("tweet_language")).select(
        "tweet_language", C.post_date(C.parse_post_time("tweet_time")).alias("date")
    )
    counts = kept.groupBy("tweet_language", "date").agg(F.count(F.lit(1)).alias("num_tweets"))
    table_dir = f"{out_dir}/daily_volume"

    def write(batch: DataFrame, batch_id: int) -> None:
        stages.write_stage(batch.withColumn("_batch", F.lit(batch_id)), table_dir, _batch_run(batch_id))

    _run(counts.writeStream.outputMode("update").foreachBatch(write), f"{out_dir}/_checkpoint")
    return latest_daily_volume(spark, table_dir)


def latest_daily_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest count of every language and day written by the stream."""
    rows = read_batches(spark, table_dir)
    newest = Window.partitionBy("tweet_language", "date").orderBy(F.col("_batch").desc())
    return (
        rows.withColumn("_r", F.row_number().over(newest))
        .where(F.col("_r") == 1)
        .select("tweet_language", "date", F.col("num_tweets").cast("bigint").alias("num_tweets"))
    )


# ------------------------------------------------------------------ account-day rollup


def partial_rollup(kept: DataFrame) -> DataFrame:
    """Pre-aggregate kept posts per account-day; text pieces keep their file position."""
    return kept.groupBy("batch", *CL.SCREEN_NAME_KEYS).agg(
        F.collect_list(
            F.struct("source_file", "line_no", F.coalesce("tweet_text", F.lit("NA")).alias("text"))
        ).alias("pieces"),
        F.count(F.lit(1)).alias("num_tweets"),
        F.sum("like_count").alias("num_likes"),
        F.sum("reply_count").alias("num_replies"),
        F.sum("quote_count").alias("num_quote"),
        F.sum("tot_interactions").alias("num_interactions"),
        F.sum("follower_count").alias("follower_sum"),
        F.count("follower_count").alias("follower_n"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge partial rollups into the rollup keyed by screen name (as ``rollup_by_screen_name``)."""
    merged = partials.groupBy("batch", *CL.SCREEN_NAME_KEYS).agg(
        F.flatten(F.collect_list("pieces")).alias("pieces"),
        F.sum("num_tweets").alias("num_tweets"),
        F.sum("num_likes").alias("num_likes"),
        F.sum("num_replies").alias("num_replies"),
        F.sum("num_quote").alias("num_quote"),
        F.sum("num_interactions").alias("num_interactions"),
        F.sum("follower_sum").alias("follower_sum"),
        F.sum("follower_n").alias("follower_n"),
    )
    ordered = F.array_sort("pieces")  # by source_file, then line_no
    return merged.select(
        "batch",
        *CL.SCREEN_NAME_KEYS,
        F.array_join(F.transform(ordered, lambda p: p["text"]), "\n").alias("comb_text"),
        F.col("num_tweets").cast("bigint").alias("num_tweets"),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("num_likes", "num_replies", "num_quote", "num_interactions")
        ],
        F.try_divide(F.col("follower_sum").cast("double"), F.col("follower_n")).alias("follower_count"),
    )


def rollup_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    batch: str = P.NEW,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run the rollup stream over one batch's ``posts_raw`` records; return the rollup."""
    files = P.ReleaseFiles.load(tables.release_files(spark, data_dir))
    raw = _file_stream(spark, data_dir, "posts_raw", max_files)
    typed = P.type_posts(raw, files).where(F.col("batch") == batch)
    kept = CL.kept_posts(typed)
    partial_dir = f"{out_dir}/partials"
    presence_dir = f"{out_dir}/presence"

    def write(micro: DataFrame, batch_id: int) -> None:
        # Every post lies in some partial row, so the languages are taken from the partials just written.
        path = stages.write_stage(partial_rollup(micro), partial_dir, _batch_run(batch_id))
        written = stages.read_run(spark, path)
        stages.write_stage(
            CL.language_presence(written, ("batch", "dataset", "user_screen_name")), presence_dir, _batch_run(batch_id)
        )

    _run(kept.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")
    if stages.stage_exists(spark, partial_dir):
        return current_rollup(spark, out_dir, batch)
    return spark.createDataFrame([], current_rollup_schema())


def current_rollup(spark: SparkSession, out_dir: str, batch: str = P.NEW) -> DataFrame:
    """The rollup over every record arrived so far, with aliases and classes over them all."""
    partials = read_batches(spark, f"{out_dir}/partials")
    presence = read_batches(spark, f"{out_dir}/presence")
    per_name = CL.merge_presence(presence, "user_screen_name")
    accounts = stages.checkpoint_reliably(CL.accounts_from_presence(per_name, P.ALIAS_OFFSETS[batch]))
    return CL.attach_accounts(merge_partials(partials), accounts).select(*CL.ROLLUP_COLUMNS)


def current_rollup_schema() -> str:
    return (
        "user_name string, user_screen_name string, date date, tweet_language string, "
        "bilingual_account string, user_reported_location string, dataset string, comb_text string, "
        "num_tweets bigint, num_likes bigint, num_replies bigint, num_quote bigint, "
        "num_interactions bigint, follower_count double"
    )


# ------------------------------------------------------------------ CSV documents

CSV_STREAM_COLUMNS = ("tweetid", "source_file", "line_no", "user_screen_name", "tweet_language", "tweet_text", "tweet_time")


def csv_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Run the CSV-document stream over ``release_csv`` files; return the parsed records."""
    docs = _file_stream(spark, data_dir, "release_csv", max_files)
    parsed = csv_documents.flag_quarantined(csv_documents.parse_documents(docs))
    records_dir = f"{out_dir}/records"

    def write(micro: DataFrame, batch_id: int) -> None:
        stages.write_stage(micro, records_dir, _batch_run(batch_id), partition_by=[csv_documents.QUARANTINED])

    _run(parsed.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")
    if not stages.stage_exists(spark, records_dir):
        return spark.createDataFrame([], ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in CSV_STREAM_COLUMNS))
    return csv_documents.parsed_records(read_batches(spark, records_dir, parsed.schema)).select(*CSV_STREAM_COLUMNS)


# ------------------------------------------------------------------ named entry points


def _fresh_dir(spark: SparkSession, name: str) -> str:
    return stages.work_dir(spark, "streams", name, stages.new_run_id())


def stream_account_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later releases' account-day rollup maintained by a stream over ``posts_raw``."""
    return rollup_stream(spark, data_dir, _fresh_dir(spark, "account_day_rollup"))


def stream_daily_volume_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of kept posts per language and day over the ``posts_raw`` stream."""
    return daily_volume_stream(spark, data_dir, _fresh_dir(spark, "daily_volume"))


def stream_csv_release_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records of the ``release_csv`` documents, ingested as a stream."""
    return csv_ingest_stream(spark, data_dir, _fresh_dir(spark, "csv_ingest"))
