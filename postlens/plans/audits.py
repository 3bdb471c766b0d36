"""Validation reports on the raw releases, run before any cleaning.

They count, and never remove: every job keeps every record,
repeats included. Each report is a single aggregate whose partial (map-side)
step shrinks the data before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import columns as C
from postlens.operators.lookups import broadcast_if_small

AUDITED_COLUMNS = (
    "follower_count",
    "quote_count",
    "reply_count",
    "like_count",
    "retweet_count",
    "account_creation_date",
    "tweet_time",
    "tweet_language",
)


def _invalid(column: str) -> Column:
    """True for a present raw value that fails the typed rule of its column."""
    c = F.col(column)
    if column == "account_creation_date":
        bad = C.parse_date(c).isNull()
    elif column == "tweet_time":
        bad = C.parse_post_time(c).isNull()
    elif column == "tweet_language":
        bad = ~C.is_kept_language(c)
    else:
        bad = C.parse_count(c).isNull()
    return ~C.missing_text(c) & bad


def raw_value_audit(raw: DataFrame) -> DataFrame:
    """Per file and column: records, missing values and present values that fail to parse."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in AUDITED_COLUMNS:
        aggs.append(F.count_if(C.missing_text(c)).alias(f"m_{c}"))
        aggs.append(F.count_if(_invalid(c)).alias(f"i_{c}"))
    per_file = raw.groupBy("source_file").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"m_{c}").alias("missing"),
                F.col(f"i_{c}").alias("invalid"),
            )
            for c in AUDITED_COLUMNS
        ]
    )
    return per_file.select("source_file", "rows", F.inline(entries)).select(
        "source_file", "column_name", "rows", "missing", "invalid"
    )


def release_labels(raw: DataFrame, docs: DataFrame, csv_records: DataFrame) -> DataFrame:
    """Release label and record count of every release file, files without a record included."""
    counts = raw.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("records"))
    counts = counts.unionByName(
        csv_records.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("records"))
    ).unionByName(docs.select("file_name", F.lit(0).cast("bigint").alias("records")))
    files = counts.groupBy("file_name").agg(F.sum("records").cast("bigint").alias("records"))
    return files.select("file_name", C.dataset_from_filename("file_name").alias("dataset"), "records")


def language_mix_by_dataset(raw: DataFrame, release_files: DataFrame) -> DataFrame:
    """Records per release label and post language before the en/ru filter, and whether the filter keeps them."""
    lookup = broadcast_if_small(
        release_files.select(F.col("file_name").alias("_file"), F.col("dataset"))
    )
    counts = raw.groupBy("source_file", "tweet_language").agg(F.count(F.lit(1)).alias("records"))
    labelled = counts.join(lookup, counts["source_file"] == lookup["_file"], "left")
    return labelled.groupBy("dataset", "tweet_language").agg(
        F.sum("records").cast("bigint").alias("records")
    ).select(
        "dataset",
        "tweet_language",
        C.is_kept_language("tweet_language").alias("kept"),
        "records",
    )


def repeated_post_audit(raw: DataFrame) -> DataFrame:
    """Post ids on more than one row: rows, files, and byte-identical re-deliveries.

    Places, then files, then ids are counted, each from the counts before it.
    """
    places = raw.groupBy("tweetid", "source_file", "line_no").agg(F.count(F.lit(1)).alias("rows"))
    files = places.groupBy("tweetid", "source_file").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("places")
    )
    ids = files.groupBy("tweetid").agg(
        F.sum("rows").alias("rows"), F.count("source_file").alias("files"), F.sum("places").alias("places")
    )
    return ids.where(F.col("rows") > 1).select(
        "tweetid", "rows", "files", (F.col("rows") - F.col("places")).alias("exact_repeats")
    )


CURRENT_COLUMNS = (
    "tweetid", "source_file", "dataset", "user_screen_name", "user_reported_location", "follower_count",
    "account_creation_date", "tweet_language", "tweet_text", "date_time", "quote_count", "reply_count", "like_count",
    "retweet_count",
)


def current_posts(typed: DataFrame, release_files: DataFrame) -> DataFrame:
    """One current version of every post: the one in the file released last, and how many files hold the post.

    Files of one day are ordered by name, records of a file by line. A file that isn't listed counts as oldest.
    Records without an id can't be matched, so each keeps a row of its own.
    """
    released = broadcast_if_small(release_files.select(F.col("file_name").alias("_file"), "released"))
    known = typed.where("tweetid is not null").join(released, F.col("source_file") == F.col("_file"), "left")
    post = Window.partitionBy("tweetid")
    newest = post.orderBy(F.desc_nulls_last("released"), F.desc("source_file"), F.desc("line_no"))
    ranked = known.withColumns({
        "_rank": F.row_number().over(newest), "files": F.size(F.collect_set("source_file").over(post)).cast("bigint"),
    })
    single = typed.where("tweetid is null").withColumn("files", F.lit(1).cast("bigint"))
    return ranked.where("_rank = 1").select(*CURRENT_COLUMNS, "files").unionByName(
        single.select(*CURRENT_COLUMNS, "files"))
