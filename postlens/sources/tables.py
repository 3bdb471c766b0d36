"""Raw input tables and their declared schemas.

All readers take the folder that holds the tables as an argument. Schemas are
declared, never inferred, and only the columns a job needs are read, so the
Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The twelve post columns every release carries, picked by name.
POST_COLUMNS = (
    "user_screen_name",
    "user_reported_location",
    "follower_count",
    "account_creation_date",
    "account_language",
    "tweet_language",
    "tweet_text",
    "tweet_time",
    "quote_count",
    "reply_count",
    "like_count",
    "retweet_count",
)

COUNT_COLUMNS = ("quote_count", "reply_count", "like_count", "retweet_count")

POSTS_RAW_SCHEMA = T.StructType(
    [
        T.StructField("tweetid", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in POST_COLUMNS]
)

RELEASE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("chunk_no", T.IntegerType()),
        T.StructField("content", T.StringType()),
    ]
)

RELEASE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("released", T.DateType()),
        T.StructField("shard", T.IntegerType()),
    ]
)

FOLLOWER_BANDS_SCHEMA = T.StructType(
    [
        T.StructField("band_pos", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("lo", T.LongType()),
        T.StructField("hi", T.LongType()),
    ]
)

SCHEMAS = {
    "posts_raw": POSTS_RAW_SCHEMA,
    "release_csv": RELEASE_CSV_SCHEMA,
    "release_files": RELEASE_FILES_SCHEMA,
    "follower_bands": FOLLOWER_BANDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def posts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts_raw")


def release_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "release_csv")


def release_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "release_files")


def follower_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follower_bands")
