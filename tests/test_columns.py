"""Parsing and labelling columns on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postlens.functions import columns as C


def _one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_parse_count_accepts_only_integer_text(spark):
    values = ["12", " 7 ", "-3", "", "NA", "12.5", None, "1e3", "99999999999999999999", "٣"]
    assert _one_col(spark, values, C.parse_count) == [12, 7, -3, None, None, None, None, None, None, None]


def test_parse_date_rejects_impossible_days(spark):
    values = ["2016-02-29", "2015-02-29", "2016-02-30", "2016-2-3", "junk", None]
    assert _one_col(spark, values, C.parse_date) == [dt.date(2016, 2, 29), None, None, None, None, None]


def test_post_time_keeps_wall_clock_digits(spark):
    values = [
        "2016-11-08 23:59",
        "2016-11-08 23:59:42",  # seconds are dropped
        "2016-11-08",  # date only: no minute, no time
        "2016-02-30 10:00",  # impossible day
        "2016-03-27 02:30",  # in a daylight-saving gap in Moscow and Europe
        "garbage",
        None,
    ]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Moscow", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = _one_col(spark, values, C.parse_post_time)
            assert got == [
                dt.datetime(2016, 11, 8, 23, 59),
                dt.datetime(2016, 11, 8, 23, 59),
                None,
                None,
                dt.datetime(2016, 3, 27, 2, 30),
                None,
                None,
            ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_calendar_fields(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 8, 31, 23, 59),)], "t timestamp_ntz")
    row = df.select(
        C.post_date("t").alias("d"),
        C.month_start(C.post_date("t")).alias("m"),
        C.quarter_start(C.post_date("t")).alias("q"),
    ).first()
    assert (row.d, row.m, row.q) == (dt.date(2016, 8, 31), dt.date(2016, 8, 1), dt.date(2016, 7, 1))


def test_missing_and_clean_text(spark):
    # Made-up profile locations for the test.
    values = ["  Moscow ", "", "NA", " NA ", None, "Москва 🙂"]
    assert _one_col(spark, values, C.clean_text) == ["Moscow", None, None, None, None, "Москва 🙂"]


def test_name_type_by_length(spark):
    values = ["a" * 15, "a" * 16, "f" * 64, "ANONreal", None]
    assert _one_col(spark, values, C.name_type) == ["REAL", "ANON", "ANON", "REAL", "ANON"]


def test_account_class_counts_anon_prefix_as_anonymous(spark):
    # Made-up handles for the test.
    values = ["ANON-3", "ANONreal", "anon-3", "Nuta_e"]
    assert _one_col(spark, values, C.account_class) == [
        "Anonymous users",
        "Anonymous users",
        "Named users",
        "Named users",
    ]


def test_dataset_from_filename(spark):
    values = [
        "hashed_rel_2020_02_tweets_csv_hashed_10.csv",
        "hashed_rel_2020_02_tweets_csv_hashed_2.csv",
        "origin_archive_tweets_csv_hashed.csv",
        "plain.csv",
    ]
    assert _one_col(spark, values, C.dataset_from_filename) == [
        "rel_2020_02",
        "rel_2020_02",
        "origin_archive",
        "plain.csv",
    ]


def test_total_interactions_counts_missing_as_zero(spark):
    df = spark.createDataFrame([(1, None, 3, None), (None, None, None, None)], "q long, r long, l long, t long")
    got = [r[0] for r in df.select(C.total_interactions("q", "r", "l", "t")).collect()]
    assert got == [4, 0]


def test_rounding_and_formatting(spark):
    df = spark.createDataFrame([(1, 32, 28.5, 1234567.891, 67.0)], "a long, b long, x double, y double, z double")
    row = df.select(
        C.percent_even("a", "b").alias("pct"),
        C.round_even(F.lit(2.5), 0).alias("r"),
        C.format_thousands("y", 2).alias("th"),
        C.format_plain("x").alias("p1"),
        C.format_plain("z").alias("p2"),
        C.format_plain(F.lit(1.0e17)).alias("p3"),
    ).first()
    assert row.pct == 3.12
    assert row.r == 2.0
    assert row.th == "1,234,567.89"
    assert (row.p1, row.p2, row.p3) == ("28.5", "67", "100000000000000000")


def test_null_safe_key_separates_null_positions(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    hashes = [r[0] for r in df.select(F.xxhash64(*C.null_safe_key("x", "y"))).collect()]
    assert hashes[0] != hashes[1]
