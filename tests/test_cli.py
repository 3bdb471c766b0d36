"""The command-line entry point: every named query is listed and one runs into a new folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from conftest import rows_of
from postlens import cli
from postlens.plans import queries as Q


def test_lists_the_named_queries(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    for name in ("merge_releases", "daily_volume_stats", "sample_and_export", "stream_account_day_rollup"):
        assert name in names
    assert all(not n.startswith("_") for n in names)


def test_runs_a_query_into_a_new_folder(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-", dir="/tmp"), "daily")
    assert cli.main(["daily_volume_by_language", small_dir, out]) == 0
    written = spark.read.parquet(out)
    assert rows_of(written.toPandas()) == rows_of(Q.daily_volume_by_language(spark, small_dir).toPandas())
    csv_out = out + "_csv"
    assert cli.main(["daily_volume_stats", small_dir, csv_out, "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(csv_out).count() == 2


def test_languages_are_an_option_of_the_cleaning_jobs(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-", dir="/tmp"), "days")
    assert cli.main(["clean_original_archive", small_dir, out, "--languages", "en,de"]) == 0
    languages = {r[0] for r in spark.read.parquet(out).select("tweet_language").distinct().collect()}
    assert languages == {"en", "de"}
    with pytest.raises(SystemExit):
        cli.main(["daily_volume", small_dir, out, "--languages", "en"])
