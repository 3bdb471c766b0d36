"""Jobs that start from CSV files, rewrite the combined table, or take accounts out of it."""

from __future__ import annotations

import csv
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from conftest import rows_of
from postlens.plans import cleaning as CL
from postlens.plans import jobs as J
from postlens.plans import merging as M
from postlens.plans import queries as Q
from postlens.sources import stages, tables
from test_csv_documents import HEADER


def _csv_folder(files):
    """Release files with made-up posts, the lookup that names the original archive, and an output folder."""
    folder = tempfile.mkdtemp(prefix="csv-job-", dir="/tmp")
    for name, rows in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            csv.writer(fh).writerows([HEADER, *rows])
    return folder, tempfile.mkdtemp(prefix="csv-job-out-", dir="/tmp")


def _post(n, name, language, text, *more):
    return [str(n), name, "", "10", "2015-01-01", "en", language, text, "2016-01-01 10:00", "1", "1", "1", "1", *more]


def test_from_csv_files_to_account_days_and_back(spark):
    folder, out = _csv_folder({
        "archive_tweets_csv_hashed.csv": [
            _post(1, "one", "en", "first,\nsecond line"), _post(2, "one", "uk", "NA"), _post(3, "one", "de", "nein"),
            _post(4, "two", "en", "too many", "extra")],
        "hashed_rel_x_tweets_csv_hashed_1.csv": [_post(5, "one", "ru", 'say "hi"'), _post(6, "x" * 20, "uk", "")[:9]],
    })
    release_files = spark.createDataFrame(
        [("archive_tweets_csv_hashed.csv", "archive", "original")], "file_name string, dataset string, batch string")
    days, outputs = J.clean_csv_folder(spark, folder, release_files, out, languages=("en", "ru", "uk"))
    got = {(r.dataset, r.tweet_language): (r.user_name, r.bilingual_account, r.comb_text) for r in days.collect()}
    assert got == {
        ("original", "en"): ("one", "Bilingual", "first,\nsecond line"), ("original", "uk"): ("one", "Bilingual", "NA"),
        ("rel_x", "ru"): ("one", "One Language", 'say "hi"'), ("rel_x", "uk"): ("ANON-2943", "One Language", "NA")}
    assert days.agg(F.sum("num_tweets")).first()[0] == 4
    quarantined = stages.read_run(spark, outputs["ingest"].paths["csv_quarantine"]).collect()
    assert [r.tweetid for r in quarantined] == ["4"]
    written = (spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", "NA")
               .csv(outputs["original"].paths["account_days_csv"]).collect())
    assert {r.comb_text for r in written} >= {"first,\nsecond line"}
    assert {r.user_reported_location for r in written} == {None}


def test_merging_again_writes_a_new_run(spark, small_dir):
    out = tempfile.mkdtemp(prefix="merge-out-", dir="/tmp")
    for _ in range(2):
        before = stages.complete_runs(spark, M.combined_dir(spark, small_dir))
        J.merge_releases(spark, small_dir, out)
        assert len(stages.complete_runs(spark, M.combined_dir(spark, small_dir))) == len(before) + 1


def test_original_archive_needs_no_csv_documents(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="no-csv-", dir="/tmp")
    for name in ("posts_raw", "release_files"):
        shutil.copy(f"{small_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    assert Q.clean_original_archive(spark, folder).count() > 0


def test_retracted_accounts_leave_no_trace(spark, small_dir):
    days = M.combined_table(spark, small_dir)
    names = days.where("dataset = 'rel_2020_08'").select("user_screen_name").union(
        spark.createDataFrame([("never there",), (None,)], "user_screen_name string"))
    out = tempfile.mkdtemp(prefix="retract-out-", dir="/tmp")
    left, written = J.retract_accounts(days, names, out)
    kept = M.Pipeline(spark, small_dir).kept_all().join(names.where("user_screen_name is not null"), "user_screen_name", "left_anti")
    rebuilt = M.combine_parts(*M.release_parts(kept), tables.follower_bands(spark, small_dir))
    assert rows_of(left.toPandas()) == rows_of(rebuilt.select(*left.columns).toPandas())
    removed = stages.read_run(spark, written.paths["retracted"]).agg(F.sum("rows")).first()[0]
    assert removed + left.count() == days.count()
    again, _ = J.retract_accounts(left, names, out)
    assert rows_of(again.toPandas()) == rows_of(left.toPandas())


def test_merging_reads_the_raw_posts_once(spark, small_dir, monkeypatch):
    """The languages of accounts come from the saved rollup, not from the raw posts again."""
    sources, presence = [], CL.language_presence
    monkeypatch.setattr(CL, "language_presence", lambda kept, *keys: sources.extend(kept.inputFiles()) or presence(kept, *keys))
    M.merge_releases(spark, small_dir)
    assert sources
    assert not [path for path in sources if "posts_raw" in path or "release_csv" in path]
