"""Physical plans: work stays in the JVM, filters and column choices reach the scan, no all-pairs joins."""

from __future__ import annotations

import os
import re
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from postlens.plans import merging as M
from postlens.plans import posts as P
from postlens.plans import queries as Q


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "name",
    [
        "typed_posts",
        "clean_posts",
        "account_day_rollup",
        "account_languages",
        "raw_value_audit",
        "repeated_post_audit",
        "first_post_per_account",
        "sample_all_strata",
        "daily_volume_by_language",
        "bilingual_summary",
        "band_sizes",
        "top_account_day",
        "approx_daily_accounts",
        "topic_trends_by_language",
    ],
)
def test_no_python_rows_and_no_all_pairs(spark, small_dir, capsys, name):
    plan = _plan(getattr(Q, name)(spark, small_dir), capsys)
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_batch_filter_reaches_the_scan(spark, small_dir, capsys):
    plan = _plan(P.batch_posts(spark, small_dir, P.ORIGINAL).select("tweetid"), capsys)
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file," in plan or "In(source_file" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("tweet_text" not in line for line in scan)


def test_typed_posts_are_not_shuffled(spark, small_dir, capsys):
    plan = _plan(Q.typed_posts(spark, small_dir), capsys)
    posts = plan[plan.index("== Physical Plan =="):plan.index("BroadcastExchange")]  # the labels are what is broadcast
    assert not re.search(r"(?<!Broadcast)Exchange", posts), plan


def test_labels_cost_the_same_for_many_files(spark, small_dir, capsys):
    """No list of files grows inside an expression that is evaluated for every post."""
    files = spark.range(5000).selectExpr("concat('file_', id, '.csv') as file_name", "'new' as batch", "'r' || id % 7 as dataset")
    many = P.ReleaseFiles.load(files)
    posts = spark.range(20000).selectExpr("concat('file_', id % 6000, '.csv') as source_file")
    labelled = many.label_columns(posts)
    assert labelled.where("dataset is not null").count() == 20000 - 1000 * 3
    plan = _plan(labelled, capsys)
    assert "BroadcastHashJoin" in plan
    assert "file_4999" not in plan


def test_text_is_not_sorted_or_tripled(spark, small_dir, capsys):
    first = _plan(Q.first_post_per_account(spark, small_dir), capsys)
    sorted_inputs = [part for part in first.split("\n\n") if "SortAggregate" in part]
    assert not [part for part in sorted_inputs if "tweet_text" in part]
    assert "Expand" not in _plan(Q.repeated_post_audit(spark, small_dir), capsys)


def test_reports_read_only_their_columns(spark, small_dir, capsys):
    plan = _plan(Q.daily_volume_by_language(spark, small_dir), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("comb_text" not in line and "user_screen_name" not in line for line in schemas)


def test_fingerprint_follows_the_input_files(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="fingerprint-test-", dir="/tmp")
    for name in ("posts_raw", "release_csv", "release_files", "follower_bands"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    first = M.input_fingerprint(spark, folder)
    assert M.input_fingerprint(spark, folder) == first
    # Rewrite one input with one row fewer: the saved combined table must not be reused.
    bands = spark.read.parquet(os.path.join(folder, "follower_bands.parquet"))
    smaller = bands.where(F.col("band_pos") != 1).toPandas()
    os.remove(os.path.join(folder, "follower_bands.parquet"))
    smaller.to_parquet(os.path.join(folder, "follower_bands.parquet"), index=False)
    assert M.input_fingerprint(spark, folder) != first
