"""Eight made-up posts whose results were worked out by hand, not by any query."""

from __future__ import annotations

import datetime as dt

import pytest

from postlens.operators import stats
from postlens.plans import cleaning as CL
from postlens.plans import merging as M
from postlens.plans import reports as R
from postlens.sources.tables import POST_COLUMNS

B, A, REAL = "b" * 16, "a" * 16, "exactly15chars_"
POSTS = [  # dataset, name, language, time, text, followers, likes, replies, quotes, retweets
    ("original", B, "en", "2016-03-31 23:59", "one", 400, 1, 2, 3, 4),
    ("original", B, "en", "2016-03-31 08:00", "another", 401, 5, None, 0, 1),
    ("original", B, "ru", "2016-04-01 00:00", "три", 400, 0, 0, 0, 0),
    ("original", REAL, "en", "2016-04-01 10:00", None, 5000, None, None, None, None),
    ("original", REAL, "en", "2016-04-01 11:00", "five", None, 10, 1, 0, 9),
    ("original", REAL, "de", "2016-04-01 12:00", "sechs", 5000, 100, 100, 100, 100),
    ("release_a", A, "ru", "2016-04-01 09:00", "семь", 1484, 2, 0, 0, 1),
    ("release_a", "ANONfan", "ru", "2016-12-31 23:30", "восемь", 2883077, 7, 1, 1, 1),
]
BANDS = [(1, "0-400", 0, 400), (2, "401-1,484", 401, 1484), (3, "4,961-11,542", 4961, 11542)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The posts as input tables."""
    path = str(tmp_path_factory.mktemp("worked"))
    text = ", ".join(f"{c} string" for c in POST_COLUMNS)
    rows = []
    for n, (dataset, name, lang, time, body, followers, likes, replies, quotes, retweets) in enumerate(POSTS, 1):
        counts = [None if c is None else str(c) for c in (quotes, replies, likes, retweets)]
        rows.append((n, f"{dataset}.csv", n, name, None, followers and str(followers), None, None, lang, body, time, *counts))
    tables = {
        "posts_raw": (rows, f"tweetid long, source_file string, line_no long, {text}"),
        "release_csv": ([], "file_name string, chunk_no int, content string"),
        "release_files": ([("original.csv", "original", "original", None, None), ("release_a.csv", "release_a", "new", None, None)],
                          "file_name string, dataset string, batch string, released date, shard int"),
        "follower_bands": (BANDS, "band_pos int, label string, lo long, hi long"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_combined_table(spark, folder):
    got = {(r.user_name, r.tweet_language): r for r in M.combined_table(spark, folder).collect()}
    expected = {
        ("ANON-2", "en"): ("2016-03-31", "Bilingual", "one\nanother", 2, 6, 2, 3, 16, 400.5, None),
        ("ANON-2", "ru"): ("2016-04-01", "Bilingual", "три", 1, 0, 0, 0, 0, 400.0, "0-400"),
        (REAL, "en"): ("2016-04-01", "One Language", "NA\nfive", 2, 10, 1, 0, 20, 5000.0, "4,961-11,542"),
        ("ANON-1", "ru"): ("2016-04-01", "One Language", "семь", 1, 2, 0, 0, 3, 1484.0, "401-1,484"),
        ("ANONfan", "ru"): ("2016-12-31", "One Language", "восемь", 1, 7, 1, 1, 10, 2883077.0, None),
    }
    assert {k: (str(r.date), r.bilingual_account, r.comb_text, r.num_tweets, r.num_likes, r.num_replies, r.num_quote,
                r.num_interactions, r.follower_count, r.follower_strata) for k, r in got.items()} == expected


def test_aliases_before_merging_and_literal_rules(spark, folder):
    original, later = (CL.BatchCleaning(spark, folder, b) for b in ("original", "new"))
    aliases = {r.user_screen_name: r.user_name for j in (original, later) for r in CL.account_aliases(j.kept, j.offset).collect()}
    assert aliases == {B: "ANON-1", A: "ANON-2943"}
    totals = {(r.user_screen_name, r.tweet_language): r.num_interactions for j in (original, later)
              for r in j.rollup(interactions=CL.INTERACTIONS_BATCH_TOTAL).collect()}
    assert totals == {(B, "en"): 72, (B, "ru"): 36, (REAL, "en"): 72, (A, "ru"): 13, ("ANONfan", "ru"): 13}
    strict = {(r.user_screen_name, r.tweet_language): r.follower_count for r in original.rollup(mean_rule=CL.MEAN_STRICT).collect()}
    assert strict == {(B, "en"): 400.5, (B, "ru"): 400.0, (REAL, "en"): None}
    missing = {r.user_id: r.missing_per for j in (original, later) for r in CL.reply_missing_rate(j.kept).collect()}
    assert missing == {B: 33.33, REAL: 50.0, A: 0.0, "ANONfan": 0.0}


def test_reports(spark, folder):
    days = M.combined_table(spark, folder)
    volume = {r[0]: [round(float(v), 4) for v in r[1:]] for r in R.daily_volume_stats(days).collect()}
    assert sorted(volume.values()) == [[1.5, 0.7071, 1.5, 1, 1.25, 1.75, 2], [2, 0, 2, 2, 2, 2, 2]]
    top = R.top_account_day(days, "en", 1).first()
    assert (top.user_name, top.num_interactions, top.date) == (REAL, 20, dt.date(2016, 4, 1))


def test_histogram_bins(spark):
    # 0 to 19 in 20 bins: width 1, origin -0.5, so each value is alone in (x - 0.5, x + 0.5].
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 1, 19)], "v double")
    got = stats.histogram(spark, df, "v", 20).orderBy("bin").collect()
    assert [(r.bin, r.lo, r.hi, r.n) for r in got][:3] == [(1, -0.5, 0.5, 1), (2, 0.5, 1.5, 2), (3, 1.5, 2.5, 0)]
    assert (got[-1].hi, got[-1].n, len(got)) == (19.5, 1, 20)
    assert stats.histogram(spark, df.where("v = 1"), "v", 20).count() == 1
    assert stats.histogram(spark, df.where("v < 0"), "v", 20).count() == 0
