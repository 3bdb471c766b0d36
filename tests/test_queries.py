"""Queries without reference SQL, checked by their defining properties on the small tables.

Samples against the planned sizes, the incremental merge against a full
rebuild, approximate statistics against exact ones within their error bounds,
the term trends against a plain-Python count, and the report tables against
the queries they are built from.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from conftest import rows_of
from postlens.plans import merging as M
from postlens.plans import queries as Q
from postlens.plans import topics as TOP
from postlens.plans.cleaning import ROLLUP_KEYS


def _cells(df):
    return Counter((r.quarter, r.follower_strata) for r in df.select("quarter", "follower_strata").collect())


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_samples_have_the_planned_size_per_cell(spark, small_dir, odd_dir, folder):
    data_dir = small_dir if folder == "small" else odd_dir
    plan = {(r.quarter, r.follower_strata): r for r in Q.sample_size_plan(spark, data_dir).collect()}
    for query, size in ((Q.sample_all_strata, "size_all"), (Q.sample_english, "size_en"), (Q.sample_russian, "size_ru")):
        got = _cells(query(spark, data_dir))
        for cell, row in plan.items():
            assert got.get(cell, 0) == row[size], (query.__name__, cell)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_samples_are_rows_of_the_combined_table(spark, small_dir, odd_dir, folder):
    data_dir = small_dir if folder == "small" else odd_dir
    combined = Counter(tuple(r) for r in Q.merge_releases(spark, data_dir).select(*ROLLUP_KEYS).collect())
    for query, language in ((Q.sample_all_strata, None), (Q.sample_english, "en"), (Q.sample_russian, "ru")):
        rows = query(spark, data_dir).select(*ROLLUP_KEYS).collect()
        drawn = Counter(tuple(r) for r in rows)
        assert all(combined[k] >= n for k, n in drawn.items())
        if language:
            assert {r.tweet_language for r in rows} <= {language}


def test_sample_and_export_writes_four_deidentified_tables(spark, small_dir):
    out = Q.sample_and_export(spark, small_dir)
    assert "user_screen_name" not in out.columns
    counts = {r.export: r.n for r in out.groupBy("export").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = Q.sample_size_plan(spark, small_dir).agg(
        F.sum("n").alias("n"), F.sum("size_all").alias("a"), F.sum("size_en").alias("e"), F.sum("size_ru").alias("r")
    ).first()
    want = {"combined": plan.n, "sample_all": plan.a, "sample_en": plan.e, "sample_ru": plan.r}
    assert counts == {k: v for k, v in want.items() if v > 0}


def test_strata_cell_sizes_agree_with_the_plan(spark, small_dir):
    wide = Q.strata_cell_sizes(spark, small_dir)
    plan = Q.sample_size_plan(spark, small_dir)
    per_quarter = defaultdict(int)
    for r in plan.collect():
        per_quarter[r.quarter] += r.n
    bands = [c for c in wide.columns if c != "quarter"]
    for r in wide.collect():
        assert sum(r[b] for b in bands) == per_quarter[r.quarter]


def test_approx_follower_deciles_within_rank_error(spark, small_dir):
    days = M.combined_table(spark, small_dir)
    values = sorted(r.follower_count for r in days.select("follower_count").collect() if r.follower_count is not None)
    n = len(values)
    got = Q.approx_follower_deciles(spark, small_dir).collect()
    assert len(got) == 10
    for i, row in enumerate(got[:-1], start=1):
        lo = values[max(0, math.floor(n * i / 10) - 1 - n // 1000)]
        hi = values[min(n - 1, math.ceil(n * i / 10) + n // 1000)]
        assert lo <= row[1] <= hi
    assert got[-1][1] == values[-1]


def test_approx_daily_accounts_close_to_exact(spark, small_dir):
    days = M.combined_table(spark, small_dir)
    exact = {
        (r.tweet_language, r.date): r.n
        for r in days.groupBy("tweet_language", "date").agg(F.count_distinct("user_name").alias("n")).collect()
    }
    got = {(r.tweet_language, r.date): r.accounts for r in Q.approx_daily_accounts(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(1, 0.05 * n)


def test_formatted_daily_stats_match_the_numbers(spark, small_dir):
    raw = {r.tweet_language: r for r in Q.daily_volume_stats(spark, small_dir).collect()}
    for r in Q.daily_volume_stats_formatted(spark, small_dir).collect():
        num = raw[r.tweet_language]
        assert r.mean == f"{num.mean:,.2f}"
        assert r.max == f"{num.max:,.0f}"
        assert float(r.median) == num.median and "e" not in r.median


def test_descriptive_report_holds_each_section(spark, small_dir):
    report = Q.descriptive_report(spark, small_dir)
    sections = Counter(r.section for r in report.select("section").collect())
    daily = Q.daily_volume_by_language(spark, small_dir).count()
    assert sections["daily_volume"] == daily
    assert sections["peak_daily_volume"] == 1 and sections["top_account_day"] == 1 and sections["correlation"] == 1
    assert sections["bilingual_daily_volume"] == Q.bilingual_daily_volume_2015_2017(spark, small_dir).count()
    assert sections["band_daily_volume"] == Q.band_daily_volume_en(spark, small_dir).count()


def _python_terms(text: str) -> set[str]:
    t = regex.sub(r"(https?://[^ \t\n\x0b\f\r]+)|(@[A-Za-z0-9_]+)", " ", text or "").lower()
    return set(regex.findall(TOP.TERM_PATTERN, t)) - set(TOP.stop_words())


def test_topic_trends_match_a_python_count(spark, small_dir):
    kept = M.Pipeline(spark, small_dir).kept_all().select("tweet_language", "date", "tweet_text")
    posts = [r for r in kept.collect() if r.date is not None]
    totals: Counter = Counter()
    counts: Counter = Counter()
    for r in posts:
        period = "before_election" if r.date < TOP.ELECTION_DAY else "after_election"
        totals[(r.tweet_language, period)] += 1
        for term in _python_terms(r.tweet_text):
            counts[(r.tweet_language, period, term)] += 1
    want = {}
    for (lang, period), total in totals.items():
        ranked = sorted(
            ((t, n) for (lg, p, t), n in counts.items() if lg == lang and p == period), key=lambda x: (-x[1], x[0])
        )[:25]
        for rank, (term, n) in enumerate(ranked, start=1):
            want[(lang, period, rank)] = (term, n, total, n / total)
    got = {
        (r.tweet_language, r.period, r["rank"]): (r.term, r.posts, r.period_posts, r.share)
        for r in Q.topic_trends_by_language(spark, small_dir).collect()
    }
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][:3] == want[key][:3]
        assert math.isclose(got[key][3], want[key][3])


def test_bucketed_top_terms_equal_a_full_ranking(spark):
    # Many ties in post counts, so the term order decides.
    rows = [("en", "before_election", f"t{i:03d}", (i * 37) % 11 + 1) for i in range(300)]
    rows += [("ru", "after_election", f"r{i}", 5) for i in range(40)]
    long = spark.createDataFrame(rows, "tweet_language string, period string, term string, posts long")
    got = {(r.tweet_language, r.period, r["rank"]): r.term for r in TOP.top_terms(long, 10, buckets=4).collect()}
    want = {}
    for lang, period in {(r[0], r[1]) for r in rows}:
        ranked = sorted((r for r in rows if (r[0], r[1]) == (lang, period)), key=lambda r: (-r[3], r[2]))[:10]
        for i, r in enumerate(ranked, start=1):
            want[(lang, period, i)] = r[2]
    assert got == want


def test_shared_names_from_the_combined_table_equal_those_from_posts(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        from_days = rows_of(M.shared_names_of(M.combined_table(spark, folder)).toPandas())
        from_posts = rows_of(Q.shared_accounts(spark, folder).toPandas())
        assert from_days == from_posts


def test_quarterly_term_counts_match_a_python_count(spark, small_dir):
    kept = M.Pipeline(spark, small_dir).kept_all().select("tweet_language", "date", "tweet_text")
    posts = [r for r in kept.collect() if r.date is not None]
    top = {(r.tweet_language, r.term) for r in Q.topic_trends_by_language(spark, small_dir).collect()}
    want: Counter = Counter()
    for r in posts:
        quarter = r.date.replace(month=3 * ((r.date.month - 1) // 3) + 1, day=1)
        for term in _python_terms(r.tweet_text):
            if (r.tweet_language, term) in top:
                want[(r.tweet_language, quarter, term)] += 1
    got = {(r.tweet_language, r.quarter, r.term): r.posts for r in Q.quarterly_term_counts(spark, small_dir).collect()}
    assert got == dict(want)
