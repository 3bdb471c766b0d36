"""Coordination of accounts against plain Python. All posts and retweets are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.plans import coordination
from postlens.plans.coordination import posting_sessions, retweet_influence, synchronised_posts

START = dt.datetime(2016, 3, 1)


def test_sessions_end_after_an_hour(spark):
    rows = [("a", START + dt.timedelta(minutes=m), lang) for m, lang in
            [(0, "en"), (60, "ru"), (121, "en"), (121, "en"), (1500, "ru")]]
    rows += [(None, START, "en"), ("b", None, "en"), ("b", START, "ru")]
    posts = spark.createDataFrame(rows, "user_screen_name string, date_time timestamp_ntz, tweet_language string")
    found = sorted((r.user_screen_name, (r.session_start - START).seconds // 60, (r.session_end - START).seconds // 60,
                    r.posts_en, r.posts_ru) for r in posting_sessions(posts).collect())
    assert found == [("a", 0, 60, 1, 1), ("a", 60, 60, 0, 1), ("a", 121, 121, 2, 0), ("b", 0, 0, 0, 1)]
    assert posting_sessions(posts.limit(0)).count() == 0


def test_synchronised_posts(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 2, 3, 4]), START + dt.timedelta(seconds=rnd.choice([0, 60, 300, 301, 299]) * rnd.randrange(6)),
             rnd.choice(["hot text"] * 5 + ["x", "X", None, ""])) for _ in range(300)]
    posts = sorted({r for r in rows if None not in r})
    expected = defaultdict(lambda: [0, set(), 0])
    for a, t, text in posts:
        for b, u, other in posts:
            if a < b and text == other and abs((t - u).total_seconds()) <= 300:
                found = expected[a, b]
                found[0] += 1
                found[1].add(text)
                found[2] += t < u
    found = synchronised_posts(spark.createDataFrame(rows, "account long, time timestamp, text string")).collect()
    assert {(r.account_a, r.account_b): (r.matches, r.texts, r.a_first) for r in found} == {
        pair: (n, len(texts), first) for pair, (n, texts, first) in expected.items()}


def test_tasks_are_sized_by_matches(spark, monkeypatch):
    """Few posts with very many matches are spread over more tasks than their size would ask for."""
    monkeypatch.setattr(coordination, "MATCHES_PER_TASK", 1000, raising=False)
    rows = [(account, START + dt.timedelta(minutes=account % 40), "hot text") for account in range(600)]
    found = synchronised_posts(spark.createDataFrame(rows, "account long, time timestamp, text string"))
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == sum(abs(a % 40 - b % 40) <= 5 for a in range(600) for b in range(a))
    assert max(sizes) < 2000


def influence_by_matrix(rows):
    """The long-run shares from a dense matrix."""
    times = Counter((a, s) for a, s in rows if a is not None and s is not None and a != s)
    accounts = sorted({x for pair in times for x in pair})
    steps = np.zeros((len(accounts), len(accounts)))
    for (a, s), n in times.items():
        steps[accounts.index(a), accounts.index(s)] = n
    totals = steps.sum(1, keepdims=True)
    steps = np.where(totals > 0, steps / np.maximum(totals, 1), 1 / len(accounts)) * 0.85 + 0.15 / len(accounts)
    shares = np.full(len(accounts), 1 / len(accounts))
    for _ in range(300):
        shares = shares @ steps
    return {x: (sum(n for (_, s), n in times.items() if s == x), sum(s == x for _, s in times), pytest.approx(share, rel=1e-8))
            for x, share in zip(accounts, shares, strict=True)}


def test_influence(spark):
    rnd = random.Random(4)
    rows = [(rnd.randrange(12), int(rnd.paretovariate(0.8)) % 20) for _ in range(150)] + [(None, 3), (3, None), (99, 99)]
    found = retweet_influence(spark.createDataFrame(rows, "account long, source long")).collect()
    assert {r.account: (r.retweets, r.retweeters, r.influence) for r in found} == influence_by_matrix(rows)
    assert sum(r.influence for r in found) == pytest.approx(1)
    assert retweet_influence(spark.createDataFrame([], "account long, source long")).count() == 0
