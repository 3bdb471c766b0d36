"""Bursts, change points and the interaction model against searches over all answers. All posts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import product

import numpy as np
import pytest

from postlens.plans.campaigns import TERMS, burst_days, cut_series, hashtag_bursts, interaction_model, topic_change_points


def log_part(k, n, p=None):
    p = k / n if p is None else p
    return (k * math.log(p) if k else 0) + ((n - k) * math.log(1 - p) if n - k else 0)


def test_cuts_are_the_best_of_all():
    rnd = random.Random(1)
    for _ in range(150):
        size = rnd.randrange(1, 8)
        posts = [rnd.randrange(1, 40) for _ in range(size)]
        topic = [min(n, int(n * rnd.choice([0, 0.1, 0.9, 1]))) for n in posts]
        options = []
        for marks in product([False, True], repeat=size - 1):
            edges = [0, *(i + 1 for i, m in enumerate(marks) if m), size]
            parts = list(zip(edges, edges[1:]))
            score = sum(log_part(sum(topic[a:b]), sum(posts[a:b])) - 5 for a, b in parts)
            options.append((round(-score, 7), len(parts), edges, [(a, b - 1) for a, b in parts]))
        assert cut_series(posts, topic) == min(options)[3]


def test_bursts_are_the_cheapest_labels():
    rnd = random.Random(2)
    for _ in range(300):
        size = rnd.randrange(1, 9)
        n = [rnd.randrange(1, 60) for _ in range(size)]
        k = [rnd.choice([0, 0, 1, min(m, 9), m]) for m in n]
        if not sum(k):
            continue
        p = sum(k) / sum(n)
        high = min(10 * p, (1 + p) / 2)
        options = []
        for labels in product([0, 1], repeat=size):
            cost = -sum(log_part(x, m, high if label else p) for x, m, label in zip(k, n, labels, strict=True))
            starts = [i for i in range(size) if labels[i] and (i == 0 or not labels[i - 1])]
            options.append((round(cost + 5 * len(starts), 7), sum(labels), labels))
        labels = min(options)[2]
        used = [i for i in range(size) if k[i]]
        found = set()
        for first, last in burst_days([(i + 1, sum(n[:i]), n[i], k[i]) for i in used], p):
            found |= set(range(used[first], used[last] + 1))
        assert found == {i for i in range(size) if labels[i]}


def test_hashtag_bursts(spark):
    day = dt.date(2015, 5, 1)
    rows = [("en", day + dt.timedelta(d), "nothing", f"u{i}") for d in range(30) for i in range(20)]
    rows += [("en", day + dt.timedelta(d), "#Vote #vote now", u) for d in (10, 11, 13) for u in ("a", "b", "b", None, None, "c")]
    rows += [("ru", day, "#vote", "a"), ("en", None, "#vote", "a"), ("en", day, None, "a"), ("en", day, "#", "a")]
    posts = spark.createDataFrame(rows, "tweet_language string, date date, tweet_text string, user_screen_name string")
    assert sorted(tuple(r) for r in hashtag_bursts(posts).collect()) == [
        ("en", "vote", day + dt.timedelta(10), day + dt.timedelta(11), 12, 3),
        ("en", "vote", day + dt.timedelta(13), day + dt.timedelta(13), 6, 3)]
    assert hashtag_bursts(posts.limit(0)).count() == 0


def test_topics_change_once(spark):
    rows = [(f"{'we VOTE' if i % 10 < (1 if month < 8 else 6) else 'voters'} {i}", dt.date(2016, month + 1, 1 + i % 28))
            for month in range(12) for i in range(50)] + [("vote", None), (None, dt.date(2016, 1, 1))]
    posts = spark.createDataFrame(rows, "text string, date date")
    found = sorted(map(tuple, topic_change_points(posts, ["vote", "war"]).collect()))
    first, change, last = dt.date(2016, 1, 1), dt.date(2016, 8, 1), dt.date(2016, 12, 1)
    assert found == [("vote", first, change, 401, 40, pytest.approx(40 / 401)), ("vote", dt.date(2016, 9, 1), last, 200, 120, 0.6),
                     ("war", first, last, 601, 0, 0.0)]


def test_interaction_model(spark):
    rnd = random.Random(5)
    texts = ["RT @x: hi", "see http://a.b", "#tag", "plain", None, "# not a tag"]
    rows = [(f"u{rnd.randrange(30)}", rnd.choice(["en", "ru"]), rnd.choice(["Bilingual", "One Language"]), rnd.choice(texts),
             int(rnd.paretovariate(0.5)) % 9999, rnd.randrange(50)) for _ in range(400)]
    schema = ("user_screen_name string, tweet_language string, bilingual_account string, tweet_text string, "
              "follower_count long, tot_interactions long")
    odd = [(None, "en", "Bilingual", "x", 1, 1), ("u1", "en", "Bilingual", "x", None, 1), ("u1", "en", "Bilingual", "x", 1, -1)]
    found = {r.term: r for r in interaction_model(spark.createDataFrame(rows + odd, schema)).collect()}
    x = np.array([[1, math.log1p(f), lang == "en", both == "Bilingual", (t or "").startswith("RT @"), "http://" in (t or ""),
                   "#tag" in (t or "")] for _, lang, both, t, f, _ in rows], float)
    y = np.log1p([r[5] for r in rows])
    fit = np.linalg.lstsq(x, y, rcond=None)[0]
    inverse, meat = np.linalg.inv(x.T @ x), np.zeros((7, 7))
    for user in {r[0] for r in rows}:
        own = [r[0] == user for r in rows]
        score = x[own].T @ (y - x @ fit)[own]
        meat += np.outer(score, score)
    errors = np.sqrt(np.diag(inverse @ meat @ inverse))
    assert [found[t].estimate for t in TERMS] == pytest.approx(fit.tolist())
    assert [found[t].std_error for t in TERMS] == pytest.approx(errors.tolist())
    assert {r.posts for r in found.values()} == {400}
    one_language = interaction_model(spark.createDataFrame([r for r in rows if r[1] == "en"], schema)).collect()
    nothing = interaction_model(spark.createDataFrame([], schema)).collect()
    assert len(one_language) == len(nothing) == 7
    assert {(r.estimate, r.std_error) for r in one_language + nothing} == {(None, None)}
    assert {r.posts for r in nothing} == {0}
