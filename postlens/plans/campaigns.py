"""When emphasis changed: hashtag campaigns, lasting shifts of topics, and what made posts draw interactions.

Posts are summed up per day, month or account in Spark. What is then cut into periods is one short series per hashtag or
topic, with at most one entry per day of the archive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.plans.themes import mentions
from postlens.sources.stages import keep

HASHTAG_PATTERN = r"#([\p{L}\p{Nd}_]+)"
# What the start of a burst, and each segment of a topic, has to gain in log-likelihood.
BURST_COST = SEGMENT_COST = 5.0
# How many times its usual share a hashtag has during a burst.
BURST_FACTOR = 10
# Scores that differ by less are equal.
EVEN = 1e-9


def cut_series(posts: Sequence[int], on_topic: Sequence[int], cost: float = SEGMENT_COST) -> list[tuple[int, int]]:
    """Cut a series into segments (first, last) of even shares, so that their likelihood less their costs is greatest.

    Of equally good cuts, the one with the fewest segments counts, then the one that changes first.
    """
    def part(k: int, n: int) -> float:
        return k * math.log(k / n) if k else 0.0

    sums = [(0, 0)]
    for n, k in zip(posts, on_topic, strict=True):
        sums.append((sums[-1][0] + n, sums[-1][1] + k))
    best: list[tuple[float, int, int]] = [(0.0, 0, 0)]  # score, segments and end of the first one, from each month on
    for begin in range(len(posts) - 1, -1, -1):
        top = (-math.inf, 0, 0)
        for end in range(begin + 1, len(posts) + 1):
            n, k = sums[end][0] - sums[begin][0], sums[end][1] - sums[begin][1]
            score, segments, _ = best[end - len(posts) - 1]
            score += part(k, n) + part(n - k, n) - cost
            if score > top[0] + EVEN or (score > top[0] - EVEN and segments + 1 < top[1]):
                top = (score, segments + 1, end)
        best.insert(0, top)
    found, at = [], 0
    while at < len(posts):
        found.append((at, best[at][2] - 1))
        at = best[at][2]
    return found


def topic_change_points(posts: DataFrame, words: Sequence[str], cost: float = SEGMENT_COST) -> DataFrame:
    """Periods in which each topic kept its share of all posts.

    ``posts`` has ``text`` and ``date``. A post is on a topic if it contains the word on its own, case ignored. Months
    without posts are skipped. A new period begins only where it explains the counts better by more than ``cost``.
    """
    months = posts.where("date is not null").groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("posts"), F.array(*[F.count_if(mentions("text", w)) for w in words]).alias("counts"))
    series = months.select("month", "posts", F.posexplode("counts").alias("place", "topic_posts")).withColumn(
        "topic", F.get(F.array(*[F.lit(w) for w in words]), F.col("place")))

    def cut(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month")
        n, k, month = (months[c].tolist() for c in ("posts", "topic_posts", "month"))
        rows = [(months["topic"].iloc[0], month[a], month[b], sum(n[a:b + 1]), sum(k[a:b + 1])) for a, b in cut_series(n, k, cost)]
        return pd.DataFrame(rows, columns=["topic", "first_month", "last_month", "posts", "topic_posts"])

    found = series.select("topic", "month", "posts", "topic_posts").groupBy("topic").applyInPandas(
        cut, "topic string, first_month date, last_month date, posts long, topic_posts long")
    return found.withColumn("share", F.col("topic_posts") / F.col("posts"))


def burst_days(days: Sequence[tuple[int, int, int, int]], share: float, cost: float = BURST_COST) -> list[tuple[int, int]]:
    """First and last entry of each burst, from the days on which a hashtag was used.

    Each day has its number, the posts on earlier days, its posts, and those with the hashtag. On days in between nobody
    used it. Such days are all calm or all part of a burst: to switch among them never pays.
    """
    high = min(BURST_FACTOR * share, (1 + share) / 2)

    def day_cost(n: int, k: int, p: float) -> float:
        return -(k * math.log(p) if k else 0.0) - ((n - k) * math.log1p(-p) if n > k else 0.0)

    def cheaper(a: tuple[float, int, int], b: tuple[float, int, int]) -> tuple[float, int, int]:
        return b if b[0] < a[0] - EVEN or (b[0] < a[0] + EVEN and b[1] < a[1]) else a

    calm, burst = (0.0, 0), (math.inf, 0)  # cost and number of burst days
    steps, last, seen = [], None, 0
    for number, before, n, k in days:
        gap, quiet = (number - last - 1, before - seen) if last is not None else (0, 0)
        rest = day_cost(quiet, 0, share)
        ended = cheaper((*calm, 0), (*burst, 1))
        start = (ended[0] + rest + cost, ended[1] + 1, ended[2])
        goes_on = (burst[0] + day_cost(quiet, 0, high), burst[1] + gap + 1, 2)
        into = cheaper(start, goes_on)
        steps.append((ended[2], into[2]))
        calm = (ended[0] + rest + day_cost(n, k, share), ended[1])
        burst = (into[0] + day_cost(n, k, high), into[1])
        last, seen = number, before + n
    found, in_burst, end = [], cheaper((*calm, 0), (*burst, 1))[2] == 1, None
    for place in range(len(days) - 1, -1, -1):
        from_calm, from_burst = steps[place]
        if not in_burst:
            in_burst = from_calm == 1
            continue
        end = place if end is None else end
        if from_burst != 2:  # the burst begins here
            found.append((place, end))
            end, in_burst = None, from_burst == 1
    return found[::-1]


def hashtag_bursts(posts: DataFrame, cost: float = BURST_COST) -> DataFrame:
    """Periods in which a hashtag was pushed far above its usual share of a language's posts.

    Every day with posts in the language is calm or part of a burst, in which the hashtag has ten times its usual share.
    The labels that make the counts likeliest are taken, where each burst must be worth ``cost``. Posts without a date
    are left out. A hashtag counts once per post, case ignored.
    """
    dated = posts.where("date is not null")
    tags = F.array_distinct(F.transform(F.regexp_extract_all("tweet_text", F.lit(HASHTAG_PATTERN), 1), F.lower))
    used = keep(dated.select("tweet_language", "date", "user_screen_name", F.explode(tags).alias("hashtag")).groupBy(
        "tweet_language", "hashtag", "date", "user_screen_name").agg(F.count(F.lit(1)).alias("posts")))
    # One short row per day and language; a window over a language holds no more than the archive has days.
    in_order = Window.partitionBy("tweet_language").orderBy("date")
    days = keep(dated.groupBy("tweet_language", "date").agg(F.count(F.lit(1)).alias("n")).select(
        "tweet_language", "date", "n", F.row_number().over(in_order).alias("number"),
        (F.sum("n").over(in_order) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy("tweet_language")).alias("all_posts")))
    series = used.groupBy("tweet_language", "hashtag", "date").agg(F.sum("posts").alias("k")).join(
        days, ["tweet_language", "date"]).groupBy("tweet_language", "hashtag").agg(
        F.sort_array(F.collect_list(F.struct("number", "before", "n", "k", "date"))).alias("days"),
        (F.sum("k") / F.first("all_posts")).alias("share"))

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for language, hashtag, own, share in batch.itertuples(index=False):
                for first, last in burst_days([(d["number"], d["before"], d["n"], d["k"]) for d in own], share, cost):
                    dates = [own[i]["date"] for i in range(first, last + 1)]
                    rows += [(language, hashtag, date, dates[0], dates[-1]) for date in dates]
            yield pd.DataFrame(rows, columns=["tweet_language", "hashtag", "date", "first_date", "last_date"])

    bursts = series.mapInPandas(label, "tweet_language string, hashtag string, date date, first_date date, last_date date")
    return used.join(bursts, ["tweet_language", "hashtag", "date"]).groupBy(
        "tweet_language", "hashtag", "first_date", "last_date").agg(
        F.sum("posts").alias("posts"), F.count_distinct("user_screen_name").alias("accounts"))


def _is(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("double")


#: Terms of the interaction model.
TERMS = {
    "intercept": lambda: F.lit(1.0),
    "followers": lambda: F.log1p("follower_count"),
    "english": lambda: _is(F.col("tweet_language") == "en"),
    "bilingual": lambda: _is(F.col("bilingual_account") == "Bilingual"),
    "retweet": lambda: _is(F.startswith("tweet_text", F.lit("RT @"))),
    "link": lambda: _is(F.col("tweet_text").rlike("https?://")),
    "hashtag": lambda: _is(F.col("tweet_text").rlike(HASHTAG_PATTERN)),
}


def interaction_model(posts: DataFrame) -> DataFrame:
    """Least-squares fit of ln(1 + interactions) on followers, language and form of the post: one row per term.

    ``posts`` are cleaned posts; those without a screen name, a follower count or interactions are left out. Standard
    errors are clustered by account, since an account's posts resemble each other. Spark sums up the products of all
    terms, and then the residuals of each account; only these few sums reach the driver. All estimates are NULL if the
    terms depend on each other, for example because all posts are in one language.
    """
    spark, names = posts.sparkSession, list(TERMS)
    rows = keep(posts.where("user_screen_name is not null and follower_count >= 0 and tot_interactions >= 0").select(
        "user_screen_name", F.log1p("tot_interactions").alias("_y"), *[term().alias(n) for n, term in TERMS.items()]))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]

    def product_sums(table: DataFrame) -> tuple[np.ndarray, list]:
        sums = table.agg(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs], F.count(F.lit(1)),
                         *[F.sum(F.col(n) * F.col("_y")) for n in names]).first()
        square = np.zeros((len(names), len(names)))
        for (a, b), value in zip(pairs, sums, strict=False):
            square[names.index(a), names.index(b)] = square[names.index(b), names.index(a)] = value or 0.0
        return square, list(sums[len(pairs):])

    square, (count, *with_y) = product_sums(rows)
    scale = np.sqrt(np.diag(square))
    estimates = errors = [None] * len(names)
    if scale.all() and np.linalg.eigvalsh(square / np.outer(scale, scale))[0] > 1e-10:
        inverse = np.linalg.inv(square / np.outer(scale, scale)) / np.outer(scale, scale)
        fit = inverse @ np.array(with_y)
        residual = F.col("_y") - sum(F.lit(float(b)) * F.col(n) for b, n in zip(fit, names, strict=True))
        of_account = rows.withColumn("_r", residual).groupBy("user_screen_name").agg(
            *[F.sum(F.col(n) * F.col("_r")).alias(n) for n in names]).withColumn("_y", F.lit(0.0))
        spread = inverse @ product_sums(of_account)[0] @ inverse
        estimates, errors = fit.tolist(), np.sqrt(np.maximum(np.diag(spread), 0)).tolist()
    found = [(n, e, s, count) for n, e, s in zip(names, estimates, errors, strict=True)]
    return spark.createDataFrame(found, "term string, estimate double, std_error double, posts long")
