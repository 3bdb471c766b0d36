"""Signs that accounts are run together: equal posts within minutes, retweets of each other, and working shifts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.sources.stages import keep

# Matches that one task finds or adds up, about.
MATCHES_PER_TASK = 1_000_000
# Chance that a reader goes on to a retweeted account instead of any account.
DAMPING = 0.85
# Largest change of all influences together at which the ranking counts as settled.
SETTLED = 1e-11


def posting_sessions(posts: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Working sessions of each account, with their posts in English and in Russian.

    A post belongs to the session of the one before it if at most ``gap_minutes`` lie between them. Posts are counted
    per account and time before they are ordered. Times are whole minutes, so an account that writes a third of all
    posts still has no more rows to order than the archive has minutes. Posts without a name or a time are left out.
    """
    def written_in(language: str) -> F.Column:
        return F.count_if(F.coalesce(F.col("tweet_language") == language, F.lit(False)))

    times = posts.where("user_screen_name is not null and date_time is not null").groupBy(
        "user_screen_name", "date_time").agg(written_in("en").alias("posts_en"), written_in("ru").alias("posts_ru"))
    in_order = Window.partitionBy("user_screen_name").orderBy("date_time")
    latest = F.lag("date_time").over(in_order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    begins = F.when(latest.isNull() | (F.col("date_time") > latest), F.col("date_time"))
    return times.withColumn("_begins", begins).withColumn(
        "session_start", F.last("_begins", ignorenulls=True).over(in_order)
    ).groupBy("user_screen_name", "session_start").agg(
        F.max("date_time").alias("session_end"), F.sum("posts_en").alias("posts_en"), F.sum("posts_ru").alias("posts_ru"))


def synchronised_posts(posts: DataFrame, within_minutes: int = 5) -> DataFrame:
    """Pairs of accounts that post equal texts within minutes of each other.

    ``posts`` has ``account``, ``time`` and ``text``; rows with a NULL are left out and repeats count once. A pair has
    its number of ``matches`` (two posts each), of different ``texts`` among them, and of matches in which account_a,
    the smaller one, came first.

    Time is cut into slices as long as the limit. A post only meets posts with its text in its own slice and the next
    one, so a text that half of the archive repeats is spread over as many tasks as it has slices. Texts are compared by
    their SHA-256 digests, which keeps long ones out of the join. Far more matches than posts can come out of it, so the
    number of tasks follows from the matches that the posts of the slices can have, not from the size of the posts.
    """
    limit = within_minutes * 60_000_000
    known = keep(posts.where("account is not null and time is not null and text is not null").select(
        "account", F.unix_micros(F.col("time").cast("timestamp")).alias("at"), F.unhex(F.sha2("text", 256)).alias("text")
    ).distinct())
    piece = F.floor(F.col("at") / limit)
    # Two neighbouring slices have at most half as many matches as the squares of their posts add up to.
    squares = known.groupBy("text", piece).agg(F.count(F.lit(1)).cast("double").alias("n")).agg(F.sum(F.col("n") * F.col("n")))
    matches = 1.5 * (squares.first()[0] or 0)
    tasks = max(known.sparkSession.sparkContext.defaultParallelism, math.ceil(matches / MATCHES_PER_TASK))
    first = known.select("account", "at", "text", F.explode(F.array(piece, piece + 1)).alias("slice")).repartition(
        tasks, "text", "slice").alias("p")
    second = known.withColumn("slice", piece).repartition(tasks, "text", "slice").alias("q")
    follows = F.expr("q.at > p.at or (q.at = p.at and q.account > p.account)")
    found = first.join(second, ["text", "slice"]).where(
        follows & (F.col("q.at") - F.col("p.at") <= limit) & (F.col("p.account") != F.col("q.account")))
    leads = (F.col("p.account") < F.col("q.account")) & (F.col("p.at") < F.col("q.at"))
    by_slice = found.groupBy(
        F.least("p.account", "q.account").alias("account_a"), F.greatest("p.account", "q.account").alias("account_b"), "text", "slice"
    ).agg(F.count(F.lit(1)).alias("matches"), F.count_if(leads).alias("a_first"))
    by_text = by_slice.repartition(tasks, "account_a", "account_b").groupBy("account_a", "account_b", "text").agg(
        F.sum("matches").alias("matches"), F.sum("a_first").alias("a_first"))
    return by_text.groupBy("account_a", "account_b").agg(
        F.sum("matches").alias("matches"), F.count(F.lit(1)).alias("texts"), F.sum("a_first").alias("a_first"))


def retweet_influence(retweets: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """Rank accounts by where a reader ends up who keeps following retweets.

    ``retweets`` has one row per retweet: ``account`` retweets ``source``. Rows with a NULL and accounts that retweet
    themselves are left out. At each step, the reader goes to one of the accounts that the current one retweets, in
    proportion to the number of retweets, or with the remaining chance (and always if there is none) to any account.
    ``influence`` is the long-run share of steps on an account; all shares add up to 1.

    Retweets are summed up once to one weighted link per pair. A step moves one number per link, and sums are taken
    before they are shuffled, so a source that everyone retweets doesn't fill a task. The ranking of every step is saved
    in the shared folder; lost executors repeat one step at most.
    """
    counted = retweets.where("account is not null and source is not null and account != source").groupBy(
        "account", "source").agg(F.count(F.lit(1)).alias("times"))
    all_times = counted.groupBy("account").agg(F.sum("times").alias("all_times"))
    links = keep(counted.join(all_times, "account").withColumn("part", F.col("times") / F.col("all_times")).drop("all_times"))
    popular = links.groupBy(F.col("source").alias("account")).agg(
        F.sum("times").alias("retweets"), F.count(F.lit(1)).alias("retweeters"))
    active = links.select("account").distinct().withColumn("active", F.lit(True))
    accounts = keep(popular.join(active, "account", "full").select(
        "account", F.coalesce("retweets", F.lit(0)).alias("retweets"), F.coalesce("retweeters", F.lit(0)).alias("retweeters"),
        F.coalesce("active", F.lit(False)).alias("active")))
    count = accounts.count()
    ranked, change = accounts.withColumn("influence", F.lit(1.0 / max(count, 1))), 1.0
    while count and change > settled:
        idle = ranked.agg(F.sum(F.when(~F.col("active"), F.col("influence")).otherwise(0.0))).first()[0]
        passed = ranked.select("account", "influence").join(links, "account").groupBy(F.col("source").alias("account")).agg(
            F.sum(F.col("influence") * F.col("part")).alias("_passed"))
        anywhere = (1 - damping + damping * idle) / count
        new = F.lit(anywhere) + damping * F.coalesce("_passed", F.lit(0.0))
        ranked = keep(ranked.join(passed, "account", "left").select(
            "account", "retweets", "retweeters", "active", new.alias("influence"), F.abs(new - F.col("influence")).alias("_change")))
        change = ranked.agg(F.sum("_change")).first()[0]
    return ranked.select("account", "retweets", "retweeters", "influence")
