"""Reports on accounts: their life spans, whom they amplified, and how their languages relate to their reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.components import connected_components
from postlens.operators.lookups import broadcast_if_small
from postlens.sources.stages import keep

# A retweet starts with the handle it repeats.
RETWEET_PATTERN = r"\ART @([A-Za-z0-9_]{1,15}):"

# A link goes on to the next white space or double quote.
LINK_PATTERN = r'https?://[^ \t\r\n"]+'


def account_lifecycles(dates: DataFrame) -> DataFrame:
    """One row per screen name: creation, first and last post, active days, and the longest silence between posts.

    ``dates`` has ``user_screen_name, account_creation_date, date``, one row per post. Posts are first counted per
    day, so an account that writes a tenth of all posts has no more rows than days.
    """
    days = dates.where("user_screen_name is not null").groupBy("user_screen_name", "date").agg(
        F.count(F.lit(1)).alias("posts"), F.min("account_creation_date").alias("created")
    )
    before = F.lag("date").over(Window.partitionBy("user_screen_name").orderBy(F.asc_nulls_first("date")))
    accounts = days.withColumn("gap", F.date_diff("date", before)).groupBy("user_screen_name").agg(
        F.min("created").alias("created"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count("date").alias("active_days"), F.sum("posts").alias("posts"), F.max("gap").alias("longest_gap"),
    )
    return accounts.select(
        "user_screen_name", "created", "first_date", "last_date", "active_days", "posts",
        F.date_diff("first_date", "created").alias("days_before_first"), "longest_gap",
    )


def amplified_handles(kept: DataFrame) -> DataFrame:
    """Retweets per retweeted handle and language, and whether the handle itself wrote any of the posts."""
    handle = F.lower(F.nullif(F.regexp_extract("tweet_text", RETWEET_PATTERN, 1), F.lit("")))
    by_account = kept.select(handle.alias("handle"), "tweet_language", "user_screen_name", "date").where(
        "handle is not null"
    ).groupBy("handle", "tweet_language", "user_screen_name").agg(
        F.count(F.lit(1)).alias("posts"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    handles = by_account.groupBy("handle", "tweet_language").agg(
        F.sum("posts").alias("posts"), F.count("user_screen_name").alias("accounts"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
    )
    names = keep(kept.select(F.lower("user_screen_name").alias("_name")).where("_name is not null").distinct())
    return handles.join(broadcast_if_small(names), F.col("handle") == F.col("_name"), "left").select(
        "handle", "tweet_language", "posts", "accounts", "first_date", "last_date",
        F.col("_name").isNotNull().alias("in_archive"),
    )


def language_focus_by_followers(days: DataFrame) -> DataFrame:
    """Per follower band: accounts, those writing in both languages, and the mean share of their main language."""
    def posts(language: str) -> F.Column:
        return F.sum(F.when(F.col("tweet_language") == language, F.col("num_tweets")).otherwise(0))

    accounts = days.groupBy("follower_strata", "user_name").agg(posts("en").alias("en"), posts("ru").alias("ru"))
    return accounts.groupBy("follower_strata").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if((F.col("en") > 0) & (F.col("ru") > 0)).alias("accounts_both"),
        F.sum("en").alias("posts_en"), F.sum("ru").alias("posts_ru"),
        F.avg(F.greatest("en", "ru") / (F.col("en") + F.col("ru"))).alias("main_share"),
    )


def link_sharing_groups(kept: DataFrame) -> DataFrame:
    """Accounts that are tied by links they posted, directly or through others, with their group.

    Each account is tied to the smallest name that posted the same link, which joins them as all pairs would. A link
    that very many accounts posted therefore adds one row per account.
    """
    posted = kept.where("user_screen_name is not null").select(
        "user_screen_name", F.explode(F.regexp_extract_all("tweet_text", F.lit(LINK_PATTERN), 0)).alias("link")
    )
    posted = keep(posted.distinct())
    shared = posted.groupBy("link").agg(
        F.count(F.lit(1)).alias("accounts"), F.min("user_screen_name").alias("first")
    ).where("accounts > 1")
    ties = keep(posted.join(shared, "link").select("user_screen_name", "first"))
    groups = connected_components(ties.select(F.col("user_screen_name").alias("a"), F.col("first").alias("b")))
    accounts = ties.groupBy("user_screen_name").agg(F.count(F.lit(1)).alias("shared_links"))
    named = accounts.join(groups, F.col("user_screen_name") == F.col("node"), "left").select(
        "user_screen_name", F.coalesce("component", "user_screen_name").alias("group_name"), "shared_links"
    )
    sizes = named.groupBy("group_name").agg(F.count(F.lit(1)).alias("group_size"))
    return named.join(sizes, "group_name").select("user_screen_name", "group_name", "group_size", "shared_links")
