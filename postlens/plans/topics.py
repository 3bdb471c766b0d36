"""Themes of English and Russian posts before and after the 2016 US presidential election.

A central research question for these archives is what the accounts wrote about
in each language and whether emphasis shifted after the election. This job
measures it with term shares: for every language and period, the share of
posts that use a term (hashtag or word), its rank within the period, and its
lift - the share against the share in the other period of the same language.

Plan. Terms are pulled out of each post with built-in regular expressions,
de-duplicated within the post, and counted with one partially aggregated
``groupBy``; a window ranks terms within each (language, period), which holds
only the top terms of each term-hash bucket (see :func:`top_terms`). The
ranking keeps the top ``k`` terms per group - the report's purpose - and
never caps the counting.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ELECTION_DAY = _dt.date(2016, 11, 8)

# Left out of the theme counts beside the function words: marks of the medium itself.
MEDIUM_WORDS = ("rt", "amp", "https", "http")


def stop_words() -> list[str]:
    """English and Russian function words as Spark lists them, and the medium's own words."""
    lists = [StopWordsRemover.loadDefaultStopWords(language) for language in ("english", "russian")]
    return sorted({w for words in lists for w in words}.union(MEDIUM_WORDS))


TERM_PATTERN = r"#?[\p{L}][\p{L}\p{N}_]{2,}"
URL_OR_MENTION = r"(https?://\S+)|(@\w+)"

# Hash buckets of the first ranking pass in :func:`top_terms`.
TERM_BUCKETS = 512


def post_terms(kept: DataFrame) -> DataFrame:
    """One row per post and distinct term: ``tweet_language, period, quarter, term``."""
    text = F.lower(F.regexp_replace(F.coalesce("tweet_text", F.lit("")), URL_OR_MENTION, " "))
    terms = F.array_distinct(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0))
    terms = F.array_except(terms, F.array(*[F.lit(w) for w in stop_words()]))
    period = (
        F.when(F.col("date") < F.lit(ELECTION_DAY), "before_election")
        .when(F.col("date") >= F.lit(ELECTION_DAY), "after_election")
    )
    return kept.where(F.col("date").isNotNull()).select(
        "tweet_language",
        period.alias("period"),
        F.trunc("date", "quarter").alias("quarter"),
        F.explode(terms).alias("term"),
    )


def top_terms(long: DataFrame, k: int, buckets: int = TERM_BUCKETS) -> DataFrame:
    """The ``k`` terms with most posts per (language, period), ties by term, with their ``rank``.

    Ranking a whole language's vocabulary would put it in one task. Terms are
    first ranked within hash buckets of the term; the order is total, so the
    overall top ``k`` are among each bucket's top ``k``, and the final ranking
    sees at most ``buckets * k`` rows per group.
    """
    order = (F.col("posts").desc(), F.col("term"))
    group = ("tweet_language", "period")
    bucketed = long.withColumn("_bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)))
    local = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order))
    candidates = bucketed.withColumn("_local", local).where(F.col("_local") <= k).drop("_local", "_bucket")
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k)


def term_quarter_counts(kept: DataFrame) -> DataFrame:
    """Posts per language, election period, quarter and term (one partially aggregated pass)."""
    return post_terms(kept).groupBy("tweet_language", "period", "quarter", "term").agg(
        F.count(F.lit(1)).alias("posts")
    )


def topic_trends(kept: DataFrame, k: int = 25, counts: DataFrame | None = None) -> DataFrame:
    """Top ``k`` terms per language and election period with post share, rank and lift.

    ``counts`` may give :func:`term_quarter_counts` of ``kept`` when the
    caller reuses them.
    """
    periods = ("before_election", "after_election")
    counts = term_quarter_counts(kept) if counts is None else counts
    # Posts per language and period: a handful of rows (kept languages x two periods).
    totals = (
        kept.where(F.col("date").isNotNull())
        .groupBy("tweet_language")
        .agg(*[F.count_if(F.col("date") < F.lit(ELECTION_DAY)).alias(periods[0]),
               F.count_if(F.col("date") >= F.lit(ELECTION_DAY)).alias(periods[1])])
    )
    per_term = counts.groupBy("tweet_language", "term").agg(
        *[F.coalesce(F.sum(F.when(F.col("period") == p, F.col("posts"))), F.lit(0)).alias(f"n_{p}") for p in periods]
    )
    joined = per_term.join(F.broadcast(totals), "tweet_language")
    entries = []
    for p, q in (periods, periods[::-1]):
        share = F.try_divide(F.col(f"n_{p}").cast("double"), F.col(p))
        other = F.try_divide(F.col(f"n_{q}").cast("double"), F.col(q))
        entries.append(
            F.struct(
                F.lit(p).alias("period"),
                F.col(f"n_{p}").alias("posts"),
                F.col(p).alias("period_posts"),
                share.alias("share"),
                F.try_divide(share, other).alias("lift"),
            )
        )
    long = joined.select("tweet_language", "term", F.inline(F.array(*entries))).where(F.col("posts") > 0)
    ranked = top_terms(long, k)
    return ranked.select(
        "tweet_language", "period", "rank", "term", "posts", "period_posts", "share", "lift"
    )


def quarterly_term_counts(kept: DataFrame, k: int = 25) -> DataFrame:
    """Posts per language and quarter using each of the language's top terms: the trend series.

    The terms are those :func:`topic_trends` ranks in the top ``k`` of either
    election period. That table holds at most ``k`` terms per language and
    period, so it is broadcast. Both steps read the same term counts, so the
    posts' text is scanned once and its shuffle reused.
    """
    counts = term_quarter_counts(kept)
    top = topic_trends(kept, k, counts).select("tweet_language", "term").distinct()
    chosen = counts.join(F.broadcast(top), ["tweet_language", "term"])
    return chosen.groupBy("tweet_language", "quarter", "term").agg(F.sum("posts").cast("bigint").alias("posts"))
