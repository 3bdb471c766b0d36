"""Descriptive reports over the combined account-day table.

Every chart and table of the descriptive analysis is returned as the
``DataFrame`` behind it. Volume is always the sum of ``num_tweets`` (posts),
never a row count. Follower statistics are over account-day rows, so an active
account weighs more than a quiet one.

Each report is one or two aggregates over a pruned scan of the combined table:
only the columns a report names are read, and ``comb_text`` only by the top
account-day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions import columns as C
from postlens.operators import stats
from postlens.operators.lookups import broadcast_if_small

DECILE_PROBS = tuple(round(0.1 * i, 1) for i in range(1, 11))
QUARTILE_PROBS = (0.25, 0.5, 0.75, 1.0)
HISTOGRAM_BINS = 20
HISTOGRAM_RANGE = (0.0, 30_000_000.0)
BILINGUAL = "Bilingual"
PERIOD_2015_2017 = ("2015-01-01", "2017-12-31")


def _sum_posts() -> Column:
    return F.coalesce(F.sum("num_tweets"), F.lit(0)).cast("bigint").alias("num_tweets")


def daily_volume(days: DataFrame) -> DataFrame:
    """Posts per calendar day (days without posts are absent)."""
    return days.groupBy("date").agg(_sum_posts())


def daily_volume_by_language(days: DataFrame) -> DataFrame:
    """Posts per language and calendar day."""
    return days.groupBy("tweet_language", "date").agg(_sum_posts())


def peak_daily_volume(days: DataFrame, language: str = "ru") -> DataFrame:
    """Largest daily post count of one language, and that value rounded to 10,000 (halves to even)."""
    daily = daily_volume_by_language(days.where(F.col("tweet_language") == language))
    peak = F.max("num_tweets")
    return daily.agg(
        peak.cast("bigint").alias("max_daily_tweets"),
        C.round_even(peak, -4).cast("bigint").alias("rounded"),
    )


def daily_volume_stats(days: DataFrame) -> DataFrame:
    """Per language: mean, standard deviation, median, min, quartiles and max of daily post counts.

    The daily totals are one row per language and day, so each language's
    exact percentile holds at most a few thousand values.
    """
    daily = days.groupBy("date", "tweet_language").agg(_sum_posts())
    q = F.percentile(F.col("num_tweets"), F.array(F.lit(0.5), F.lit(0.25), F.lit(0.75)))
    out = daily.groupBy("tweet_language").agg(
        F.avg("num_tweets").alias("mean"),
        F.stddev_samp("num_tweets").alias("std_dev"),
        q.alias("_q"),
        F.min("num_tweets").cast("bigint").alias("min"),
        F.max("num_tweets").cast("bigint").alias("max"),
    )
    return out.select(
        C.language_label("tweet_language").alias("tweet_language"),
        "mean",
        "std_dev",
        F.col("_q")[0].alias("median"),
        "min",
        F.col("_q")[1].alias("q1"),
        F.col("_q")[2].alias("q3"),
        "max",
    )


def format_daily_volume_stats(table: DataFrame) -> DataFrame:
    """The published layout: separators and two decimals for mean, std. dev. and Q3."""
    return table.select(
        "tweet_language",
        C.format_thousands("mean", 2).alias("mean"),
        F.coalesce(C.format_thousands("std_dev", 2), F.lit("NA")).alias("std_dev"),
        C.format_plain("median").alias("median"),
        C.format_plain("min").alias("min"),
        C.format_plain("q1").alias("q1"),
        C.format_thousands("q3", 2).alias("q3"),
        C.format_thousands("max", 0).alias("max"),
    )


def follower_summary(spark: SparkSession, days: DataFrame) -> DataFrame:
    """Min, quartiles, mean, max and missing count of account-day follower counts."""
    q1, med, q3 = stats.exact_quantiles(days, "follower_count", (0.25, 0.5, 0.75))
    row = days.agg(
        F.min("follower_count").alias("mn"),
        F.avg("follower_count").alias("mean"),
        F.max("follower_count").alias("mx"),
        F.count_if(F.col("follower_count").isNull()).alias("missing"),
    ).first()
    schema = "min double, q1 double, median double, mean double, q3 double, max double, missing bigint"

    def fl(x):
        return None if x is None else float(x)

    return spark.createDataFrame(
        [(fl(row.mn), q1, med, fl(row.mean), q3, fl(row.mx), int(row.missing))], schema
    )


def date_summary(spark: SparkSession, days: DataFrame) -> DataFrame:
    """Earliest, quartiles, mean and latest date (whole days, rounded down) and missing count."""
    day_no = F.unix_date("date")
    q1, med, q3 = stats.exact_quantiles(days, day_no, (0.25, 0.5, 0.75))
    row = days.agg(
        F.min(day_no).alias("mn"),
        F.avg(day_no).alias("mean"),
        F.max(day_no).alias("mx"),
        F.count_if(F.col("date").isNull()).alias("missing"),
    ).first()
    epoch = _dt.date(1970, 1, 1)

    def as_date(x):
        return None if x is None else epoch + _dt.timedelta(days=int(x // 1))

    schema = "min date, q1 date, median date, mean date, q3 date, max date, missing bigint"
    return spark.createDataFrame(
        [
            (
                as_date(row.mn),
                as_date(q1),
                as_date(med),
                as_date(row.mean),
                as_date(q3),
                as_date(row.mx),
                int(row.missing),
            )
        ],
        schema,
    )


def follower_histogram(
    spark: SparkSession,
    days: DataFrame,
    language_pattern: str = "en|ru",
    bins: int = HISTOGRAM_BINS,
    lo: float = HISTOGRAM_RANGE[0],
    hi: float = HISTOGRAM_RANGE[1],
) -> DataFrame:
    """Right-closed equal-width histogram of follower counts for matching languages.

    Rows whose ``tweet_language`` matches ``language_pattern`` (unanchored)
    and whose follower count lies in ``[lo, hi]`` are counted.
    """
    kept = days.where(
        F.col("tweet_language").rlike(language_pattern) & F.col("follower_count").between(lo, hi)
    )
    return stats.histogram(spark, kept, "follower_count", bins)


def follower_deciles(spark: SparkSession, days: DataFrame) -> DataFrame:
    """Ten rows ``follower_count_10%`` ... ``follower_count_100%`` with exact quantiles."""
    names = [f"follower_count_{int(round(p * 100))}%" for p in DECILE_PROBS]
    return stats.quantile_table(spark, days, "follower_count", DECILE_PROBS, names)


def named_follower_quartiles(spark: SparkSession, days: DataFrame) -> DataFrame:
    """Follower quartiles and maximum of named accounts (user names not starting with ``ANON``)."""
    named = days.where(~F.col("user_name").startswith(C.ALIAS_PREFIX))
    names = [f"follower_count_{int(p * 100)}%" for p in QUARTILE_PROBS]
    return stats.quantile_table(spark, named, "follower_count", QUARTILE_PROBS, names)


ACCOUNT_CLASSES = ("Anonymous users", "Named users")


def follower_profile(spark: SparkSession, days: DataFrame) -> DataFrame:
    """Anonymous against named accounts: rows, posts and the ten follower deciles.

    Twelve rows ``num_obs``, ``num_tweets``, ``follower_count_10%`` ...
    ``follower_count_100%``, one column per account class (see
    ``account_class``). Counts come from one grouped aggregate and each
    class's deciles from the exact distributed quantiles.
    """
    labelled = days.withColumn("_class", C.account_class("user_name"))
    totals = {
        r["_class"]: r
        for r in labelled.groupBy("_class")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("num_tweets").alias("t"))
        .collect()  # one row per account class
    }
    deciles = {
        c: stats.exact_quantiles(labelled.where(F.col("_class") == c), "follower_count", DECILE_PROBS)
        for c in ACCOUNT_CLASSES
    }

    def total(c: str, field: str, empty):
        row = totals.get(c)
        value = row[field] if row is not None else empty
        return None if value is None else float(value)

    rows = [
        ("num_obs", *[total(c, "n", 0) for c in ACCOUNT_CLASSES]),
        ("num_tweets", *[total(c, "t", None) for c in ACCOUNT_CLASSES]),
    ]
    for i, p in enumerate(DECILE_PROBS):
        rows.append((f"follower_count_{int(round(p * 100))}%", *[deciles[c][i] for c in ACCOUNT_CLASSES]))
    schema = T.StructType(
        [T.StructField("measure", T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in ACCOUNT_CLASSES]
    )
    return spark.createDataFrame(rows, schema)


def approx_follower_deciles(days: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate follower deciles from a mergeable sketch; the 100% row is the exact maximum.

    Each value is an actual input value; its rank error is at most
    ``n / accuracy``. Memory is bounded by the sketch, whatever the row count.
    """
    probs = DECILE_PROBS[:-1]
    row = days.agg(
        F.percentile_approx("follower_count", list(probs), accuracy).alias("q"),
        F.max("follower_count").alias("mx"),
    )
    names = [F.lit(f"follower_count_{int(round(p * 100))}%") for p in DECILE_PROBS]
    values = [F.col("q")[i] for i in range(len(probs))] + [F.col("mx")]
    pairs = F.array(*[F.struct(n.alias("name"), v.cast("double").alias("value")) for n, v in zip(names, values)])
    return row.select(F.inline(pairs))


def approx_daily_accounts(days: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct accounts per language and day from mergeable HLL sketches."""
    return days.groupBy("tweet_language", "date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_name", lg_k)).cast("bigint").alias("accounts")
    )


def band_sizes(days: DataFrame, bands: DataFrame) -> DataFrame:
    """Rows per follower band in band order, unbanded rows last."""
    counts = days.groupBy("follower_strata").agg(F.count(F.lit(1)).alias("n"))
    lookup = broadcast_if_small(bands.select(F.col("label").alias("_label"), "band_pos"))
    joined = counts.join(lookup, counts["follower_strata"] == lookup["_label"], "left")
    return joined.select("band_pos", "follower_strata", "n").orderBy(F.col("band_pos").asc_nulls_last())


def language_sizes(days: DataFrame) -> DataFrame:
    """Rows per post language."""
    return days.groupBy("tweet_language").agg(F.count(F.lit(1)).alias("n"))


def bilingual_summary(days: DataFrame) -> DataFrame:
    """Posts and distinct accounts per bilingual class and language (``One Language`` first)."""
    out = days.groupBy("bilingual_account", "tweet_language").agg(
        _sum_posts().alias("posts"), F.count_distinct("user_name").alias("accounts")
    )
    return out.select(
        "bilingual_account",
        C.language_label("tweet_language").alias("language"),
        "posts",
        "accounts",
    ).orderBy(F.col("bilingual_account").desc(), F.col("posts").desc())


def bilingual_daily_volume(days: DataFrame, between: tuple[str, str] | None = None) -> DataFrame:
    """Posts per language and day from bilingual accounts, optionally within a date range."""
    rows = days.where(F.col("bilingual_account") == BILINGUAL)
    if between:
        start, end = between
        rows = rows.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return rows.groupBy("tweet_language", "date").agg(_sum_posts())


def band_daily_volume(days: DataFrame, language: str = "en") -> DataFrame:
    """Posts per follower band and day for one language."""
    rows = days.where(F.col("tweet_language") == language)
    return rows.groupBy("follower_strata", "date").agg(_sum_posts())


def follower_interaction_points(days: DataFrame) -> DataFrame:
    """Followers, interactions and language of every account-day row."""
    return days.select("follower_count", "num_interactions", "tweet_language")


def follower_interaction_correlation(days: DataFrame, interactions: str = "num_interactions") -> DataFrame:
    """Row count and Pearson correlation of followers and interactions over complete pairs."""
    n, r = stats.pearson("follower_count", interactions)
    return days.agg(n.cast("bigint").alias("n"), r.cast("double").alias("r"))


def top_account_day(days: DataFrame, language: str = "en", k: int = 1) -> DataFrame:
    """The ``k`` account-days of one language with most interactions (ties by the rollup keys)."""
    rows = days.where(F.col("tweet_language") == language)
    order = [F.col("num_interactions").desc_nulls_last()] + [
        F.col(c).asc_nulls_last()
        for c in ("user_name", "user_screen_name", "date", "bilingual_account", "user_reported_location", "dataset")
    ]
    return rows.orderBy(*order).limit(k).select(
        "user_name", "num_interactions", "follower_count", "date", "comb_text"
    )


def sample_size_plan(days: DataFrame, fractions: dict[str, float] | None = None) -> DataFrame:
    """Per quarter and band cell: rows, English and Russian rows, and the three exact sample sizes."""
    f = {"all": 0.1, "en": 0.25, "ru": 0.1}
    f.update(fractions or {})
    cells = days.groupBy("quarter", "follower_strata").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("tweet_language") == "en").alias("n_en"),
        F.count_if(F.col("tweet_language") == "ru").alias("n_ru"),
    )

    def size(col: str, frac: float):
        return F.floor(F.col(col).cast("double") * F.lit(float(frac))).cast("bigint")

    return cells.select(
        "quarter",
        "follower_strata",
        "n",
        "n_en",
        "n_ru",
        size("n", f["all"]).alias("size_all"),
        size("n_en", f["en"]).alias("size_en"),
        size("n_ru", f["ru"]).alias("size_ru"),
    )


def strata_cell_sizes(days: DataFrame, bands: DataFrame) -> DataFrame:
    """Quarter x band matrix of row counts, zero-filled, with an ``unbanded`` column."""
    labels = [r.label for r in bands.orderBy("band_pos").select("label").collect()]
    keyed = days.withColumn("_band", F.coalesce("follower_strata", F.lit("unbanded")))
    wide = keyed.groupBy("quarter").pivot("_band", labels + ["unbanded"]).count()
    return wide.fillna(0)


# ------------------------------------------------------------------ the descriptive report

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("detail", T.StringType()),
    ]
)


def descriptive_report(days: DataFrame) -> DataFrame:
    """The descriptive report as one long table ``(section, segment, language, date, value, detail)``.

    Sections: ``daily_volume`` per language and day; ``peak_daily_volume``
    (Russian); ``bilingual_posts`` and ``bilingual_accounts`` per class and
    language; ``bilingual_daily_volume`` (2015-2017); ``band_daily_volume``
    (English, per band); ``correlation`` of followers and interactions (with
    its pair count as detail); ``top_account_day`` (English, detail holds the
    account and its text).
    """

    def rows(df: DataFrame, section: str, segment=None, language=None, date=None, value=None, detail=None):
        def lit_or(c, t):
            if isinstance(c, Column):
                return c.cast(t)
            return F.col(c).cast(t) if isinstance(c, str) else F.lit(c).cast(t)

        return df.select(
            F.lit(section).alias("section"),
            lit_or(segment, "string").alias("segment"),
            lit_or(language, "string").alias("language"),
            lit_or(date, "date").alias("date"),
            lit_or(value, "double").alias("value"),
            lit_or(detail, "string").alias("detail"),
        )

    daily = rows(daily_volume_by_language(days), "daily_volume", None, "tweet_language", "date", "num_tweets")
    peak = rows(peak_daily_volume(days), "peak_daily_volume", None, F.lit("ru"), None, "max_daily_tweets")
    bil = bilingual_summary(days)
    bil_posts = rows(bil, "bilingual_posts", "bilingual_account", "language", None, "posts")
    bil_accts = rows(bil, "bilingual_accounts", "bilingual_account", "language", None, "accounts")
    bil_daily = rows(
        bilingual_daily_volume(days, PERIOD_2015_2017), "bilingual_daily_volume", F.lit(BILINGUAL), "tweet_language", "date", "num_tweets"
    )
    band_daily = rows(band_daily_volume(days), "band_daily_volume", "follower_strata", F.lit("en"), "date", "num_tweets")
    corr = rows(
        follower_interaction_correlation(days).withColumn("n", F.col("n").cast("string")),
        "correlation", None, None, None, "r", "n",
    )
    top = top_account_day(days).withColumn(
        "_detail", F.concat_ws("\n", F.col("user_name"), F.col("comb_text"))
    )
    top_rows = rows(top, "top_account_day", "user_name", F.lit("en"), "date", "num_interactions", "_detail")
    out = daily
    for part in (peak, bil_posts, bil_accts, bil_daily, band_daily, corr, top_rows):
        out = out.unionByName(part)
    return out
