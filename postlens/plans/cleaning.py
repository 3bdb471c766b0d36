"""Cleaning of one batch: language filter, calendar fields, aliases, bilingual flag,
interactions, and the account-day rollup.

Plan shape. Account-level facts (alias, bilingual class) are computed once on a
small per-account table and attached with a single join. The rollup groups the
posts by screen name *before* that join - the alias and class are functions of
the screen name, so the groups are the same - which means the post text
crosses exactly one shuffle and the join sees the rollup, not the posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import columns as C
from postlens.operators.lookups import broadcast_if_small, lookup_join
from postlens.operators.numbering import number_sorted_keys
from postlens.plans import posts as P
from postlens.sources.stages import checkpoint_reliably, keep

ROLLUP_KEYS = (
    "user_name",
    "user_screen_name",
    "date",
    "tweet_language",
    "bilingual_account",
    "user_reported_location",
    "dataset",
)
ROLLUP_MEASURES = (
    "comb_text",
    "num_tweets",
    "num_likes",
    "num_replies",
    "num_quote",
    "num_interactions",
    "follower_count",
)
ROLLUP_COLUMNS = ROLLUP_KEYS + ROLLUP_MEASURES

# Keys of the rollup before account facts are attached.
SCREEN_NAME_KEYS = ("user_screen_name", "date", "tweet_language", "user_reported_location", "dataset")

CLEAN_COLUMNS = (
    "source_file",
    "line_no",
    "dataset",
    "user_screen_name",
    "user_reported_location",
    "follower_count",
    "tweet_language",
    "tweet_text",
    "date_time",
    "date",
    "month_year",
    "qtr_strat",
    "user_name_type",
    "user_name",
    "bilingual_account",
    "like_count",
    "reply_count",
    "quote_count",
    "retweet_count",
    "tot_interactions",
)

# Mean follower rules: skip missing counts, or the strict rule used for the
# original archive, where one missing count makes the day's mean missing.
MEAN_SKIP_NULLS = "skip_nulls"
MEAN_STRICT = "strict"

# Interaction rules: the per-post sum, or the literal rule where every post
# carries the interaction total of its whole batch.
INTERACTIONS_PER_POST = "per_post"
INTERACTIONS_BATCH_TOTAL = "batch_total"


def kept_posts(typed: DataFrame, languages: Sequence[str] = C.KEPT_LANGUAGES) -> DataFrame:
    """Posts in the chosen languages (English and Russian), with calendar fields and name type."""
    kept = typed.where(C.is_kept_language("tweet_language", languages))
    return kept.withColumns(
        {
            "date": C.post_date("date_time"),
            "month_year": C.month_start(C.post_date("date_time")),
            "qtr_strat": C.quarter_start(C.post_date("date_time")),
            "user_name_type": C.name_type("user_screen_name"),
            "tot_interactions": C.total_interactions(),
        }
    )


def account_aliases(names: DataFrame, offset: int = 0) -> DataFrame:
    """``user_screen_name -> ANON-n`` for each hashed name, numbered in code-point order from ``offset + 1``.

    ``names`` is any table with a ``user_screen_name`` column. A NULL screen
    name counts as hashed and gets the last number.
    """
    hashed = names.select("user_screen_name").where(C.is_hashed_name("user_screen_name"))
    numbered = number_sorted_keys(hashed, "user_screen_name", "_n", offset)
    return numbered.select("user_screen_name", C.alias_label("_n").alias("user_name"))


def language_presence(kept: DataFrame, keys: tuple[str, ...] = ("user_screen_name",)) -> DataFrame:
    """The first and last language by code of each screen name; they differ if it wrote in more than one."""
    return kept.groupBy(*keys).agg(
        F.min("tweet_language").alias("_first_language"), F.max("tweet_language").alias("_last_language")
    )


def merge_presence(presence: DataFrame, *keys: str) -> DataFrame:
    """Language presence over several releases or arrivals."""
    return presence.groupBy(*keys).agg(
        F.min("_first_language").alias("_first_language"), F.max("_last_language").alias("_last_language")
    )


def accounts_from_presence(per_name: DataFrame, offset: int = 0) -> DataFrame:
    """Account facts of one batch from its per-screen-name language presence.

    Returns ``user_screen_name, user_name, bilingual_account``: the alias (or
    the handle of a named account) and the class decided per ``user_name``.
    """
    aliases = account_aliases(per_name, offset).withColumnRenamed("user_name", "_alias")
    named = lookup_join(
        per_name, aliases.withColumnRenamed("user_screen_name", "_name"), "user_screen_name", "_name"
    ).withColumn("user_name", F.coalesce("_alias", "user_screen_name"))
    flags = named.groupBy("user_name").agg(
        C.bilingual_label(F.min("_first_language"), F.max("_last_language")).alias("bilingual_account")
    )
    return named.join(flags, "user_name").select("user_screen_name", "user_name", "bilingual_account")


def batch_accounts(kept: DataFrame, offset: int = 0) -> DataFrame:
    """One row per screen name of the batch: ``user_screen_name, user_name, bilingual_account``.

    The bilingual class is decided per ``user_name`` from the batch's own
    posts. The per-name presence (one small row per screen
    name) is saved once, so the posts are read a single time for all of it.
    """
    return accounts_from_presence(checkpoint_reliably(language_presence(kept)), offset)


def account_languages(accounts: DataFrame) -> DataFrame:
    """``user_name -> bilingual_account`` from :func:`batch_accounts`."""
    return accounts.select("user_name", "bilingual_account").distinct()


def attach_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``user_name`` and ``bilingual_account`` by screen name (NULL matches NULL)."""
    right = accounts.withColumnRenamed("user_screen_name", "_acct_name")
    return lookup_join(df, right, "user_screen_name", "_acct_name")


def clean_posts(kept: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cleaned posts: :func:`kept_posts` plus alias and bilingual class."""
    return attach_accounts(kept, accounts).select(*CLEAN_COLUMNS)


def batch_interaction_total(kept: DataFrame) -> int:
    """Quotes, replies, retweets and likes summed over all posts of a batch (NULLs skipped)."""
    row = kept.agg(F.sum(C.total_interactions()).alias("t")).first()
    return int(row.t or 0)


def rollup_by_screen_name(
    kept: DataFrame,
    mean_rule: str = MEAN_SKIP_NULLS,
    interactions: str = INTERACTIONS_PER_POST,
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Account-day rollup keyed by screen name (account facts not yet attached).

    Text is joined in file order (source file, then line number) with one
    newline; a missing text is written ``NA``. Sums skip NULLs and are 0 when
    all are NULL.
    """
    if mean_rule == MEAN_SKIP_NULLS:
        followers = F.avg("follower_count")
    elif mean_rule == MEAN_STRICT:
        followers = F.when(
            F.count("follower_count") == F.count(F.lit(1)), F.avg("follower_count")
        )
    else:
        raise ValueError(f"unknown mean rule {mean_rule!r}")
    num_tweets = F.count(F.lit(1))
    if interactions == INTERACTIONS_PER_POST:
        num_interactions = F.sum("tot_interactions")
    elif interactions == INTERACTIONS_BATCH_TOTAL:
        num_interactions = num_tweets * F.lit(batch_interaction_total(kept))
    else:
        raise ValueError(f"unknown interaction rule {interactions!r}")

    def zero_sum(c: str):
        return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))

    return kept.groupBy(*extra_keys, *SCREEN_NAME_KEYS).agg(
        F.expr(
            "listagg(coalesce(tweet_text, 'NA'), '\\n') WITHIN GROUP (ORDER BY source_file, line_no)"
        ).alias("comb_text"),
        num_tweets.cast("bigint").alias("num_tweets"),
        zero_sum("like_count").alias("num_likes"),
        zero_sum("reply_count").alias("num_replies"),
        zero_sum("quote_count").alias("num_quote"),
        num_interactions.cast("bigint").alias("num_interactions"),
        followers.cast("double").alias("follower_count"),
    )


def account_day_rollup(
    kept: DataFrame,
    accounts: DataFrame,
    mean_rule: str = MEAN_SKIP_NULLS,
    interactions: str = INTERACTIONS_PER_POST,
) -> DataFrame:
    """One row per account, day, language, bilingual class, location and dataset."""
    rolled = rollup_by_screen_name(kept, mean_rule, interactions)
    return attach_accounts(rolled, accounts).select(*ROLLUP_COLUMNS)


def rollup_clean_posts(
    clean: DataFrame,
    mean_rule: str = MEAN_SKIP_NULLS,
    interactions: str = INTERACTIONS_PER_POST,
) -> DataFrame:
    """The account-day rollup from cleaned posts, which already carry alias and class.

    Alias and class are functions of the screen name, so grouping by them as
    well gives the same groups as :func:`account_day_rollup` without a join.
    """
    rolled = rollup_by_screen_name(clean, mean_rule, interactions, extra_keys=("user_name", "bilingual_account"))
    return rolled.select(*ROLLUP_COLUMNS)


def reply_missing_rate(kept: DataFrame) -> DataFrame:
    """Per screen name: posts, posts without a reply count, and that share in percent."""
    return kept.groupBy(F.col("user_screen_name").alias("user_id")).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("reply_count").isNull()).alias("missing"),
    ).withColumn("missing_per", C.percent_even("missing", "count"))


def first_post_per_account(kept: DataFrame) -> DataFrame:
    """The whole first record of each screen name in file order.

    First positions are found without the text and saved, one short row per account. Only the records at these positions
    are then grouped, so that one delivered twice counts once.
    """
    cols = ("source_file", "line_no", "user_name_type", "tweet_language", "date_time", "tweet_text")
    first = keep(kept.groupBy(F.col("user_screen_name").alias("_name")).agg(
        F.min(F.struct("source_file", "line_no")).alias("_place")
    ))
    cond = (
        F.col("user_screen_name").eqNullSafe(F.col("_name"))
        & (F.col("source_file") == F.col("_place.source_file"))
        & (F.col("line_no") == F.col("_place.line_no"))
    )
    found = kept.join(broadcast_if_small(first), cond).groupBy("user_screen_name").agg(
        F.get(F.collect_list(F.struct(*cols)), F.lit(0)).alias("_first")
    )
    return found.select("user_screen_name", *[F.col("_first")[c].alias(c) for c in cols])


def account_type_counts(kept_all: DataFrame) -> DataFrame:
    """Distinct screen names per name type (a NULL name counts as one value)."""
    names = kept_all.select("user_screen_name", "user_name_type").distinct()
    return names.groupBy("user_name_type").agg(
        (
            F.count_distinct("user_screen_name")
            + F.max(F.col("user_screen_name").isNull()).cast("bigint")
        ).alias("accounts")
    )


def shared_accounts(kept_original: DataFrame, kept_new: DataFrame) -> DataFrame:
    """Screen names present in both batches (NULL matches NULL). Names are made distinct before they are joined."""
    names = [kept.select("user_screen_name").distinct() for kept in (kept_original, kept_new)]
    return names[0].intersect(names[1])


def account_dates(kept_original: DataFrame, kept_new: DataFrame) -> DataFrame:
    """One row per kept post: screen name, account creation date, post date, batch."""

    def pick(df: DataFrame, label: str) -> DataFrame:
        return df.select(
            "user_screen_name",
            "account_creation_date",
            "date",
            F.lit(label).alias("dataset"),
        )

    return pick(kept_original, P.ORIGINAL).unionByName(pick(kept_new, P.NEW))


# ---------------------------------------------------------------- per-batch entry points


class BatchCleaning:
    """The cleaning of one batch, built once and shared by its outputs."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        batch: str,
        offset: int | None = None,
        csv_records: DataFrame | None = None,
        typed: DataFrame | None = None,
        languages: Sequence[str] = C.KEPT_LANGUAGES,
    ):
        self.batch = batch
        self.offset = P.ALIAS_OFFSETS[batch] if offset is None else offset
        self.typed = P.batch_posts(spark, data_dir, batch, csv_records=csv_records) if typed is None else typed
        self.kept = kept_posts(self.typed, languages)
        self._accounts: DataFrame | None = None

    @property
    def accounts(self) -> DataFrame:
        if self._accounts is None:
            # One small row per account, reused by every output of the batch.
            self._accounts = checkpoint_reliably(batch_accounts(self.kept, self.offset))
        return self._accounts

    def clean_posts(self) -> DataFrame:
        return clean_posts(self.kept, self.accounts)

    def rollup(self, mean_rule: str = MEAN_SKIP_NULLS, interactions: str = INTERACTIONS_PER_POST):
        return account_day_rollup(self.kept, self.accounts, mean_rule, interactions)
