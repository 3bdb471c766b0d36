"""Ready-made queries: each takes a session and the folder holding the input tables.

These are the entry points a user runs by name. Per-batch queries default to
the original archive; pass ``batch="new"`` for the later releases. Reports
read the saved combined table (built on first use, see
``merging.combined_table``); jobs write their outputs under the session's
shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import columns as C
from postlens.plans import accounts as ACC
from postlens.plans import audits as A
from postlens.plans import campaigns as CAM
from postlens.plans import cleaning as CL
from postlens.plans import coordination as CO
from postlens.plans import jobs as J
from postlens.plans import merging as M
from postlens.plans import posts as P
from postlens.plans import reports as R
from postlens.plans import samples as S
from postlens.plans import topics as TOP
from postlens.sources import csv_documents, stages, tables

DEFAULT_BATCH = P.ORIGINAL


def _job_dir(spark: SparkSession, name: str) -> str:
    return stages.work_dir(spark, "jobs", name)


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.combined_table(spark, data_dir)


# ------------------------------------------------------------------ typed input and audits


def typed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.typed_posts(spark, data_dir).select(*P.TYPED_COLUMNS)


def raw_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.raw_value_audit(tables.posts_raw(spark, data_dir))


def release_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.release_labels(
        tables.posts_raw(spark, data_dir), tables.release_csv(spark, data_dir), P.ingest_csv_records(spark, data_dir)
    )


def language_mix_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.language_mix_by_dataset(tables.posts_raw(spark, data_dir), tables.release_files(spark, data_dir))


def repeated_post_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.repeated_post_audit(tables.posts_raw(spark, data_dir))


def ingest_csv_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    records, _ = J.ingest_csv_releases(spark, data_dir, _job_dir(spark, "ingest_csv_releases"))
    return records


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = csv_documents.parse_documents(tables.release_csv(spark, data_dir))
    return csv_documents.quarantined_records(parsed)


# ------------------------------------------------------------------ one batch


def clean_posts(spark: SparkSession, data_dir: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    return CL.BatchCleaning(spark, data_dir, batch).clean_posts()


def clean_posts_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned posts of the later releases, aliases numbered after the original archive."""
    return clean_posts(spark, data_dir, P.NEW)


def account_aliases(spark: SparkSession, data_dir: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    job = CL.BatchCleaning(spark, data_dir, batch)
    return CL.account_aliases(job.kept, job.offset)


def account_languages(spark: SparkSession, data_dir: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    return CL.account_languages(CL.BatchCleaning(spark, data_dir, batch).accounts)


def account_day_rollup(spark: SparkSession, data_dir: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    return CL.BatchCleaning(spark, data_dir, batch).rollup()


def account_day_rollup_strict_mean(spark: SparkSession, data_dir: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    return CL.BatchCleaning(spark, data_dir, batch).rollup(mean_rule=CL.MEAN_STRICT)


def batch_total_interactions(spark: SparkSession, data_dir: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    return CL.BatchCleaning(spark, data_dir, batch).rollup(interactions=CL.INTERACTIONS_BATCH_TOTAL)


def reply_missing_rate(spark: SparkSession, data_dir: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    return CL.reply_missing_rate(CL.BatchCleaning(spark, data_dir, batch).kept)


def first_post_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.first_post_per_account(CL.BatchCleaning(spark, data_dir, P.ORIGINAL).kept)


def clean_original_archive(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = C.KEPT_LANGUAGES
) -> DataFrame:
    days, _ = J.clean_batch(spark, data_dir, _job_dir(spark, "clean_original_archive"), P.ORIGINAL, languages)
    return days


def clean_new_releases(spark: SparkSession, data_dir: str, languages: Sequence[str] = C.KEPT_LANGUAGES) -> DataFrame:
    days, _ = J.clean_batch(spark, data_dir, _job_dir(spark, "clean_new_releases"), P.NEW, languages)
    return days


def clean_csv_folder(spark: SparkSession, data_dir: str, languages: Sequence[str] = C.KEPT_LANGUAGES) -> DataFrame:
    """Account-day rows of the release CSV files in ``data_dir``, which also holds the ``release_files`` table."""
    release_files = tables.release_files(spark, data_dir)
    days, _ = J.clean_csv_folder(spark, data_dir, release_files, _job_dir(spark, "clean_csv_folder"), languages)
    return days


# ------------------------------------------------------------------ both batches


def current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version of every post, so that re-released posts count once."""
    posts, _ = J.current_posts(spark, data_dir, _job_dir(spark, "current_posts"))
    return posts


def account_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each account was created, began to post, fell silent and stopped."""
    return ACC.account_lifecycles(account_dates(spark, data_dir))


def amplified_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom the accounts retweeted, per language."""
    return ACC.amplified_handles(M.Pipeline(spark, data_dir).kept_all())


def link_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that spread the same links, directly or through others."""
    return ACC.link_sharing_groups(M.Pipeline(spark, data_dir).kept_all())


def posting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working sessions of every account over all releases, split at pauses of more than an hour."""
    return CO.posting_sessions(M.Pipeline(spark, data_dir).kept_all())


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which the accounts pushed a hashtag far more than usual."""
    return CAM.hashtag_bursts(M.Pipeline(spark, data_dir).kept_all())


def interaction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """What made posts draw interactions: a regression over all cleaned posts."""
    batches = M.Pipeline(spark, data_dir)
    return CAM.interaction_model(batches.batch(P.ORIGINAL).clean_posts().unionByName(batches.batch(P.NEW).clean_posts()))


def export_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts per account, day and language, ready for topic models."""
    matrix, _ = J.export_term_matrix(M.Pipeline(spark, data_dir).kept_all(), _job_dir(spark, "export_term_matrix"))
    return matrix


def account_day_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main theme of every account-day, from themes learned per language."""
    themes, _ = J.account_day_themes(_days(spark, data_dir), _job_dir(spark, "account_day_themes"))
    return themes


def language_focus_by_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether accounts with more followers post mainly in one language."""
    return ACC.language_focus_by_followers(_days(spark, data_dir))


def account_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.account_type_counts(M.Pipeline(spark, data_dir).kept_all())


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.shared_screen_names(spark, data_dir)


def account_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    pl = M.Pipeline(spark, data_dir)
    return CL.account_dates(pl.batch(P.ORIGINAL).kept, pl.batch(P.NEW).kept)


def global_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.global_aliases(M.Pipeline(spark, data_dir).kept_all())


def merge_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    days, _ = J.merge_releases(spark, data_dir, _job_dir(spark, "merge_releases"))
    return days


def assign_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    days = _days(spark, data_dir).drop("follower_strata", "quarter")
    with_pos = M.add_strata(days, tables.follower_bands(spark, data_dir), pos_col="band_pos")
    return with_pos.select(*CL.ROLLUP_KEYS, "quarter", "follower_strata", "band_pos")


def export_combined_deidentified(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = J.export_combined(_days(spark, data_dir), _job_dir(spark, "export_combined"))
    return out


# ------------------------------------------------------------------ samples


def sample_all_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stratified_sample(_days(spark, data_dir), "all")


def sample_english(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stratified_sample(_days(spark, data_dir), "en")


def sample_russian(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stratified_sample(_days(spark, data_dir), "ru")


def sample_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = J.sample_and_export(_days(spark, data_dir), _job_dir(spark, "sample_and_export"))
    return out


def sample_size_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sample_size_plan(_days(spark, data_dir))


# ------------------------------------------------------------------ reports


def band_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.band_sizes(_days(spark, data_dir), tables.follower_bands(spark, data_dir))


def language_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.language_sizes(_days(spark, data_dir))


def strata_cell_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.strata_cell_sizes(_days(spark, data_dir), tables.follower_bands(spark, data_dir))


def bilingual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bilingual_summary(_days(spark, data_dir))


def bilingual_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bilingual_daily_volume(_days(spark, data_dir))


def bilingual_daily_volume_2015_2017(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bilingual_daily_volume(_days(spark, data_dir), R.PERIOD_2015_2017)


def band_daily_volume_en(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.band_daily_volume(_days(spark, data_dir), "en")


def follower_interaction_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.follower_interaction_points(_days(spark, data_dir))


def follower_interaction_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.follower_interaction_correlation(_days(spark, data_dir))


def follower_interaction_correlation_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation with each account-day's interactions as ``num_tweets`` x its batch's total."""
    pl = M.Pipeline(spark, data_dir)
    totals = {b: CL.batch_interaction_total(pl.batch(b).kept) for b in P.BATCHES}
    days = _days(spark, data_dir)
    # As doubles: posts times a batch total can exceed 64 bits.
    literal = F.col("num_tweets").cast("double") * F.when(
        F.col("dataset") == P.ORIGINAL, F.lit(float(totals[P.ORIGINAL]))
    ).otherwise(F.lit(float(totals[P.NEW])))
    return R.follower_interaction_correlation(days.withColumn("_literal", literal), "_literal")


def top_account_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_account_day(_days(spark, data_dir), "en", 1)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_volume(_days(spark, data_dir))


def daily_volume_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_volume_by_language(_days(spark, data_dir))


def peak_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.peak_daily_volume(_days(spark, data_dir), "ru")


def daily_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_volume_stats(_days(spark, data_dir))


def daily_volume_stats_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.format_daily_volume_stats(R.daily_volume_stats(_days(spark, data_dir)))


def follower_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.follower_summary(spark, _days(spark, data_dir))


def date_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.date_summary(spark, _days(spark, data_dir))


def follower_histogram_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.follower_histogram(spark, _days(spark, data_dir), "en|ru")


def follower_histogram_en(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.follower_histogram(spark, _days(spark, data_dir), "en")


def follower_histogram_ru(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.follower_histogram(spark, _days(spark, data_dir), "ru")


def follower_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.follower_deciles(spark, _days(spark, data_dir))


def named_follower_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.named_follower_quartiles(spark, _days(spark, data_dir))


def follower_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.follower_profile(spark, _days(spark, data_dir))


def approx_follower_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_follower_deciles(_days(spark, data_dir))


def approx_daily_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_daily_accounts(_days(spark, data_dir))


def descriptive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = J.descriptive_report(_days(spark, data_dir), _job_dir(spark, "descriptive_report"))
    return out


def topic_trends_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return TOP.topic_trends(M.Pipeline(spark, data_dir).kept_all())


def quarterly_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TOP.quarterly_term_counts(M.Pipeline(spark, data_dir).kept_all())
