"""The batch jobs: they read the raw tables, write their stages and outputs.

Every job writes each output as a new run folder of its table (see
``postlens.sources.stages``), so a rerun after a stop replaces what readers
see and never appends twice. Each job returns its main table read back from
what it wrote, which also cuts the lineage for anything built on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import columns as C
from postlens.functions.columns import KEPT_LANGUAGES
from postlens.plans import audits as A
from postlens.plans import cleaning as CL
from postlens.plans import merging as M
from postlens.plans import posts as P
from postlens.plans import reports as R
from postlens.plans import samples as S
from postlens.plans import sharing as SH
from postlens.plans import themes as TH
from postlens.sources import csv_documents, csv_files, stages, tables


@dataclass(frozen=True)
class JobOutput:
    """Folders written by one job run, by table name."""

    run_id: str
    paths: dict[str, str]


def ingest_csv_releases(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, JobOutput]:
    """Parse the CSV documents of later releases; write records and quarantined records."""
    return write_parsed(spark, csv_documents.parse_documents(tables.release_csv(spark, data_dir)), out_dir)


def write_parsed(spark: SparkSession, parsed: DataFrame, out_dir: str) -> tuple[DataFrame, JobOutput]:
    """Write parsed records in one pass, quarantined ones in a folder of their own; return the clean records."""
    run_id = stages.new_run_id()
    flagged = csv_documents.flag_quarantined(parsed)
    path = stages.write_stage(flagged, f"{out_dir}/csv_records", run_id, partition_by=[csv_documents.QUARANTINED])
    written = stages.read_run(spark, path, flagged.schema)
    paths = {
        "csv_records": f"{path}/{csv_documents.QUARANTINED}=false",
        "csv_quarantine": f"{path}/{csv_documents.QUARANTINED}=true",
    }
    return csv_documents.parsed_records(written), JobOutput(run_id, paths)


def clean_batch(
    spark: SparkSession, data_dir: str, out_dir: str, batch: str, languages: Sequence[str] = KEPT_LANGUAGES
) -> tuple[DataFrame, JobOutput]:
    """Clean one batch and roll it up by account and day.

    Only the twelve named post columns are read, with a declared schema. See
    :func:`write_batch` for the outputs.
    """
    paths = {}
    csv_records = None
    if batch == P.NEW:
        csv_records, ingest = ingest_csv_releases(spark, data_dir, out_dir)
        paths.update(ingest.paths)
    job = CL.BatchCleaning(spark, data_dir, batch, csv_records=csv_records, languages=languages)
    days, out = write_batch(spark, job, out_dir)
    return days, JobOutput(out.run_id, paths | out.paths)


def write_batch(spark: SparkSession, job: CL.BatchCleaning, out_dir: str) -> tuple[DataFrame, JobOutput]:
    """Write the cleaned posts of a batch and what is derived from them.

    Writes the cleaned posts (partitioned by language), the account-day rows
    as Parquet and as CSV (header, ``NA`` for missing), and the reply
    missing-rate audit. The raw records are parsed once: the rollup and the
    audit read the cleaned posts back.
    """
    run_id = stages.new_run_id()
    batch = job.batch
    clean = job.clean_posts()
    paths = {"clean_posts": stages.write_stage(
        clean, f"{out_dir}/clean_posts_{batch}", run_id, partition_by=["tweet_language"]
    )}
    written = stages.read_run(spark, paths["clean_posts"], clean.schema)
    days_path = stages.write_stage(CL.rollup_clean_posts(written), f"{out_dir}/account_days_{batch}", run_id)
    paths["account_days"] = days_path
    days = stages.read_run(spark, days_path)
    paths["account_days_csv"] = stages.write_csv(days, f"{out_dir}/account_days_{batch}_csv", run_id)
    paths["reply_missing_rate"] = stages.write_stage(
        CL.reply_missing_rate(written), f"{out_dir}/reply_missing_rate_{batch}", run_id
    )
    return days, JobOutput(run_id, paths)


def clean_csv_folder(
    spark: SparkSession, csv_dir: str, release_files: DataFrame, out_dir: str, languages: Sequence[str] = KEPT_LANGUAGES
) -> tuple[DataFrame, dict[str, JobOutput]]:
    """Clean release CSV files, from the files on storage to the account-day rows of all releases.

    ``release_files`` says which files belong to the original archive; all others are later releases. Posts in any of
    ``languages`` are kept, and an account that wrote in more than one of them within its batch is bilingual. Records
    with more fields than their header are quarantined. Returns the rows of both batches and what was written.
    """
    records, ingest = write_parsed(spark, csv_files.read_csv_records(spark, csv_dir), out_dir)
    files = P.ReleaseFiles.load(release_files)
    original = F.coalesce(F.col("source_file").isin(files.files_of(P.ORIGINAL)), F.lit(False))
    typed = {
        P.ORIGINAL: P.type_posts(records.where(original), files),
        P.NEW: P.type_later_records(records.where(~original), files),
    }
    days, outputs = None, {"ingest": ingest}
    for batch, posts in typed.items():
        job = CL.BatchCleaning(spark, csv_dir, batch, typed=posts, languages=languages)
        part, outputs[batch] = write_batch(spark, job, out_dir)
        days = part if days is None else days.unionByName(part)
    return days, outputs


def account_day_themes(days: DataFrame, out_dir: str) -> tuple[DataFrame, JobOutput]:
    """Label account-days with their main theme; write the themes' words and their shares over time."""
    spark = days.sparkSession
    run_id = stages.new_run_id()
    labelled, words = TH.label_themes(days)
    paths = {
        "themes": stages.write_stage(labelled, f"{out_dir}/themes", run_id),
        "theme_words": stages.write_stage(words, f"{out_dir}/theme_words", run_id),
    }
    written = stages.read_run(spark, paths["themes"], labelled.schema)
    for name, period in (("theme_quarters", C.quarter_start("date")), ("theme_election", TH.election_period("date"))):
        paths[name] = stages.write_stage(TH.theme_shares(written, period), f"{out_dir}/{name}", run_id)
    return written.select(*TH.KEYS, "theme", "weight"), JobOutput(run_id, paths)


def current_posts(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, JobOutput]:
    """Write one current version of every post across all releases."""
    run_id = stages.new_run_id()
    release_files = tables.release_files(spark, data_dir)
    files = P.ReleaseFiles.load(release_files)
    typed = P.typed_posts(spark, data_dir).unionByName(P.type_posts(P.ingest_csv_records(spark, data_dir), files))
    path = stages.write_stage(A.current_posts(typed, release_files), f"{out_dir}/current_posts", run_id)
    return stages.read_run(spark, path), JobOutput(run_id, {"current_posts": path})


def retract_accounts(days: DataFrame, names: DataFrame, out_dir: str) -> tuple[DataFrame, JobOutput]:
    """Take accounts out of a combined table, as if their posts had never been there.

    ``names`` has a ``user_screen_name`` column, matched exactly; a NULL matches nothing. Writes a report of the rows
    and posts removed per account, then the new combined table. Both go to new folders, so a stopped run is repeated
    with the same result.
    """
    spark = days.sparkSession
    run_id = stages.new_run_id()
    names = names.where("user_screen_name is not null").select("user_screen_name").distinct()
    removed = days.join(names, "user_screen_name", "left_semi").groupBy("user_screen_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("num_tweets").alias("posts")
    )
    paths = {"retracted": stages.write_stage(removed, f"{out_dir}/retracted", run_id)}
    left = M.renumber_aliases(days.join(names, "user_screen_name", "left_anti").select(*days.columns))
    paths["combined"] = stages.write_stage(left, f"{out_dir}/combined", run_id)
    return stages.read_run(spark, paths["combined"]), JobOutput(run_id, paths)


def merge_releases(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, JobOutput]:
    """Merge both batches into the saved combined table; write the screen names shared by the batches.

    The combined table is the stage that reports read. This job always writes a new run of it.
    """
    run_id = stages.new_run_id()
    days = M.write_combined(spark, data_dir)
    shared = stages.write_stage(M.shared_names_of(days), f"{out_dir}/shared_accounts", run_id)
    out = JobOutput(run_id, {"shared_accounts": shared, "combined": M.combined_dir(spark, data_dir)})
    return days, out


def export_combined(days: DataFrame, out_dir: str) -> tuple[DataFrame, JobOutput]:
    """Write the combined table without screen names."""
    run_id = stages.new_run_id()
    path = stages.export_deidentified(days, f"{out_dir}/export_combined", run_id)
    return stages.read_run(days.sparkSession, path), JobOutput(run_id, {"export_combined": path})


def export_anonymised(days: DataFrame, out_dir: str, secret: str) -> tuple[DataFrame, JobOutput]:
    """Write the combined table without any handle, and apart from it the list of screen names and their new names.

    ``secret`` decides the order of the new names. Without it and the list, they can't be traced back.
    """
    run_id = stages.new_run_id()
    found, names = SH.anonymised(days, secret)
    paths = {
        "export_anonymised": stages.write_stage(found, f"{out_dir}/export_anonymised", run_id),
        "new_names": stages.write_stage(names, f"{out_dir}/new_names", run_id),
    }
    return stages.read_run(days.sparkSession, paths["export_anonymised"]), JobOutput(run_id, paths)


def export_term_matrix(posts: DataFrame, out_dir: str) -> tuple[DataFrame, JobOutput]:
    """Write how often each account uses each term per day and language, and the vocabulary with its document counts."""
    run_id = stages.new_run_id()
    matrix, vocabulary = SH.term_matrix(posts)
    paths = {
        "term_matrix": stages.write_stage(matrix, f"{out_dir}/term_matrix", run_id),
        "vocabulary": stages.write_stage(vocabulary, f"{out_dir}/vocabulary", run_id),
    }
    return stages.read_run(posts.sparkSession, paths["term_matrix"]), JobOutput(run_id, paths)


def sample_and_export(days: DataFrame, out_dir: str) -> tuple[DataFrame, JobOutput]:
    """Draw the three samples and write the four de-identified exports, each its own table."""
    spark = days.sparkSession
    run_id = stages.new_run_id()
    paths = {}
    for name, df in S.exports(days).items():
        paths[name] = stages.write_stage(df, f"{out_dir}/export_{name}", run_id)
    stacked = None
    for name, path in paths.items():
        part = stages.read_run(spark, path).withColumn("export", F.lit(name))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked, JobOutput(run_id, paths)


def descriptive_report(days: DataFrame, out_dir: str) -> tuple[DataFrame, JobOutput]:
    """Write the descriptive report table and return it."""
    run_id = stages.new_run_id()
    path = stages.write_stage(R.descriptive_report(days), f"{out_dir}/descriptive_report", run_id)
    return stages.read_run(days.sparkSession, path), JobOutput(run_id, {"descriptive_report": path})
