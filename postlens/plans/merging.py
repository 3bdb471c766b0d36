"""Merging both batches into the combined account-day table with sampling strata.

The combined table stacks the account-day rows of the original archive and of
the later releases, gives every hashed screen name one alias over all
releases, and adds the two sampling strata: calendar quarter and follower band.

Plan shape. Both batch rollups are built keyed by screen name and stacked;
one small account table (per batch: bilingual class; over all batches: the
global alias) is then attached with a single join. The bilingual class stays
the one computed within each batch.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import columns as C
from postlens.operators.lookups import assign_bands, broadcast_if_small, lookup_join
from postlens.operators.numbering import number_sorted_keys
from postlens.plans import cleaning as CL
from postlens.plans import posts as P
from postlens.sources import stages, tables

COMBINED_COLUMNS = CL.ROLLUP_COLUMNS + ("quarter", "follower_strata")

# Part of the saved combined table's key: raise it whenever the way the table
# is computed changes, so a stage written by an older version is not reused.
COMBINED_LAYOUT_VERSION = 1
STRATA = ("quarter", "follower_strata")


def global_aliases(screen_names: DataFrame) -> DataFrame:
    """``user_screen_name -> ANON-n`` over all hashed names given, numbered from 1."""
    hashed = screen_names.select("user_screen_name").where(C.is_hashed_name("user_screen_name"))
    numbered = number_sorted_keys(hashed, "user_screen_name", "_n", 0)
    return numbered.select("user_screen_name", C.alias_label("_n").alias("user_name"))


def add_strata(days: DataFrame, bands: DataFrame, pos_col: str | None = None) -> DataFrame:
    """Add ``quarter`` (first day of the date's quarter) and ``follower_strata`` (band label)."""
    with_quarter = days.withColumn("quarter", C.quarter_start("date"))
    return assign_bands(with_quarter, "follower_count", bands, "follower_strata", pos_col)


def release_parts(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two per-release parts the combined table is built from.

    ``kept`` holds kept posts of one or more batches (with ``batch`` and
    ``dataset``). Returns the account-day rollup keyed by screen name, and the
    per-screen-name language presence; both carry ``batch`` and ``dataset``,
    so the parts of one release can be replaced without touching the others.
    """
    rolled = CL.rollup_by_screen_name(kept, extra_keys=("batch",))
    presence = CL.language_presence(kept, ("batch", "dataset", "user_screen_name"))
    return rolled, presence


def account_facts(presence: DataFrame) -> DataFrame:
    """Per batch and screen name: bilingual class (decided within the batch) and global alias.

    Only account-level rows are touched: one row per screen name and release.
    """
    # Saved once: the batch classes and the global numbering all read it.
    per_name = stages.checkpoint_reliably(
        CL.merge_presence(presence, "batch", "user_screen_name")
    )
    acct = None
    for batch, offset in P.ALIAS_OFFSETS.items():
        part = CL.accounts_from_presence(per_name.where(F.col("batch") == batch), offset)
        part = part.select("user_screen_name", "bilingual_account").withColumn("batch", F.lit(batch))
        acct = part if acct is None else acct.unionByName(part)
    aliases = global_aliases(per_name).withColumnRenamed("user_screen_name", "_alias_name")
    aliases = broadcast_if_small(aliases)
    facts = acct.join(
        aliases, acct["user_screen_name"].eqNullSafe(aliases["_alias_name"]), "left"
    ).select(
        F.col("user_screen_name").alias("_acct_name"),
        F.col("batch").alias("_acct_batch"),
        F.coalesce(F.col("user_name"), F.col("user_screen_name")).alias("user_name"),
        "bilingual_account",
    )
    return stages.checkpoint_reliably(facts)


def combine_parts(rolled: DataFrame, presence: DataFrame, bands: DataFrame) -> DataFrame:
    """The combined table from per-release parts: attach account facts, then strata."""
    facts = broadcast_if_small(account_facts(presence))
    cond = rolled["user_screen_name"].eqNullSafe(facts["_acct_name"]) & (
        rolled["batch"] == facts["_acct_batch"]
    )
    merged = rolled.join(facts, cond, "left").select(*CL.ROLLUP_COLUMNS)
    return add_strata(merged, bands).select(*COMBINED_COLUMNS)


@dataclass
class Pipeline:
    """Both batch cleanings of one input folder, built lazily and shared."""

    spark: SparkSession
    data_dir: str

    def __post_init__(self) -> None:
        self._batches: dict[str, CL.BatchCleaning] = {}

    def batch(self, batch: str) -> CL.BatchCleaning:
        if batch not in self._batches:
            self._batches[batch] = CL.BatchCleaning(self.spark, self.data_dir, batch)
        return self._batches[batch]

    def bands(self) -> DataFrame:
        return tables.follower_bands(self.spark, self.data_dir)

    def kept_all(self) -> DataFrame:
        return self.batch(P.ORIGINAL).kept.unionByName(self.batch(P.NEW).kept)

    def combined(self) -> DataFrame:
        # The posts are read and typed once: every kept post lies in some rollup row, so the language presence is taken
        # from the saved rollup.
        rolled = stages.keep(CL.rollup_by_screen_name(self.kept_all(), extra_keys=("batch",)))
        presence = CL.language_presence(rolled, ("batch", "dataset", "user_screen_name"))
        return combine_parts(rolled, presence, self.bands())


def merge_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined account-day table of all releases (computed from the raw tables)."""
    return Pipeline(spark, data_dir).combined()


def shared_screen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen names found in both batches (reported when merging)."""
    pl = Pipeline(spark, data_dir)
    return CL.shared_accounts(pl.batch(P.ORIGINAL).kept, pl.batch(P.NEW).kept)


# ------------------------------------------------------------------ saved combined stage


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A fingerprint of the input tables from their file listings (names, sizes, times).

    Used to key the saved combined table, together with the table's layout
    version, so that a rewritten input never reads a stale stage. Only the file
    system listing is consulted; no data is read.
    """
    digest = hashlib.sha256(f"{COMBINED_LAYOUT_VERSION}|{','.join(COMBINED_COLUMNS)}\n".encode())
    for name in ("posts_raw", "release_csv", "release_files", "follower_bands"):
        listing = stages.file_listing(spark, tables.table_path(data_dir, name))
        if not listing:
            raise FileNotFoundError(tables.table_path(data_dir, name))
        for path, size, mtime in listing:
            digest.update(f"{name}|{path}|{size}|{mtime}\n".encode())
    return digest.hexdigest()[:24]


def combined_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the saved combined table for the current input files."""
    return stages.work_dir(spark, "combined", input_fingerprint(spark, data_dir))


def write_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all releases into a new run of the saved combined table, and read it back."""
    path = stages.write_stage(merge_releases(spark, data_dir), combined_dir(spark, data_dir))
    return stages.read_run(spark, path)


def combined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined table, read from its saved stage (built on first use).

    Reports read this stage instead of re-running the cleaning. The stage is keyed by a
    fingerprint of the input files and lives under the session's shared folder.
    """
    table_dir = combined_dir(spark, data_dir)
    if not stages.stage_exists(spark, table_dir):
        return write_combined(spark, data_dir)
    return stages.read_stage(spark, table_dir)


def renumber_aliases(days: DataFrame) -> DataFrame:
    """The combined table with hashed accounts numbered afresh, without gaps, over the names it holds."""
    aliases = global_aliases(days).select(F.col("user_screen_name").alias("_name"), F.col("user_name").alias("_alias"))
    user_name = F.coalesce("_alias", "user_screen_name").alias("user_name")
    return lookup_join(days, aliases, "user_screen_name", "_name").select(
        *[user_name if c == "user_name" else c for c in days.columns])


def shared_names_of(days: DataFrame) -> DataFrame:
    """Screen names with account-day rows in both batches (NULL matches NULL).

    Every kept post lies in some account-day row, so this equals the check
    on the posts themselves.
    """
    original = F.col("dataset") == P.ORIGINAL
    names = days.select("user_screen_name", "dataset")
    return names.where(original).select("user_screen_name").intersect(
        names.where(~original).select("user_screen_name")
    )
