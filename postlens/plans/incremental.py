"""Adding one newly arrived release to the combined table without recomputing the others.

The store keeps, per release, the two parts the combined table is built from
(``merging.release_parts``): the account-day rollup keyed by screen name and
the per-screen-name language presence. Both are written partitioned by
release label, one run folder per write. The current state takes, for each
release, the newest run present in both parts, so:

* adding a release reads and aggregates only that release's posts;
* re-applying a release replaces its rows (an upsert by the account-day key,
  whose ``dataset`` is the release) and changes nothing else;
* a run stopped during or between the two writes is ignored until it is rerun.

Account facts are then recomputed from the presence table alone (one row per
account and release): bilingual classes over the whole enlarged batch, and
aliases over the enlarged set of hashed names, so earlier rows may get a new
``user_name`` - exactly as a full rebuild would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.lookups import broadcast_if_small
from postlens.plans import cleaning as CL
from postlens.plans import merging as M
from postlens.plans import posts as P
from postlens.sources import stages, tables

PARTS = ("presence", "rolled")


class ReleaseStore:
    """Per-release parts of the combined table under one folder."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store_dir = store_dir.rstrip("/")

    def write(self, kept: DataFrame) -> str:
        """Write the parts of every release present in ``kept`` as one new run."""
        run_id = stages.new_run_id()
        rolled, _ = M.release_parts(kept)
        # A run counts only once both parts are written. The posts are read
        # once: every kept post lies in some rollup row, so the language
        # presence is taken from the rollup just written.
        rolled_path = stages.write_stage(rolled, f"{self.store_dir}/rolled", run_id, partition_by=["dataset"])
        written = stages.read_run(self.spark, rolled_path, rolled.schema)
        stages.write_stage(
            CL.language_presence(written, ("batch", "dataset", "user_screen_name")),
            f"{self.store_dir}/presence",
            run_id,
            partition_by=["dataset"],
        )
        return run_id

    def _runs(self, part: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.store_dir}/{part}")

    def current(self) -> tuple[DataFrame, DataFrame]:
        """The rollup and presence parts of the newest complete run of each release."""
        complete = set.intersection(*(set(stages.complete_runs(self.spark, f"{self.store_dir}/{p}")) for p in PARTS))
        runs = None
        for part in PARTS:
            r = self._runs(part).where(F.col(stages.RUN_COLUMN).isin(sorted(complete)))
            r = r.select("dataset", stages.RUN_COLUMN).distinct()
            runs = r if runs is None else runs.join(r, ["dataset", stages.RUN_COLUMN])
        latest = runs.groupBy("dataset").agg(F.max(stages.RUN_COLUMN).alias("_latest"))
        latest = broadcast_if_small(latest)  # one row per release
        out = []
        for part in ("rolled", "presence"):
            df = self._runs(part)
            cond = df["dataset"].eqNullSafe(latest["dataset"]) & (df[stages.RUN_COLUMN] == latest["_latest"])
            out.append(df.join(latest, cond, "left_semi").drop(stages.RUN_COLUMN))
        return out[0], out[1]

    def combined(self, bands: DataFrame) -> DataFrame:
        rolled, presence = self.current()
        return M.combine_parts(rolled, presence, bands)


def kept_release(spark: SparkSession, data_dir: str, release: str) -> DataFrame:
    """Kept posts of one later release only (its files are filtered at the scan)."""
    return CL.kept_posts(P.batch_posts(spark, data_dir, P.NEW, releases=[release]))


def build_store(spark: SparkSession, data_dir: str, store_dir: str, exclude: list[str] | None = None) -> ReleaseStore:
    """Initial store from all releases except ``exclude``."""
    store = ReleaseStore(spark, store_dir)
    kept = M.Pipeline(spark, data_dir).kept_all()
    if exclude:
        kept = kept.where(~F.col("dataset").isin(exclude))
    store.write(kept)
    return store


def add_release(spark: SparkSession, data_dir: str, store: ReleaseStore, release: str) -> DataFrame:
    """Upsert one later release into the store and return the combined table."""
    store.write(kept_release(spark, data_dir, release))
    return store.combined(tables.follower_bands(spark, data_dir))
