"""Exact stratified sampling without sorting whole strata.

From each stratum of ``n`` rows exactly ``floor(n * fraction)`` rows are drawn
without replacement (the product in double precision). Every row gets a
64-bit hash of the seed, the sample name and its key; a stratum's sample is
its rows with the smallest hashes. The draw is therefore fixed by the seed and
name, repeats across runs and partitionings, and two samples with different
names are independent.

Plan. Sorting a stratum in one task would not survive a stratum holding a third
of the table. Instead the hash's top bits put each row in one of 4096 ordered
buckets; a small table of per-bucket counts gives, for each stratum, the
boundary bucket and how many of its rows to take. Only the hashes in that bucket
are ordered, without the rows they stand for, to find the last hash of the
sample. The table is then filtered once by that hash. Both small tables (one row
per stratum) are checkpointed, so their size can be checked without counting
the input again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.columns import null_safe_key
from postlens.operators.lookups import broadcast_if_small
from postlens.sources.stages import checkpoint_reliably

DEFAULT_SEED = 85107
BUCKET_BITS = 12


def sample_hash(seed: int, name: str, key_cols: Sequence[str]) -> Column:
    """Deterministic 64-bit hash of seed, sample name and a row's key (NULLs told apart)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(name), *null_safe_key(*key_cols))


def sample_sizes(df: DataFrame, strata: Sequence[str], fraction: float) -> DataFrame:
    """Rows per stratum and the exact sample size ``floor(n * fraction)``."""
    return (
        df.groupBy(*strata)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("size", F.floor(F.col("n").cast("double") * F.lit(float(fraction))).cast("bigint"))
    )


def exact_stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    fraction: float,
    name: str,
    seed: int = DEFAULT_SEED,
    key_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Exactly ``floor(n * fraction)`` rows of each stratum (a NULL stratum value is a stratum).

    ``key_cols`` identify a row for hashing (all columns by default). Rows are
    returned unchanged.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    strata = list(strata)
    keys = list(key_cols) if key_cols else list(df.columns)
    out_cols = df.columns
    hashed = df.withColumn("_h", sample_hash(seed, name, keys)).withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - BUCKET_BITS).cast("int")
    )

    per_bucket = hashed.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    stratum = Window.partitionBy(*strata)
    earlier = stratum.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counted = per_bucket.select(
        *strata,
        "_b",
        "_c",
        F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"),
        F.floor(F.sum("_c").over(stratum).cast("double") * F.lit(float(fraction)))
        .cast("bigint")
        .alias("_k"),
    )
    # One row per stratum with a non-empty sample: the boundary bucket and
    # how many of its rows to take.
    boundary = counted.where(
        (F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_c"))
    ).select(
        *[F.col(s).alias(f"_s{i}") for i, s in enumerate(strata)],
        F.col("_b").alias("_cut"),
        (F.col("_k") - F.col("_before")).alias("_take"),
    )
    boundary = checkpoint_reliably(boundary)

    def of_stratum(rows: DataFrame, cuts: DataFrame) -> DataFrame:
        cond = F.lit(True)
        for i, s in enumerate(strata):
            cond = cond & rows[s].eqNullSafe(cuts[f"_s{i}"])
        return rows.join(broadcast_if_small(cuts), cond)

    # The hash at which each stratum's sample ends. Only hashes of the boundary bucket are ordered.
    names = [f"_s{i}" for i in range(len(strata))]
    by_hash = of_stratum(hashed, boundary).where("_b = _cut").groupBy(*names, "_take", "_h").agg(
        F.count(F.lit(1)).alias("_c")
    )
    up_to = F.sum("_c").over(Window.partitionBy(*names).orderBy("_h")) if names else F.sum("_c").over(Window.orderBy("_h"))
    last = by_hash.withColumn("_sum", up_to).where("_sum >= _take and _sum - _c < _take").select(
        *names, F.col("_h").alias("_last"), (F.col("_take") - F.col("_sum") + F.col("_c")).alias("_equal")
    )
    joined = of_stratum(hashed, checkpoint_reliably(last))
    below = joined.where("_h < _last").select(*out_cols)
    # Rows that share the last hash: one per stratum, unless keys repeat.
    order = Window.partitionBy(*strata).orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    edge = joined.where("_h = _last").withColumn("_r", F.row_number().over(order)).where("_r <= _equal")
    return below.unionByName(edge.select(*out_cols))
