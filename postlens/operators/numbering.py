"""Gap-free numbering of distinct keys in sorted order, without a single-task window.

``dense_rank().over(Window.orderBy(key))`` moves every key into one task. Here
the keys are range-partitioned and sorted by Spark (a distributed sort), the
sorted result is checkpointed so that its partitions are fixed, and each key's
number is its position inside its partition plus the number of keys in earlier
partitions. Only one small row per partition passes through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.sources.stages import checkpoint_reliably


def number_sorted_keys(keys: DataFrame, key: str, out: str = "rank", offset: int = 0) -> DataFrame:
    """Number the distinct values of ``key`` from ``offset + 1`` in ascending order, NULL last.

    Strings sort by Unicode code point (Spark compares UTF-8 bytes), so names
    differing only in case or white space are different keys. ``keys`` may hold
    repeats; they are removed first. The result has columns ``key, out``.
    """
    ordered = keys.select(key).distinct().orderBy(F.col(key).asc_nulls_last())
    ordered = checkpoint_reliably(ordered)
    positioned = ordered.select(
        key,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    per_part = positioned.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = positioned.join(F.broadcast(offsets), "_part")
    return numbered.select(
        key,
        (F.lit(offset) + F.col("_before") + (F.col("_mono") - F.col("_first")) + 1)
        .cast("bigint")
        .alias(out),
    )
