"""Joins against lookup tables whose size is checked before they are broadcast.

A lookup is broadcast only after a count shows it is small; otherwise
the plan falls back to a shuffle join (which adaptive execution may still turn
into a broadcast at run time from real sizes, and splits when skewed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Largest lookup (in rows) that is broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000


def row_count_at_most(df: DataFrame, limit: int) -> int | None:
    """Row count of ``df`` if it is at most ``limit``, else None. Only counts per partition are shuffled, never rows."""
    n = df.count()
    return n if n <= limit else None


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when a count proves it small, else ``df`` unchanged.

    The count runs the plan of ``df``, so a table that is derived from many rows should be saved first.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) is not None else df


def lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Many-to-one left join on one key where a NULL key matches a NULL key.

    The lookup's key column is dropped from the result.
    """
    right = broadcast_if_small(lookup, max_rows)
    cond = left[left_key].eqNullSafe(right[right_key])
    joined = left.join(right, cond, "left")
    return joined.drop(right[right_key])


def assign_bands(
    df: DataFrame,
    value: str,
    bands: DataFrame,
    label_col: str = "follower_strata",
    pos_col: str | None = None,
) -> DataFrame:
    """Add the label (and optionally the position) of the first closed band holding ``value``.

    ``bands`` has columns ``band_pos, label, lo, hi``, and bands are tried in the order of ``band_pos``. A value in a
    gap between bands, outside every band or NULL gets NULL. The bands (a short list of levels) enter the plan as
    one constant array, so no join can double a row where bands overlap.
    """
    schema = bands.select("band_pos", "label", "lo", "hi").schema
    rows = bands.select(*schema.names).orderBy(*schema.names).collect()
    levels = F.array(*[
        F.struct(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in schema]) for row in rows
    ]).cast(ArrayType(schema))
    band = F.get(F.filter(levels, lambda b: F.col(value).between(b["lo"], b["hi"])), F.lit(0))
    out = df.withColumn(label_col, band["label"])
    return out.withColumn(pos_col, band["band_pos"]) if pos_col else out
