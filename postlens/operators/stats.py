"""Distributed statistics: exact quantiles, correlation and equal-width histograms.

Exact quantiles interpolate at position ``(n - 1) * p`` over the sorted values
(Hyndman and Fan type 7): for 1, 2, 4, 10 the quartiles are 1.75, 3 and 5.5.

Spark's ``percentile`` is exact but keeps every distinct value of a group in
one task's memory, which is fine for a few thousand daily totals and not for a
column of a billion rows. :func:`exact_quantiles` therefore checks the size
first: small inputs use ``percentile`` in one aggregate, large ones a
distributed selection that only ever moves small per-bucket counts to the
driver (see :func:`_select_ranks`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.sources.stages import keep

# Inputs up to this many non-null values use Spark's exact ``percentile``.
PERCENTILE_MAX_VALUES = 2_000_000
# Buckets per refinement pass of the distributed selection.
SELECT_BUCKETS = 4096
# A bucket holding at most this many values is fetched and finished exactly.
SELECT_FETCH_MAX = 20_000


def type7(sorted_at, n: int, p: float) -> float:
    """Type-7 quantile from a function giving the k-th smallest value (0-based)."""
    pos = (n - 1) * p
    lo = math.floor(pos)
    hi = math.ceil(pos)
    x_lo = sorted_at(lo)
    if hi == lo:
        return float(x_lo)
    x_hi = sorted_at(hi)
    return (hi - pos) * x_lo + (pos - lo) * x_hi


def exact_quantiles(df: DataFrame, column: str | Column, probs: Sequence[float]) -> list[float | None]:
    """Exact type-7 quantiles of the non-null values of one numeric column."""
    col = F.col(column) if isinstance(column, str) else column
    values = df.select(col.cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = int(stats.n)
    if n == 0:
        return [None for _ in probs]
    if n <= PERCENTILE_MAX_VALUES:
        arr = F.percentile(F.col("v"), F.array(*[F.lit(float(p)) for p in probs]))
        return [float(x) for x in values.agg(arr.alias("q")).first().q]
    ranks: set[int] = set()
    for p in probs:
        pos = (n - 1) * p
        ranks.update({math.floor(pos), math.ceil(pos)})
    found = _select_ranks(keep(values), sorted(ranks), float(stats.lo), float(stats.hi), n)
    return [type7(found.__getitem__, n, p) for p in probs]


def _select_ranks(values: DataFrame, ranks: list[int], lo: float, hi: float, n: int) -> dict[int, float]:
    """k-th smallest values for each rank k, by repeated bucketing (radix selection).

    Each pass splits every open interval into equal-width buckets and fetches
    only the per-bucket count, minimum and maximum. A rank falls in exactly
    one bucket; if that bucket holds one distinct value the rank is found,
    if it holds few values they are fetched and sorted, otherwise the bucket
    becomes the next interval. Bucketing is monotone in the value, so the
    values of ``[bucket min, bucket max]`` are exactly the bucket's values.
    """
    found: dict[int, float] = {}
    # open intervals: (lo, hi, rank of the interval's first value, ranks inside)
    open_ = [(lo, hi, 0, n, list(ranks))]
    while open_:
        fetch = [iv for iv in open_ if iv[3] <= SELECT_FETCH_MAX or iv[0] == iv[1]]
        split = [iv for iv in open_ if iv not in fetch]
        nxt = []
        for lo_v, hi_v, base, cnt, rs in fetch:
            if lo_v == hi_v:
                for r in rs:
                    found[r] = lo_v
                continue
            got = sorted(
                x.v for x in values.where(F.col("v").between(lo_v, hi_v)).select("v").collect()
            )
            for r in rs:
                found[r] = got[r - base]
        if split:
            iid: Column = F.lit(None).cast("int")
            bucket: Column = F.lit(None).cast("int")
            for i, (lo_v, hi_v, _, _, _) in enumerate(split):
                inside = F.col("v").between(lo_v, hi_v)
                b = F.least(
                    F.floor((F.col("v") - lo_v) / (hi_v - lo_v) * SELECT_BUCKETS),
                    F.lit(SELECT_BUCKETS - 1),
                ).cast("int")
                iid = F.when(inside, F.lit(i)).otherwise(iid)
                bucket = F.when(inside, b).otherwise(bucket)
            counts = (
                values.select(iid.alias("i"), bucket.alias("b"), "v")
                .where(F.col("i").isNotNull())
                .groupBy("i", "b")
                .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("mn"), F.max("v").alias("mx"))
                .collect()
            )
            by_iv: dict[int, list] = {}
            for row in counts:
                by_iv.setdefault(row.i, []).append(row)
            for i, (_, _, base, _, rs) in enumerate(split):
                cum = base
                pending = sorted(rs)
                for row in sorted(by_iv.get(i, []), key=lambda r: r.b):
                    here = [r for r in pending if cum <= r < cum + row.c]
                    if here:
                        nxt.append((row.mn, row.mx, cum, row.c, here))
                        pending = [r for r in pending if r not in here]
                    cum += row.c
        open_ = nxt
    return found


def quantile_table(
    spark: SparkSession, df: DataFrame, column: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Quantiles as rows ``(name, value)``."""
    vals = exact_quantiles(df, column, probs)
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())])
    return spark.createDataFrame(list(zip(names, vals)), schema)


def pearson(x: str, y: str) -> tuple[Column, Column]:
    """Pair count and Pearson correlation over rows where both values are present.

    The correlation is NULL, never an error, for fewer than two pairs or a
    constant column.
    """
    n = F.expr(f"regr_count({y}, {x})")
    r = F.expr(f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))")
    return n, r


def histogram(
    spark: SparkSession, df: DataFrame, column: str, bins: int = 20
) -> DataFrame:
    """Equal-width, right-closed histogram rows ``(bin, lo, hi, n)`` of a numeric column.

    With ``w = (max - min) / (bins - 1)`` and ``origin = w/2 + floor((min - w/2) / w) * w``,
    a value ``x`` falls in bin ``max(ceil((x - origin) / w), 1)``, covering
    ``(origin + (bin - 1) * w, origin + bin * w]``. A zero range (or one bin)
    gives a single bin holding every row. Bins from 1 to the bin of the
    maximum are returned, empty ones with ``n = 0``.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx")).first()
    schema = "bin int, lo double, hi double, n bigint"
    if not stats.n:
        return spark.createDataFrame([], schema)
    mn, mx = float(stats.mn), float(stats.mx)
    if mx == mn or bins <= 1:
        return spark.createDataFrame([(1, mn, mx, int(stats.n))], schema)
    w = (mx - mn) / (bins - 1)
    origin = w / 2 + math.floor((mn - w / 2) / w) * w
    bin_of = F.greatest(F.ceil((F.col("v") - F.lit(origin)) / F.lit(w)), F.lit(1)).cast("int")
    last = max(math.ceil((mx - origin) / w), 1)
    counts = values.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    frame = spark.range(1, last + 1).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(origin) + (F.col("bin") - 1) * F.lit(w)).alias("lo"),
        (F.lit(origin) + F.col("bin") * F.lit(w)).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )
    return out
