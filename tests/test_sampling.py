"""Exact stratified sampling against a brute-force draw on hand-built rows.

The rows include one stratum holding most of the table, NULL strata values,
rows that are exact repeats of each other and strata too small to sample.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from postlens.operators import sampling as SMP


def _rows():
    rows = []
    for i in range(3000):  # one hot stratum
        rows.append(("hot", "x", i % 97, f"t{i}"))
    for i in range(45):
        rows.append(("cold", "y", i, f"c{i}"))
    for i in range(12):
        rows.append((None, "y", i, f"n{i}"))
    for _ in range(25):  # exact repeats count as separate rows
        rows.append(("dup", None, 1, "same"))
    rows.append(("tiny", "z", 0, "only"))
    return rows


SCHEMA = "a string, b string, k int, t string"


def _brute_force(df, strata, fraction, name, seed):
    """The same draw by sorting whole strata: rows with the smallest hashes."""
    keys = df.columns
    h = df.withColumn("_h", SMP.sample_hash(seed, name, keys))
    sizes = SMP.sample_sizes(df, strata, fraction)
    w = Window.partitionBy(*strata).orderBy("_h", *[F.col(k).asc_nulls_last() for k in keys])
    ranked = h.withColumn("_r", F.row_number().over(w))
    cond = None
    for s in strata:
        c = ranked[s].eqNullSafe(sizes[s])
        cond = c if cond is None else cond & c
    joined = ranked.join(sizes, cond).where(F.col("_r") <= F.col("size"))
    return joined.select(*[ranked[c] for c in keys])


def test_sizes_are_exact_per_stratum(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    got = SMP.exact_stratified_sample(df, ["a", "b"], 0.1, "all").collect()
    counts = Counter((r.a, r.b) for r in got)
    full = Counter((r[0], r[1]) for r in _rows())
    for cell, n in full.items():
        assert counts.get(cell, 0) == math.floor(n * 0.1)


def test_sample_is_a_sub_multiset_of_the_input(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    got = Counter(tuple(r) for r in SMP.exact_stratified_sample(df, ["a", "b"], 0.25, "en").collect())
    full = Counter(_rows())
    assert all(full[row] >= n for row, n in got.items())


def test_matches_brute_force_draw(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    for fraction, name in ((0.1, "all"), (0.25, "en"), (0.5, "other")):
        got = Counter(tuple(r) for r in SMP.exact_stratified_sample(df, ["a", "b"], fraction, name).collect())
        want = Counter(tuple(r) for r in _brute_force(df, ["a", "b"], fraction, name, SMP.DEFAULT_SEED).collect())
        assert got == want


def test_repeatable_across_partitionings_and_distinct_by_name(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    a = Counter(tuple(r) for r in SMP.exact_stratified_sample(df, ["a"], 0.1, "all").collect())
    b = Counter(tuple(r) for r in SMP.exact_stratified_sample(df.repartition(7, "k"), ["a"], 0.1, "all").collect())
    c = Counter(tuple(r) for r in SMP.exact_stratified_sample(df, ["a"], 0.1, "ru").collect())
    assert a == b
    assert a != c
    assert sum(a.values()) == sum(c.values())


def test_whole_and_empty_fractions(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    assert SMP.exact_stratified_sample(df, ["a"], 1.0, "all").count() == len(_rows())
    assert SMP.exact_stratified_sample(df, ["a"], 0.0, "all").count() == 0
