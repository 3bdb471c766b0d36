"""Gap-free numbering of sorted keys against Python's own sort."""

from __future__ import annotations

from postlens.operators.numbering import number_sorted_keys


def test_numbers_follow_code_point_order_with_null_last(spark):
    # Repeats, case and white-space variants, Cyrillic and a NULL.
    names = ["b", "a", "B", "a", " a", "ж", "zz", None, "b", "Ж", "a "]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(5)
    got = {r.name: r.n for r in number_sorted_keys(df, "name", "n", offset=10).collect()}
    distinct = sorted({n for n in names if n is not None})
    want = {n: 11 + i for i, n in enumerate(distinct)}
    want[None] = 11 + len(distinct)
    assert got == want


def test_many_keys_over_many_partitions(spark):
    df = spark.range(0, 5000).selectExpr("lpad(cast((id * 7919) % 5000 as string), 6, '0') AS k").repartition(13)
    rows = number_sorted_keys(df, "k", "n").collect()
    got = sorted((r.k, r.n) for r in rows)
    assert [n for _, n in got] == list(range(1, 5001))
