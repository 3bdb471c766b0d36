"""Connected components against a plain union of groups."""

from __future__ import annotations

import random

import pytest

from postlens.operators.components import connected_components


def plain(links):
    group = {n: n for link in links for n in link}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        group[high] = low
    return {n: top(n) for n in group}


RANDOM = random.Random(3)
CASES = {
    "chain": [(i, i + 1) for i in range(200)],
    "star and loops": [(0, i) for i in range(1, 300)] + [(5, 5), (1000, 1001), (1001, 1000)],
    "random": [(RANDOM.randrange(400), RANDOM.randrange(400)) for _ in range(220)],
}


@pytest.mark.parametrize("name", CASES)
def test_numbers(spark, name):
    expected = {n: c for n, c in plain(CASES[name]).items() if any(n in link and link[0] != link[1] for link in CASES[name])}
    found = connected_components(spark.createDataFrame(CASES[name], "a long, b long")).collect()
    got = {r.node: r.component for r in found}
    assert len(got) == len(found)
    assert {n: got.get(n, n) for n in expected} == expected


def test_names_and_no_links(spark):
    links = spark.createDataFrame([("b", "a"), ("b", "c"), ("x", "y")], "a string, b string")
    assert {tuple(r) for r in connected_components(links).collect()} == {("b", "a"), ("c", "a"), ("y", "x")}
    assert connected_components(links.where("false")).count() == 0
