"""Mixing: targets against repeated resharing in Python, and the drawn words against the targets."""

from __future__ import annotations

import collections

import pytest

from pyspark.sql import functions as F

from postlens.llm.common import read_table, uniform
from postlens.llm.mixing import LENGTH_WEIGHT, mix, mixed_documents, ranked, with_length_weights


def reshared(sizes, weights, share, cap):
    """Share by weight; cut what is above the cap; share the excess among the others; repeat."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_sources, rest = dict.fromkeys(order, 0.0), set(order), share * sum(sizes.values())
    while open_sources and rest > 1e-9:
        unit = rest / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if unit * weight[s] >= cap * sizes[s]}
        for s in over or open_sources:
            target[s] = cap * sizes[s] if over else unit * weight[s]
        rest = share * sum(sizes.values()) - sum(target[s] for s in target if s not in open_sources - over)
        open_sources -= over or open_sources
    return target


def check(rows):
    sizes = collections.Counter()
    for r in rows:
        sizes[r.source] += r["size"]
    target = reshared(sizes, (5, 2, 1), 1.5, 2)
    taken = collections.Counter()
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
        assert 0 <= r.copies <= 2
        taken[r.source] += r["size"] * r.copies
    return sizes, target, taken


def test_odd_rows(table, odd_rows):
    rows = mix(table(odd_rows), (5, 2, 1)).collect()
    assert len(rows) == len(odd_rows)
    check(rows)


def test_drawn_words_come_near_their_targets(spark, data_root):
    documents = read_table(spark, f"{data_root}/sf0.01", "documents")
    rows = mix(documents, (5, 2, 1)).collect()
    sizes, target, taken = check(rows)
    documents_of = collections.Counter(r.source for r in rows)
    for source, words in target.items():  # by less than one average document
        assert abs(taken[source] - words) < sizes[source] / documents_of[source]
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix(documents, (5, 2, 1)).collect()))
    weighted = mix(with_length_weights(documents), (5, 2, 1), weight_column=LENGTH_WEIGHT).collect()
    check(weighted)
    assert mixed_documents(documents).count() == sum(r.copies for r in weighted)


def test_heavier_documents_are_drawn_more_often(spark, table):
    rows = [(i, "w " * 10, "ab"[i % 2]) for i in range(2000)]
    documents = table(rows).selectExpr("*", "if(doc_id % 4 < 2, 3, 1) as liking")
    drawn = mix(documents, (1, 3), share=0.5, weight_column="liking").collect()
    light, heavy = ([r.copies for r in drawn if r.source == "a" and (r.doc_id % 4 < 2) == h] for h in (False, True))
    assert 2 < sum(heavy) / sum(light) < 4


def test_documents_are_taken_in_the_order_of_their_odds(table):
    """Random odds divided by inclusion odds, against a sort in plain Python. All documents have the same size."""
    rows = [(i, "w " * 10, "ab"[i % 2]) for i in range(3000)]
    documents = table(rows).selectExpr("*", "double(1 + doc_id % 7) as liking")
    drawn = {r.doc_id: r for r in mix(documents, (1, 3), share=0.2, weight_column="liking").collect()}
    lucks = {r.doc_id: r.luck for r in documents.select("doc_id", uniform("doc_id", F.lit(None).cast("long"), seed=0).alias("luck")).collect()}
    for source in (0, 1):
        own = [i for i in drawn if i % 2 == source]
        target = drawn[own[0]].target
        rate = target / sum(10 * (1 + i % 7) for i in own)
        odds = {i: lucks[i] / (1 - lucks[i]) / (p / (1 - p)) for i in own if (p := rate * (1 + i % 7)) < 1}
        assert len(odds) == len(own)
        expected = sorted(own, key=odds.get)[:int(target // 10)]
        taken = {i for i in own if drawn[i].copies}
        assert set(expected) <= taken
        assert len(taken) <= len(expected) + 1  # the closing document


def test_rates_meet_their_targets_at_the_cap(table):
    """Heavy documents stop at the cap; lighter ones make up for it."""
    rows = [(i, "w " * 10, "a") for i in range(1000)]
    documents = table(rows).selectExpr("*", "if(doc_id % 10 = 0, 50, 1) as liking")
    drawn = mix(documents, (1,), share=1.1, weight_column="liking").collect()
    assert {r.copies for r in drawn if r.doc_id % 10 == 0} == {2}
    assert sum(r.copies for r in drawn) == 1100


def test_ranks_fill_their_buckets_evenly_whatever_the_target(spark):
    facts = spark.range(20_000).selectExpr("id as doc_id", "id as row", "10L as size", "1.0D as liking",
                                           "element_at(array('all twice', 'nearly all', 'few', 'half'), int(id % 4) + 1) as source")
    targets = spark.createDataFrame(
        [(s, 50_000, 50_000 * r, r, r) for s, r in (("all twice", 2.0), ("nearly all", 0.9999), ("few", 0.001), ("half", 1.5))],
        "from string, source_size long, target double, rate double, usual double")
    rows = ranked(facts, targets, 2, 0).collect()
    assert len(rows) == 20_000
    for source in ("all twice", "nearly all", "few", "half"):
        own = sorted((r for r in rows if r.source == source), key=lambda r: (r.bucket, r.rank or 0))
        assert max(collections.Counter(r.bucket for r in own).values()) < 12
        ranks = [r.rank for r in own]
        assert ranks == [None] * len(own) if source == "all twice" else ranks == sorted(ranks)


def test_empty_table(table):
    assert mix(table([]), (5, 2, 1)).count() == 0
