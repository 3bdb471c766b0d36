"""Nearest neighbours against exact search over all vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from postlens.llm import neighbours
from postlens.llm.common import read_table
from postlens.llm.neighbours import nearest_neighbours, vector_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"


def exact(rows, queries, count=20):
    out = {}
    for q in queries:
        scored = sorted((-float((np.float64(rows[q]) * np.float64(v)).sum()), i) for i, v in rows.items() if i != q)
        out[q] = [i for _, i in scored[:count]]
    return out


def test_recall_on_real_vectors(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = {r.vec_id: np.array(r.embedding) for r in read_table(spark, folder, "embeddings").collect()}
    found = vector_neighbours(spark, folder).collect()
    truth = exact(rows, [i for i in rows if i % 20 == 0])
    assert {r.query_id for r in found} == set(truth)
    assert len(found) == 20 * len(truth)
    assert sum(r.vec_id in truth[r.query_id] for r in found) / len(found) > 0.95


def test_forest_saves_products_without_losing_neighbours(monkeypatch):
    rnd = np.random.default_rng(6)
    centres = rnd.normal(size=(200, 32)) * 3
    vectors = centres[rnd.integers(0, 200, 16_000)] + rnd.normal(size=(16_000, 32)) * 0.3
    block = pd.DataFrame({"row": range(16_000), "vec_id": range(16_000), "embedding": list(vectors)})
    products = []
    multiply = neighbours.inner_products
    monkeypatch.setattr(neighbours, "inner_products", lambda v, p: products.append(len(v)) or multiply(v, p))
    found = neighbours.nearest_in_block(block[::400], block, 20)
    truth = np.argsort(-(vectors[::400] @ vectors.T), axis=1)
    near = [set(row[row != q][:20]) for q, row in zip(range(0, 16_000, 400), truth, strict=True)]
    assert sum(v in near[q // 400] for q, v in zip(found["query_id"], found["vec_id"], strict=True)) > 0.95 * 20 * 40
    assert sum(products) < 0.25 * 40 * 16_000


def test_every_choice_of_columns(spark, data_root):
    found = vector_neighbours(spark, f"{data_root}/sf0.001")
    count = found.count()
    assert count > 0
    for columns in (*[[c] for c in found.columns], ["vec_id", "score"]):
        assert len(found.select(*columns).collect()) == count


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 7)
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, float(i % 3)], None, 0) for i in range(30)]
    rows += [(40, None, "", 1), (41, [0.0, 0.0], "", 1), (42, [1.0, None], "", 1), (60, [nan, 1.0], "", 1),
             (80, [inf, 1.0], "", 1), (43, [1.0], "", 1), (44, [], "", 1), (None, [1.0, 1.0], "", 1)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    truth = exact({r[0]: r[1] for r in rows[:30]}, [0, 20])
    for query, expected in truth.items():
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == expected
    assert {r.query_id for r in found} == {0, 20}


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 2.0], "", 0), (1, [2.0, 1.0], "", 0), (2, [-1.0, 0.5], "", 0)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1, 4.0), (2, 2, 0.0)]
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_repeated_rows_lose_no_neighbours(spark):
    rnd = np.random.default_rng(8)
    rows = [(i, rnd.normal(size=4).astype(np.float32).tolist(), None, 0) for i in range(60)]
    other = (20, [-x for x in rows[20][1]], None, 0)
    found = nearest_neighbours(spark.createDataFrame([*rows, rows[0], rows[7], other], SCHEMA), F.col("vec_id") % 20 == 0)
    found = sorted(found.collect(), key=lambda r: r["rank"])
    once = {r[0]: r[1] for r in rows if r[0] != 20}
    near = exact(once | {20: rows[20][1], 1000: other[1]}, [0])[0]
    assert [r.vec_id for r in found if r.query_id == 0] == [20 if i == 1000 else i for i in near]
    both = [exact(once | {20: v}, [20])[20] for v in (rows[20][1], other[1])]
    assert sorted(r.vec_id for r in found if r.query_id == 20) == sorted(both[0] + both[1])
