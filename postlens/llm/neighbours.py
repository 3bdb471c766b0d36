"""Approximate nearest neighbours by inner product, with a hash-prefix forest per block of vectors.

Every tree of a forest gives each vector a 64-bit hash string, one bit per random hyperplane, and keeps the strings in
a sorted array. A query descends each tree to its longest matching prefix, whose length differs from query to query.
Then all trees ascend together. Every step shortens the prefixes until they match twice as many vectors, and compares
the query with those that are new. The search ends when two steps in a row bring no nearer vector: soon where vectors
form groups, late where they don't. Only inner products with found vectors are ever computed.

The queries are a stated share of the vectors. They meet all vectors block by block, so no task or driver ever holds
more than one block of each, and each block returns only its nearest candidates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.common import read_table
from postlens.sources.stages import keep

#: Vectors and queries of a block, and queries that are looked up at a time.
BLOCK, AT_ONCE = 16_384, 128
#: Trees of a forest, and bits of a hash string.
TREES, BITS = 48, 64
#: Steps without a nearer vector that end a search.
IDLE_STEPS = 2


def inner_products(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Inner product of each vector with one point."""
    return vectors @ point


class PrefixForest:
    """Sorted arrays of hash strings over one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 3) -> None:
        # One more coordinate gives all vectors the same length, so that angles rank like inner products.
        norms = (vectors ** 2).sum(axis=1)
        level = np.column_stack((vectors, np.sqrt(norms.max() - norms)))
        self.planes = np.random.default_rng(seed).normal(size=(trees, level.shape[1], BITS)).astype(np.float32)
        strings = np.array([self._strings(level, planes) for planes in self.planes])
        self.rows = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.rows, axis=1)

    @staticmethod
    def _strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return np.packbits(vectors.astype(np.float32) @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)

    def matches(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of the vectors that share a prefix with each query: query x tree x prefix, the longest first."""
        flat = np.column_stack((queries, np.zeros(len(queries))))
        rest = np.array([(1 << cut) - 1 for cut in range(BITS + 1)], np.uint64)
        bounds = [np.empty((len(queries), len(self.rows), BITS + 1), np.int64) for _ in range(2)]
        for tree, ordered in enumerate(self.sorted):
            own = self._strings(flat, self.planes[tree])[:, None]
            bounds[0][:, tree] = np.searchsorted(ordered, own & ~rest, "left")
            bounds[1][:, tree] = np.searchsorted(ordered, own | rest, "right")
        return bounds[0], bounds[1]

    def nearest(self, vectors: np.ndarray, point: np.ndarray, low: np.ndarray, high: np.ndarray, count: int,
                left_out: np.ndarray) -> np.ndarray:
        """The found vectors that are at least as near to a point as the `count`-th nearest of them."""
        sizes = (high - low).sum(axis=0)
        scores, seen, best, enough, idle = np.full(len(vectors), -np.inf), left_out.copy(), np.full(count, -np.inf), 2 * count, 0
        begins = ends = low[:, 0]
        while True:
            depth = min(int(np.searchsorted(sizes, enough)), BITS)
            found = np.full(len(vectors), depth == BITS)  # the empty prefix matches all
            if depth < BITS:
                for rows, begin, end, old, new in zip(self.rows, low[:, depth], begins, ends, high[:, depth], strict=True):
                    found[rows[begin:end]] = True  # what the longer prefixes matched lies in between
                    found[rows[old:new]] = True
            begins, ends = low[:, depth], high[:, depth]
            new = np.flatnonzero(found & ~seen)
            seen[new] = True
            scores[new] = inner_products(vectors[new], point)
            before, best = best[0], np.sort(np.concatenate((best, scores[new[scores[new] > best[0]]])))[-count:]
            idle = idle + 1 if best[0] == before and before > -np.inf else 0
            if depth == BITS or idle == IDLE_STEPS:
                slack = 1e-9 * max(1.0, abs(best[0])) if best[0] > -np.inf else 0.0
                return np.flatnonzero((scores > -np.inf) & (scores >= best[0] - slack))
            enough = 2 * sizes[depth]


def nearest_in_block(queries: pd.DataFrame, block: pd.DataFrame, count: int) -> pd.DataFrame:
    """The `count` nearest of the vectors that the forest finds for every query within one block."""
    found = []
    if len(queries) and len(block):
        block = block.sort_values("vec_id")
        ids, vectors = block["vec_id"].to_numpy(), np.stack(block["embedding"]).astype(np.float64)
        forest = PrefixForest(vectors)
        asked, keys = queries["vec_id"].to_numpy(), queries["row"].to_numpy()
        points = np.stack(queries["embedding"]).astype(np.float64)
        for at in range(0, len(points), AT_ONCE):
            bounds = forest.matches(points[at:at + AT_ONCE])
            for key, query, point, low, high in zip(keys[at:], asked[at:], points[at:], *bounds, strict=False):
                near = forest.nearest(vectors, point, low, high, count, ids == query)
                # Sums in one fixed order give equal vectors equal scores, so that ties go to the smaller id.
                exact = (vectors[near] * point).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:count]
                found.append(pd.DataFrame({"row": key, "query_id": query, "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []})


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that can be compared.

    NULL and zero vectors, and those with a NULL or non-finite component, take no part. Nor do vectors whose length
    differs from the most common one.
    """
    def finite(x: F.Column) -> F.Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    sound = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    common = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("embedding") == (common["n"] if common else 0))


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, count: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the `count` nearest vectors found for each query.

    A query is never its own neighbour. Ties go to the smaller vec_id. If there are fewer other vectors than `count`,
    all are returned. Repeated rows count once, as queries and as neighbours. Different vectors that share an id are
    queries of their own, each with all its neighbours, but not neighbours of each other.
    """
    vectors = keep(usable(vectors).dropDuplicates(["vec_id", "embedding"]).withColumn("row", F.monotonically_increasing_id()))
    queries = vectors.where(is_query)
    row_blocks, query_blocks = (max(1, -(-t.count() // BLOCK)) for t in (vectors, queries))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        # Both sides come from one table. New aliases keep their columns apart when Spark drops unused ones.
        return rows.select(*[F.col(c).alias(c) for c in ("row", "vec_id", "embedding")],
                           F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
                           F.explode(F.expr(f"sequence(0L, {other_blocks - 1}L)")).alias(other))

    asked = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy("query_block", "row_block")
    held = dealt(vectors, "row_block", row_blocks, "query_block", query_blocks).groupBy("query_block", "row_block")
    near = asked.cogroup(held).applyInPandas(
        lambda q, b: nearest_in_block(q, b, count), "row long, query_id long, vec_id long, score double")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
