"""SimHash near-dedup: fingerprints of word shingles, linked through BK-trees.

Two fingerprints within the radius differ in at most `radius` of their eight bytes. For every choice of `radius`
bytes, the fingerprints that agree in all others form a shard, so each pair to be linked meets in a shard, and no
shard holds more than 2**(8 * radius) different fingerprints however many copies there are. Each shard gets a BK-tree
of its own in the task that holds its members: children are keyed by their Hamming distance to the parent, and a
search follows only edges whose distance lies within the radius of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import ROW_KEY, by_document, by_row_key, read_table, with_row_keys
from postlens.operators.components import connected_components
from postlens.sources.stages import keep

SEED = 42
#: Shingles are hashed and counted in parts of this many.
PART = 1 << 16


def fingerprint(text: bytes | None, width: int) -> int:
    """64-bit SimHash of a text's `width`-word shingles; each bit follows the majority of their hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(width, len(words)) - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), PART):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(begins[at:at + PART], ends[at:at + PART], strict=False)], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit number) of every document."""
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, width) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints.view(np.int64)})

    return by_document(documents, [F.col("text").cast("binary")], of_batches, "fingerprint long")


class BKTree:
    """Fingerprints by Hamming distance."""

    def __init__(self, root: int) -> None:
        self.root = (root, {})

    def near(self, value: int, radius: int) -> list[int]:
        """All members within the radius."""
        found, open_nodes = [], [self.root]
        while open_nodes:
            member, children = open_nodes.pop()
            distance = (member ^ value).bit_count()
            if distance <= radius:
                found.append(member)
            open_nodes += [child for edge, child in children.items() if abs(edge - distance) <= radius]
        return found

    def add(self, value: int) -> None:
        """Add a fingerprint that isn't a member yet."""
        member, children = self.root
        while (distance := (member ^ value).bit_count()) in children:
            member, children = children[distance]
        children[distance] = (value, {})


def shard_links(nodes: dict[int, int], radius: int) -> list[tuple[int, int]]:
    """Links that join the members of one shard as all pairs within the radius would. nodes: by fingerprint."""
    values, group = list(nodes), {}
    tree = BKTree(values[0])

    def top(value: int) -> int:
        while (above := group.get(value, value)) != value:
            group[value] = value = group.get(above, above)
        return value

    for value in values[1:]:
        for other in tree.near(value, radius):
            if (a := top(value)) != (b := top(other)):
                group[max(a, b, key=nodes.get)] = min(a, b, key=nodes.get)
        tree.add(value)
    return [(nodes[v], nodes[top(v)]) for v in values if top(v) != v]


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links a, b between the nodes of different fingerprints within the radius. prints: fingerprint, node."""
    masks = [sum(255 << 8 * b for b in range(8) if b not in free) for free in combinations(range(8), radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = prints.select("fingerprint", "node", F.posexplode(F.array(*[F.lit(m) for m in signed])).alias("cut", "m"))
    shards = (shards.select("cut", F.col("fingerprint").bitwiseAND(F.col("m")).alias("common"), "fingerprint", "node")
              .repartition("cut", "common").sortWithinPartitions("cut", "common", "fingerprint"))

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cut, common = batch["cut"].to_numpy(), batch["common"].to_numpy()
            edges = np.flatnonzero((cut[1:] != cut[:-1]) | (common[1:] != common[:-1])) + 1
            last = int(edges[-1]) if len(edges) else 0  # the last shard may go on in the next batch
            yield joined(batch.iloc[:last], edges[:-1])
            rest = batch.iloc[last:]
        if rest is not None:
            yield joined(rest, np.empty(0, dtype=int))

    def joined(batch: pd.DataFrame, edges: np.ndarray) -> pd.DataFrame:
        values, nodes = batch["fingerprint"].to_numpy().astype(np.uint64), batch["node"].to_numpy()
        bounds = np.concatenate(([0], edges, [len(batch)]))
        found = []
        for shard in np.flatnonzero(np.diff(bounds) > 1):
            part = slice(bounds[shard], bounds[shard + 1])
            found += shard_links(dict(zip(values[part].tolist(), nodes[part].tolist(), strict=True)), radius)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return shards.mapInPandas(of_batches, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fingerprint (64-bit number) and component_id of every document.

    Fingerprints within `radius` bits are linked; component_id is the smallest doc_id that links reach. Copies share
    a fingerprint and are one node. Texts without a word have fingerprint 0 and are linked like others. Texts of fewer
    than `width` words are one shingle. Repeated rows are reported each. An empty table gives an empty result.
    """
    prints = keep(fingerprints(documents, width))
    nodes = keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    grouped = connected_components(links(nodes.where("node is not null"), radius))
    labels = nodes.join(grouped, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """Exactly one row of each component: one with the smallest doc_id, or without an id if none has any."""
    rows = with_row_keys(documents)
    found = near_duplicates(by_row_key(rows), width, radius).select(F.col("doc_id").alias(ROW_KEY), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY))
    kept = rows.select("doc_id", ROW_KEY).join(found, ROW_KEY).groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select(f"first.{ROW_KEY}"), ROW_KEY, "left_semi").select(*documents.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, two bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
