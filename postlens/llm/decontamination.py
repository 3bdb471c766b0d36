"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A document is far longer than a test item, so their similarity is near zero even if the whole item is in it. What
counts is containment: the share of the item's five-word shingles that the document has. Items are partitioned by
their number of shingles, and each partition has its own sketch size. An item's sketch holds its shingles with the
smallest hashes, one more than a document may lack. A document that contains enough of an item therefore always hits
its sketch, and candidates are then verified by their exact shingles. Shingles that several items share, such as those
of a common instruction, come last in the order of hashes: a document with just the instruction hits no sketch.

An item of fewer than five words is a single shingle of its own width and is looked up at that width.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import by_document, read_table, rows_where
from postlens.llm.tokens import shingle_hashes, word_codes

#: Characters of benchmark text that one pass over the documents searches for. Its index is broadcast.
BLOCK_CHARACTERS = 32_000_000


def shingles(text: str, width: int) -> set[tuple[str, ...]]:
    """Distinct runs of `width` words of a lower-case text."""
    words = text.encode().split()
    return set(zip(*(words[i:] for i in range(width)), strict=False))


def build_index(items: list[tuple[int, str]], width: int, least: float) -> dict:
    """Sorted sketch hashes with the item of each, and the items."""
    own = []
    for _, text in items:
        words = b"\n".join(b" ".join(s) for s in shingles(text, width))
        own.append(shingle_hashes(word_codes(words)[0], width)[::width])
    every, items_with = np.unique(np.concatenate([*own, np.empty(0, np.uint64)]), return_counts=True)
    sketches = []
    for hashes in own:
        partition = 1 << (len(hashes) - 1).bit_length()  # items of up to this many shingles
        rarest_first = np.lexsort((hashes, items_with[np.searchsorted(every, hashes)]))
        sketches.append(hashes[rarest_first[:int((1 - least) * partition + 1e-9) + 1]])
    hashes = np.concatenate([*sketches, np.empty(0, np.uint64)])
    owners = np.repeat(np.arange(len(items)), np.array([len(s) for s in sketches], dtype=np.int64))
    order = np.argsort(hashes)
    return {"hashes": hashes[order], "owners": owners[order], "items": items}


def build_indexes(items: list[tuple[int, str]], width: int, least: float) -> dict[int, dict]:
    """An index for every shingle width in use: `width`, and the number of words of each shorter item."""
    by_width: dict[int, list[tuple[int, str]]] = {}
    for item, text in items:
        if words := len(text.encode().split()):
            by_width.setdefault(min(width, words), []).append((item, text))
    return {own: build_index(part, own, least) for own, part in by_width.items()}


def search(batches: Iterator[pd.DataFrame], indexes: dict[int, dict], least: float) -> Iterator[pd.DataFrame]:
    """Items that the documents of each batch contain. indexes: by shingle width."""
    filters = {width: np.zeros(1 << 20, dtype=bool) for width in indexes}
    for width, index in indexes.items():
        filters[width][index["hashes"] >> np.uint64(44)] = True
    for batch in batches:
        found = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            codes = word_codes(text.encode())[0]
            for width, index in indexes.items():
                hashes = shingle_hashes(codes, width)
                hashes = np.unique(hashes[filters[width][hashes >> np.uint64(44)]])
                low, high = (np.searchsorted(index["hashes"], hashes, side) for side in ("left", "right"))
                hits = {int(o) for a, b in zip(low, high, strict=True) for o in index["owners"][a:b]}
                own = shingles(text, width) if hits else set()
                for hit in sorted(hits):
                    item, words = index["items"][hit]
                    wanted = shingles(words, width)
                    if len(wanted & own) >= least * len(wanted):
                        found.append((doc_id, item, len(wanted & own) / len(wanted), len(wanted)))
        yield pd.DataFrame(found, columns=["doc_id", "item_id", "containment", "n_shingles"], dtype=object)


def shared_indexes(benchmark: DataFrame, width: int, least: float) -> Iterator[Broadcast]:
    """Indexes of the benchmark, in blocks of a bounded size."""
    items = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).where("text is not null")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(characters // BLOCK_CHARACTERS) + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text")
        yield benchmark.sparkSession.sparkContext.broadcast(build_indexes([tuple(row) for row in part.collect()], width, least))


def find_leaks(documents: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """Pairs of documents and the benchmark items in them: doc_id, item_id, containment, n_shingles.

    Texts are compared in lower case, word by word. A pair is reported if the document has at least the share `least`
    of the item's distinct shingles. An item of fewer than `width` words is one shingle: a document must hold it whole.
    NULL and empty texts match nothing. Repeated rows are reported each, on either side. Long benchmarks are searched in
    blocks, one pass over the documents each, so the broadcast index stays small.
    """
    found = None
    for shared in shared_indexes(benchmark, width, least):
        leaks = by_document(documents.where("text is not null"), [F.lower("text").alias("text")],
                            lambda batches, shared=shared: search(batches, shared.value, least),
                            "item_id long, containment double, n_shingles long")
        found = leaks if found is None else found.union(leaks)
    return found


def decontaminate(documents: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """The documents without those that contain a benchmark item. Each row is judged by its own text.

    Documents without a text stay. Repeated rows stay or go together. An empty table gives an empty result.
    """
    for shared in shared_indexes(benchmark, width, least):
        def clean(texts: list[str | None], shared: Broadcast = shared) -> np.ndarray:
            batch = pd.DataFrame({"doc_id": range(len(texts)), "text": [t or "" for t in texts]})
            passed = np.ones(len(texts), bool)
            for leaks in search(iter([batch]), shared.value, least):
                passed[leaks["doc_id"].to_numpy(np.int64)] = False
            return passed

        documents = rows_where(documents, F.lower("text"), clean)
    return documents


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document, with the share of its shingles that the document has."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
