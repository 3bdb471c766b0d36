"""Remove word sequences that occur earlier in the corpus, by relative Lempel-Ziv parsing.

The corpus itself is the reference, cut into blocks: the texts that share an anchor. Each text is parsed greedily
against the index of its block, which holds everything that came earlier: a factor is the longest stretch that goes on
alike in the text and the reference. Factors of at least a window are duplicates. A window may also straddle the end
of a factor and still occur elsewhere, so the parse resumes at the first window that crosses the boundary. Only texts
that match in part are parsed: pieces that are equal as a whole are settled before, by their 64-bit hashes.
"""

from __future__ import annotations

from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import read_table
from postlens.llm.repeats import MOST_PIECES, Symbols, without_repeats

WINDOW, ANCHOR = 20, 3


def factors(words: list[bytes], keys: list[bytes], index: dict[bytes, tuple[list[bytes], int]],
            window: int) -> list[tuple[int, int]]:
    """Greedy factors of a text as (first window, number of windows). keys: the text of each window."""
    found, at = [], 0
    while at < len(keys):
        if (match := index.get(keys[at])) is None:
            at += 1
            continue
        reference, place = match
        length = window
        while at + length < len(words) and place + length < len(reference) \
                and words[at + length] == reference[place + length]:
            length += 1
        found.append((at, length - window + 1))
        at += length - window + 1
    return found


def parse_blocks(rows: pd.DataFrame, window: int = WINDOW) -> pd.DataFrame:
    """Windows of the rows that an earlier row of the same anchor has too."""
    found, index, block = [], {}, None
    columns = rows[["anchor", "doc_id", "version", "start", "n", "body"]].itertuples(index=False, name=None)
    for (anchor, doc_id), own in groupby(columns, key=lambda r: r[:2]):
        if anchor != block:
            index, block = {}, anchor
        texts, first = [], {}  # the document's texts, and where each of its windows starts first
        for _, _, version, start, n, body in own:
            words = body.split(b" ")
            ends = [-1]
            for word in words:
                ends.append(ends[-1] + 1 + len(word))
            keys = [body[ends[i] + 1:ends[i + window]] for i in range(n)]
            found += [(doc_id, version, start + at, count) for at, count in factors(words, keys, index, window)]
            texts.append((version, start, words, keys))
            for at, key in enumerate(keys, start):
                if first.setdefault(key, at) > at:
                    first[key] = at
        for version, start, words, keys in texts:
            for i, key in enumerate(keys):
                index.setdefault(key, (words, i))
                if first[key] < start + i:  # the document repeats itself
                    found.append((doc_id, version, start + i, 1))
    return pd.DataFrame(found, columns=["doc_id", "version", "start", "n"])


def remove_repeated_words(documents: DataFrame, most_pieces: int = MOST_PIECES) -> DataFrame:
    """doc_id, n (words), n_removed, n_spans and `kept` (binary, words joined by spaces) of every document.

    A word goes if a window of 20 words that covers it also starts earlier: in a smaller doc_id, or earlier in the
    same document. Windows are judged on the input and never cross documents. NULL texts have no words. Rows without
    an id keep everything. Of rows that share an id, only a smaller start is earlier, so a row that is delivered twice
    keeps the same text both times. An empty table gives an empty result.
    """
    return without_repeats(documents, Symbols(WINDOW, ANCHOR, words=True), parse_blocks, most_pieces)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps after removing all passages of 20 words that occur earlier."""
    kept = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", F.col("n").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
