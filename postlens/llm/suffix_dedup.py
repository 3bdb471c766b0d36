"""Remove byte strings that occur earlier in the corpus, by building suffix order column by column.

Texts that may repeat each other are laid in rows, aligned at the anchor they share. Starting from the last column,
each round puts one more symbol in front of every text at once: a stable sort by that symbol turns the order of the
shorter suffixes into the order of the longer ones (the symbols in this order are the collection's positional
Burrows-Wheeler transform), and the lengths of common prefixes between neighbours are updated along with it. Neighbours
whose common prefix is as long as the window are repeats, byte for byte. Only texts that match in part get here: pieces
that are equal as a whole are settled before, by their 64-bit hashes.

Spark's shuffle files are the sequential files of the construction: they bring the texts of an anchor together in
order, and blocks of bounded size are read from them one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import read_table
from postlens.llm.repeats import MOST_PIECES, Symbols, ranks, without_repeats

WINDOW, ANCHOR = 100, 24


def suffix_columns(cells: np.ndarray, window: int, upto: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each column down from `upto`: its number, the rows in suffix order, and whether each row's common prefix
    with the row before is at least `window` long. cells: column x row."""
    count = cells.shape[1]
    order, common = np.arange(count), np.zeros(count + 1, np.min_scalar_type(window))
    for column in range(len(cells) - 1, -1, -1):
        symbols = cells[column][order]
        moves = np.argsort(symbols, kind="stable")
        same = np.flatnonzero(np.diff(symbols[moves]) == 0)
        longer = np.zeros_like(common)
        if len(same):  # the smallest common prefix on the way between two suffixes that get the same symbol
            between = np.column_stack((moves[same] + 1, moves[same + 1] + 1)).ravel()
            longer[same + 1] = np.minimum(np.minimum.reduceat(common, between)[::2], window - 1) + 1
        order, common = order[moves], longer
        if column <= upto:
            yield column, order, common[:-1] >= window


def compare_suffixes(rows: pd.DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> pd.DataFrame:
    """Windows of the rows that an earlier row has too."""
    reach = window - anchor
    first = reach - rows["shift"].to_numpy()
    end = first + rows["n"].to_numpy()
    cells = np.zeros((len(rows), reach + window), np.uint8)
    for cell, at, body in zip(cells, first, rows["body"], strict=True):
        cell[at:at + len(body)] = np.frombuffer(body, np.uint8)
    repeated = np.zeros((len(rows), reach + 2), bool)
    rank = ranks(rows["doc_id"].to_numpy(), rows["start"].to_numpy() - first)  # holds for the windows of any column
    for column, order, joined in suffix_columns(np.ascontiguousarray(cells.T), window, reach):
        if not joined.any():
            continue
        group = np.cumsum(~joined)
        inside = (first[order] <= column) & (column < end[order])
        members, group = order[inside], group[inside]
        if len(members):
            begins = np.flatnonzero(np.diff(group, prepend=-1))
            earliest = np.minimum.reduceat(rank[members], begins)
            repeated[members, column] = rank[members] != np.repeat(earliest, np.diff(begins, append=len(members)))
    edges = np.diff(repeated, axis=1, prepend=False)
    row, column = np.nonzero(edges)
    row, begin, stop = row[::2], column[::2], column[1::2]
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row], "version": rows["version"].to_numpy()[row],
                         "start": rows["start"].to_numpy()[row] + begin - first[row], "n": stop - begin})


def remove_repeated_bytes(documents: DataFrame, most_pieces: int = MOST_PIECES) -> DataFrame:
    """doc_id, n (bytes), n_removed, n_spans and `kept` (binary) of every document.

    A byte goes if a 100-byte string that covers it also starts earlier: in a smaller doc_id, or earlier in the same
    document. Strings are judged on the input and never cross documents. NULL texts are empty. Rows without an id
    keep everything. Of rows that share an id, only a smaller start is earlier, so a row that is delivered twice keeps
    the same text both times. An empty table gives an empty result.
    """
    return without_repeats(documents, Symbols(WINDOW, ANCHOR, words=False), compare_suffixes, most_pieces)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps after removing all byte strings that occur earlier."""
    kept = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
