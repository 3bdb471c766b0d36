"""Find windows of a fixed number of symbols that also occur earlier in the corpus, without comparing all windows.

A symbol is a byte or a word. Every window is filed under its anchor: the short run of symbols in it with the smallest
hash. Equal windows have equal anchors. Neighbouring windows mostly share one, so they form pieces, and only one short
row per piece is shuffled. Equal pieces are settled by their hash: all but the first are repeats. If different pieces
meet under an anchor (at the edges of a repeated passage, or of an edit in a copy), their text is fetched, and the
operator that uses this module compares it with a method of its own.

A window is earlier than another only if its (doc_id, start) is strictly smaller. Rows that share an id are told apart
by their `version`, so a row that is delivered twice never counts as a repeat of itself.

Hot content stays harmless. A piece that occurs often within a batch is sent once for that batch. An anchor that very
many different pieces share (a common line with ever other neighbours) is split: each window is then filed under its
own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.common import by_document
from postlens.llm.tokens import BYTE_CODES, powers, scramble, word_codes
from postlens.sources.stages import keep

#: Windows worked on at a time, and the low bits of a hash that hold a place among them.
PART, PLACE_BITS = 1 << 16, 17
#: Different pieces of one anchor that are compared as text. Above it, windows are filed one by one.
MOST_PIECES = 100_000
ROW = "anchor long, piece long, doc_id long, version long, start int, n int, shift int"
TEXT_ROW = "anchor long, doc_id long, version long, start int, n int, shift int, body binary"
FOUND = "doc_id long, version long, start int, n int"


@dataclass(frozen=True)
class Symbols:
    """What a text is made of. `anchor` is the number of symbols of an anchor, `window` that of a window."""

    window: int
    anchor: int
    words: bool

    def codes(self, texts: list[bytes]) -> tuple[Callable[[int, int], np.ndarray], np.ndarray]:
        """A function that gives the codes of a range of symbols of all texts in a row, and the texts' bounds."""
        if not self.words:
            data = np.frombuffer(b"".join(texts), np.uint8)
            return lambda a, b: BYTE_CODES[data[a:b]], np.cumsum([0, *map(len, texts)])
        codes, begins, _ = word_codes(b"\n".join(texts))
        text_begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        return lambda a, b: codes[a:b], np.searchsorted(begins, text_begins)

    def split(self, text: bytes) -> list[bytes] | bytes:
        return text.split() if self.words else text

    def join(self, parts: list[list[bytes] | bytes]) -> bytes:
        return b" ".join([w for p in parts for w in p]) if self.words else b"".join(parts)


def pieces_of(texts: list[bytes], symbols: Symbols) -> dict[str, np.ndarray]:
    """Pieces of several texts: which text, start, number n of windows, the anchor's shift from the start, hashes."""
    codes, bounds = symbols.codes(texts)
    window, anchor = symbols.window, symbols.anchor
    reach, found = window - anchor + 1, []
    low = np.uint64((1 << PLACE_BITS) - 1)
    for at in range(0, max(0, int(bounds[-1]) - window + 1), PART):
        part = codes(at, min(int(bounds[-1]), at + PART + window - 1))
        count = len(part) - window + 1
        inverse = powers(PART + window, inverse=True)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * powers(PART + window)[:len(part)])))
        short = scramble((sums[anchor:] - sums[:-anchor]) * inverse[:len(sums) - anchor])
        least, width = (short & ~low) | np.arange(len(short), dtype=np.uint64), 1
        while width < reach:  # smallest of `reach` neighbours, by doubling
            step = min(width, reach - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & low).astype(np.int64)
        inside = np.ones(count, bool)  # windows that don't reach into the next text
        for end in bounds[np.searchsorted(bounds, at, "right"):np.searchsorted(bounds, at + count + window)]:
            inside[max(0, end - window + 1 - at):max(0, end - at)] = False
        edges = np.flatnonzero((place[1:] != place[:-1]) | (inside[1:] != inside[:-1])) + 1
        begin, end = np.concatenate(([0], edges)), np.concatenate((edges, [count]))
        begin, end = begin[inside[begin]], end[inside[begin]]
        text = np.searchsorted(bounds, begin + at, "right") - 1
        found.append((text, begin + at - bounds[text], end - begin, place[begin] - begin, short[place[begin]],
                      scramble((sums[end + window - 1] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))))
    names = ("text", "start", "n", "shift", "anchor", "piece")
    kinds = (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64)
    columns = zip(*found, strict=True) if found else [[np.empty(0, k)] for k in kinds]
    return {name: np.concatenate(column) for name, column in zip(names, columns, strict=True)}


def ranks(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Rank of every (doc_id, start). Equal places have equal ranks."""
    order = np.lexsort((start, doc_id))
    rank = np.zeros(len(order), np.int64)
    rank[order[1:]] = np.cumsum((np.diff(doc_id[order]) != 0) | (np.diff(start[order]) != 0))
    return rank


def first_of_each(values: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which entries have no entry of the same value and a smaller rank."""
    order = np.lexsort((rank, values))
    begins = np.flatnonzero(np.concatenate(([True], values[order[1:]] != values[order[:-1]]))[:len(order)])
    first = np.ones(len(values), bool)
    first[order] = rank[order] == np.repeat(rank[order[begins]], np.diff(begins, append=len(order)))
    return first


def find_pieces(batches: Iterator[pd.DataFrame], symbols: Symbols) -> Iterator[pd.DataFrame]:
    """Rows of all pieces. Repeats within a batch are already settled; they have shift -1 and are joined to ranges."""
    for batch in batches:
        batch = batch.drop_duplicates(["doc_id", "version"]).sort_values("doc_id", kind="stable")
        ids, versions = batch["doc_id"].to_numpy(np.int64), batch["version"].to_numpy(np.int64)
        p = pieces_of([bytes(t) for t in batch["text"]], symbols)
        doc_id = ids[p["text"]]
        new = first_of_each(p["piece"] ^ p["anchor"], ranks(doc_id, p["start"]))
        follows = ~new[1:] & ~new[:-1] & (p["text"][1:] == p["text"][:-1]) & (p["start"][1:] == (p["start"] + p["n"])[:-1])
        lead = np.flatnonzero(np.concatenate(([True], ~follows))[:len(new)])
        n = np.add.reduceat(p["n"], lead) if len(lead) else p["n"]
        # Settled ranges only pass through the next shuffle. A hash of their place spreads them evenly.
        own = scramble((doc_id.astype(np.uint64) << np.uint64(24)) + p["start"].astype(np.uint64))
        yield pd.DataFrame({
            "anchor": np.where(new, p["anchor"], own)[lead].view(np.int64), "piece": p["piece"][lead].view(np.int64),
            "doc_id": doc_id[lead], "version": versions[p["text"]][lead], "start": p["start"][lead].astype(np.int32), "n": n.astype(np.int32),
            "shift": np.where(new, p["shift"], -1)[lead].astype(np.int32)})


def fetch_texts(batches: Iterator[pd.DataFrame], symbols: Symbols) -> Iterator[pd.DataFrame]:
    """The text of every open piece. Pieces of crowded anchors are cut into their windows."""
    window, names = symbols.window, [c.split()[0] for c in TEXT_ROW.split(", ")]
    for batch in batches:
        rows, seen = [], {}
        for doc_id, version, text, pieces in batch.sort_values("doc_id").itertuples(index=False):
            parts = symbols.split(bytes(text))
            whole = symbols.join if symbols.words else b"".join
            for piece in sorted(pieces, key=lambda p: p["start"]):
                start, n = piece["start"], piece["n"]
                if not piece["crowded"]:
                    rows.append((piece["anchor"], doc_id, version, start, n, piece["shift"], whole([parts[start:start + n + window - 1]])))
                    continue
                for i in range(start, start + n):
                    body = whole([parts[i:i + window]])
                    key = int(np.uint64(hash_text(body)).view(np.int64))
                    settled = seen.setdefault(key, (doc_id, i)) < (doc_id, i)
                    rows.append((key, doc_id, version, i, 1, -1 if settled else 0, b"" if settled else body))
        yield pd.DataFrame(rows, columns=names)


def hash_text(text: bytes) -> int:
    """Hash of a short text."""
    codes = BYTE_CODES[np.frombuffer(text, np.uint8)]
    return int(scramble(np.array([(codes * powers(1 << 12)[np.arange(len(codes)) & 4095]).sum()], np.uint64))[0])


def whole_anchors(batches: Iterator[pd.DataFrame], compare: Callable[[pd.DataFrame], pd.DataFrame],
                  block: int = 1 << 15) -> Iterator[pd.DataFrame]:
    """Apply `compare` to blocks of rows that hold whole anchors. Settled rows pass through."""
    waiting, size = [], 0

    def result(rows: pd.DataFrame) -> pd.DataFrame:
        settled = rows["shift"] < 0
        return pd.concat([rows.loc[settled, ["doc_id", "version", "start", "n"]], compare(rows[~settled].reset_index(drop=True))])

    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size >= block:
            rows = pd.concat(waiting, ignore_index=True)
            cut = int(np.searchsorted(rows["anchor"].to_numpy(), rows["anchor"].iloc[-1]))  # it may go on
            if cut:
                yield result(rows.iloc[:cut])
            waiting, size = [rows.iloc[cut:]], len(rows) - cut
    if size:
        yield result(pd.concat(waiting, ignore_index=True))


def with_versions(documents: DataFrame) -> DataFrame:
    """doc_id, version and text (binary) of every row. Different texts that share an id have different versions.

    As a rule, no id has two texts. All versions are then 0, which takes no space in the shuffles.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    own = F.xxhash64("text")
    shared = texts.where("doc_id is not null and text is not null").groupBy("doc_id").agg(
        F.min(own).alias("least"), F.max(own).alias("most")).where("least != most")
    return texts.select("doc_id", (F.lit(0).cast("long") if shared.isEmpty() else own).alias("version"), "text")


def repeated_windows(texts: DataFrame, symbols: Symbols, compare: Callable[[pd.DataFrame], pd.DataFrame],
                     most_pieces: int = MOST_PIECES) -> DataFrame:
    """Windows that also start earlier (in a smaller doc_id, or earlier in the same document).

    `texts` has doc_id, version and text. Returns one row per document with any: doc_id, version and `ranges`, an array
    of (start, n) for n windows from `start` on. `compare` gets the text rows of whole anchors in the order of the
    documents, and returns doc_id, version, start and n of the repeated windows among them.
    """
    known = texts.where("doc_id is not null and text is not null")
    of_anchor = Window.partitionBy("anchor")
    place = F.struct("doc_id", "start")
    first = F.first(place).over(Window.partitionBy("anchor", "piece").orderBy("doc_id", "start"))
    mixed = F.min("piece").over(of_anchor) != F.max("piece").over(of_anchor)
    found = keep(
        known.mapInPandas(lambda b: find_pieces(b, symbols), ROW)
        .withColumns({"settled": (first < place) | (F.col("shift") < 0), "open": mixed,
                      "crowded": F.count("*").over(of_anchor) > most_pieces})
        .where("settled or open").drop("piece"))

    asked = found.where("not settled").groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("anchor", "start", "n", "shift", "crowded")).alias("pieces"))
    compared = (known.join(asked, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"]).mapInPandas(lambda b: fetch_texts(b, symbols), TEXT_ROW)
                .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
                .mapInPandas(lambda b: whole_anchors(b, compare), FOUND))
    return found.where("settled").select("doc_id", "version", "start", "n").union(compared).groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("start", "n")).alias("ranges"))


def covered(ranges: list[dict], window: int) -> list[tuple[int, int]]:
    """Maximal runs of symbols that lie in any of the windows."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["start"] + r["n"] + window - 1) for r in ranges):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def without_repeats(documents: DataFrame, symbols: Symbols, compare: Callable[[pd.DataFrame], pd.DataFrame],
                    most_pieces: int = MOST_PIECES) -> DataFrame:
    """doc_id, n (symbols), n_removed, n_spans and the `kept` text (binary) of every document."""
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, ranges in batch.itertuples(index=False):
                parts = symbols.split(b"" if text is None else bytes(text))
                runs = covered(ranges if ranges is not None else [], symbols.window)
                edges = [0, *(edge for run in runs for edge in run), len(parts)]
                kept = symbols.join([parts[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)])
                rows.append((doc_id, len(parts), sum(b - a for a, b in runs), len(runs), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "n_removed", "n_spans", "kept"])

    texts = with_versions(documents)
    repeats = repeated_windows(texts, symbols, compare, most_pieces)
    return by_document(texts.join(repeats, ["doc_id", "version"], "left"), ["text", "ranges"], of_batches,
                       "n long, n_removed long, n_spans long, kept binary")
