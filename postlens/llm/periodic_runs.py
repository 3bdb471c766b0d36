"""Find and collapse periodic runs of words, such as a phrase that a broken generator repeats over and over.

A run repeats its first words again and again. Its smallest rotation is a Lyndon word, and that root is the longest
Lyndon word at its place, either in some order of the words or in the reverse order. So the search takes three steps:
the first phase of Baier's suffix sorter groups suffixes by their longest Lyndon prefix, once under each order; its group
lengths are the Lyndon arrays; and each root that is followed by another root of its length is extended in both
directions as far as words one period apart agree.

Only stretches in which every phrase of a few words occurs again can hold a run that is long enough, and they hold it
whole. The sorter therefore sees these stretches alone, one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import by_document
from postlens.llm.tokens import shingle_hashes, word_codes

#: Fewest words of a run, and fewest times that its period fits into it.
SHORTEST, REPEATS = 24, 3


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each position: phase one of Baier's suffix sorter.

    Suffixes with the same Lyndon prefix form a group. Groups are finished from the greatest to the least. Every member
    of a finished group lengthens the nearest unfinished suffix before it, which moves to a new group just above its own.
    """
    n = len(symbols)
    before, after, lengths = list(range(-1, n - 1)), list(range(1, n + 1)), [1] * n  # before, after: unfinished ones
    letters = {s: g for g, s in enumerate(sorted(set(symbols)), start=1)}
    group = [letters[s] for s in symbols]
    members: list[list[int]] = [[] for _ in range(len(letters) + 1)]
    for place, own in enumerate(group):
        members[own].append(place)
    below, above = list(range(-1, len(letters))), list(range(1, len(letters) + 2))  # group 0 is the empty floor
    current = len(letters)
    while current > 0:
        followers: dict[int, int] = {}
        place = 0
        for at in members[current]:
            if group[at] == current:
                low, high = before[at], after[at]
                if high < n:
                    before[high] = low
                if low >= 0:
                    after[low] = high
                    followers[low] = followers.get(low, 0) + 1
                place = at
        own, new = lengths[place], {}
        moved = followers.items()
        if len(moved) > 1:
            moved = sorted(moved, key=lambda item: -item[1])  # more repeats make a greater prefix
        for low, times in moved:
            old = group[low]
            target = new.get((old, times))
            if target is None:
                target = new[old, times] = len(members)
                members.append([])
                top = above[old]
                below.append(old)
                above.append(top)
                above[old] = target
                if top < target:
                    below[top] = target
            members[target].append(low)
            group[low] = target
            lengths[low] += times * own
        members[current] = []
        current = below[current]
    return lengths


def common_length(symbols: np.ndarray, a: int, b: int) -> int:
    """How many words from `a` on equal those from `b` on (a < b)."""
    found, size = 0, 32
    while b + found < len(symbols):
        right = symbols[b + found:b + found + size]
        differ = np.flatnonzero(symbols[a + found:a + found + len(right)] != right)
        if len(differ):
            return found + int(differ[0])
        found, size = found + len(right), size * 2
    return found


def runs_in(symbols: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, in this order. A run holds its period at least `repeats` times.

    With 3 or more repeats, each run has a root that another one follows.
    """
    n, backwards, found = len(symbols), symbols[::-1], set()
    for ordered in (symbols, -symbols):
        lengths = np.array(lyndon_lengths(ordered.tolist()), dtype=np.int64)
        roots = np.flatnonzero(np.arange(n) + 2 * lengths <= n)
        sizes = lengths[roots]
        twice = (symbols[roots] == symbols[roots + sizes]) & (symbols[roots + sizes - 1] == symbols[roots + 2 * sizes - 1])
        known: dict[int, int] = {}  # end of the last run of each period
        for root, period in zip(roots[twice].tolist(), sizes[twice].tolist(), strict=True):
            if root + period <= known.get(period, 0):
                continue
            end = root + period + common_length(symbols, root, root + period)
            if end < root + 2 * period:
                continue
            start = root - common_length(backwards, n - root - period, n - root)
            known[period] = end
            if end - start >= max(shortest, repeats * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_stretches(codes: np.ndarray, shortest: int, repeats: int) -> list[tuple[int, int]]:
    """Begin and end of the stretches of words that are covered by phrases found more than once.

    The phrases are as long as a run allows if each of them is to have a twin one period earlier or later.
    """
    width = shortest * (repeats - 2) // repeats + 1
    hashes = shingle_hashes(codes, width)
    if not len(hashes):
        return []
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return []
    twins = np.zeros(len(codes) + 1, dtype=np.int32)
    starts = np.flatnonzero(np.bincount(np.concatenate((order[1:][same], order[:-1][same])), minlength=len(hashes)))
    np.add.at(twins, starts, 1)
    np.add.at(twins, starts + width, -1)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(twins[:-1]) > 0, [0]))))
    return [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True) if b - a >= shortest]


def runs_of_text(text: bytes, shortest: int = SHORTEST, repeats: int = REPEATS) -> tuple[list[tuple[int, int, int]], bytes]:
    """Runs of a text, and its words joined by one space without what runs repeat."""
    words = text.split()
    runs = []
    if len(words) >= shortest:
        for begin, end in repetitive_stretches(word_codes(text)[0], shortest, repeats):
            numbers: dict[bytes, int] = {}
            symbols = np.array([numbers.setdefault(w, len(numbers)) for w in words[begin:end]], dtype=np.int64)
            runs += [(begin + start, length, period) for start, length, period in runs_in(symbols, shortest, repeats)]
    if runs:
        repeated = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            repeated[start + period] += 1
            repeated[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(repeated[:-1]) == 0)]
    return runs, b" ".join(words)


def periodic_runs(documents: DataFrame, shortest: int = SHORTEST, repeats: int = REPEATS) -> DataFrame:
    """doc_id, `runs` (start, length, period, in words from 0) and the `collapsed` text of every document.

    A run is a stretch of words with a smallest period that fits at least `repeats` (3 or more) times and that no
    neighbouring word extends; it has at least `shortest` words. The collapsed text keeps the first period of each
    run. NULL and empty texts have no run and an empty text. Repeated rows are reported each. An empty table gives an
    empty result.
    """
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [runs_of_text(b"" if t is None else bytes(t), shortest, repeats) for t in batch["text"]]
            columns = {name: [[run[i] for run in runs] for runs, _ in found]
                       for i, name in enumerate(("start", "length", "period"))}
            yield pd.DataFrame({"doc_id": batch["doc_id"], **columns, "collapsed": [text.decode() for _, text in found]})

    schema = "start array<long>, length array<long>, period array<long>, collapsed string"
    found = by_document(documents, [F.col("text").cast("binary")], of_batches, schema)
    return found.select("doc_id", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the run that repeats most often, and digests of all runs and the collapsed text.

    Of runs that repeat equally often, the first one counts, then the one with the smaller period. All is NULL without a run.
    """
    runs = F.col("runs")
    best = F.reduce(runs, F.get(runs, F.lit(0)), lambda top, run: F.when(
        run["length"] * top["period"] > top["length"] * run["period"], run).otherwise(top))
    lines = F.transform(runs, lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.when(F.size(runs) > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    top = periodic_runs(documents).withColumn("best", best)
    return top.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
