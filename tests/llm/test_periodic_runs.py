"""Lyndon arrays, runs and collapsed texts against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from postlens.llm.periodic_runs import lyndon_lengths, periodic_runs, run_report, runs_in, runs_of_text


def slow_lyndon(word):
    def lyndon(part):
        return all(part < part[i:] for i in range(1, len(part)))
    return [max(m for m in range(1, len(word) - i + 1) if lyndon(word[i:i + m])) for i in range(len(word))]


def slow_runs(word, shortest, repeats):
    """Every maximal stretch of each period; the smallest period of a stretch comes first."""
    found = {}
    for period in range(1, len(word) // repeats + 1):
        start = 0
        while start + period < len(word):
            end = start + period
            while end < len(word) and word[end] == word[end - period]:
                end += 1
            if end - start >= max(shortest, repeats * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda run: (run[0], run[2]))


def strings(seed, count, letters, longest):
    rnd = random.Random(seed)
    for _ in range(count):
        text = [rnd.randrange(letters) for _ in range(rnd.randrange(1, longest))]
        if rnd.random() < 0.6:
            at, period = rnd.randrange(len(text)), rnd.randrange(1, 9)
            text[at:at] = (text[at:at + period] or [0]) * rnd.randrange(2, 9)
        yield text


@pytest.mark.parametrize("letters", [1, 2, 3, 7])
def test_lyndon_arrays_under_both_orders(letters):
    for text in strings(letters, 150, letters, 28):
        assert lyndon_lengths(text) == slow_lyndon(text)
        assert lyndon_lengths([-s for s in text]) == slow_lyndon([-s for s in text])


@pytest.mark.parametrize(("shortest", "repeats"), [(3, 3), (6, 3), (8, 4), (24, 3)])
def test_runs(shortest, repeats):
    for text in strings(shortest, 300, 3, 60):
        assert runs_in(np.array(text), shortest, repeats) == slow_runs(text, shortest, repeats)


def test_texts_are_searched_whole():
    for symbols in strings(5, 300, 3, 90):
        words = [f"w{s}" for s in symbols]
        expected = slow_runs(symbols, 24, 3)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert runs_of_text(" \n".join(words).encode()) == (expected, kept.encode())


def test_odd_rows(table, odd_rows):
    rows = periodic_runs(table(odd_rows)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r[0] for r in odd_rows)
    by_id = {r.doc_id: r for r in rows}
    assert [by_id[i].collapsed for i in (1, 2, 3, 5)] == ["", "", "", "one"]
    assert [tuple(run) for run in by_id[32].runs] == [(0, 200, 1)]
    assert by_id[32].collapsed == "ab"
    assert [r.collapsed for r in rows if r.doc_id == 40] == ["twice", "twice"]
    assert periodic_runs(table([])).count() == 0


def test_report_names_the_run_that_repeats_most(table):
    text = "a b c " * 10 + "x y " * 15 + "z"  # periods of 3 and 2 words
    row = run_report(table([(1, text), (2, None)])).orderBy("doc_id").collect()
    assert row[0][1:6] == (2, 30, 30, 2, 15000)
    assert row[1][1:6] == (0, None, None, None, None)
    assert row[1].runs_sha256 == row[1].collapsed_sha256
