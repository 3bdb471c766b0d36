"""Small document tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, hash string"


@pytest.fixture
def table(spark):
    """Build a documents table from (doc_id, text[, source[, lang]]) rows. Its last columns only have clashing names."""
    def build(rows):
        full = [(r[0], r[1], r[3] if len(r) > 3 else "en", r[2] if len(r) > 2 else "a", None, "x", "y", "z")
                for r in rows]
        return spark.createDataFrame(full, SCHEMA)
    return build


@pytest.fixture
def odd_rows():
    """Nulls, empty and long texts, repeated rows, and shared passages. All text is made up for the tests."""
    rnd = random.Random(7)
    words = ["lorem", "ipsum", "Dolor", "sit", "amét", "ÉTÉ", "naïve", "x", "of", "the", "ß"]

    def prose(n):
        return " ".join(rnd.choice(words) for _ in range(n))

    shared = "This Line is shared by many documents and has over forty characters."
    passage = prose(60)
    rows = [(1, None), (2, ""), (3, " \t\n\n"), (4, prose(3000), "b"), (5, "one"), (6, "one two", None)]
    rows += [(10 + i, f"{prose(20)}\n  {shared.upper() if i % 2 else shared}\t\n{prose(5)}\n{shared}", "c")
             for i in range(7)]
    rows += [(20 + i, f"{prose(30)} {passage}\n{prose(9)}", "b") for i in range(4)]
    rows += [(30, rows[-1][1]), (31, rows[-1][1]), (32, "ab " * 200), (33, "ab " * 90 + "c")]
    return rows + [(40, "twice " * 40, "d"), (40, "twice " * 40, "d")]
