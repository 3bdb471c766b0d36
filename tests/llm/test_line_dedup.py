"""Line dedup against a plain-Python version."""

from __future__ import annotations

import collections

from postlens.llm.line_dedup import deduplicate_lines, without_repeated_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    holders = collections.defaultdict(set)
    split = [(r[0], (r[1] or "").split("\n")) for r in rows]
    for doc, lines in split:
        for line in lines:
            holders[line.strip(SPACE).translate(LOWER)].add(doc)
    out = []
    for doc, lines in split:
        keys = [line.strip(SPACE).translate(LOWER) for line in lines]
        kept = [line for line, k in zip(lines, keys, strict=True)
                if len(k) < 40 or len(holders[k]) < 5 or doc == max(holders[k])]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_same_as_brute_force(table, odd_rows):
    found = sorted(map(tuple, deduplicate_lines(table(odd_rows)).collect()))
    assert found == brute_force(odd_rows)
    assert sum(r[2] for r in found) == 12


def test_rewritten_documents(table, odd_rows):
    documents = table(odd_rows)
    rewritten = without_repeated_lines(documents)
    assert rewritten.columns == documents.columns
    found = sorted((r.doc_id, r.text or "") for r in rewritten.collect())
    assert found == [(r[0], r[3]) for r in brute_force(odd_rows)]


def test_documents_with_many_lines(table):
    line = "a line that is long enough to count as repeated, number {}"
    rows = [(i, "\n".join(line.format(n) for n in range(i, 200 + i))) for i in range(8)]
    assert sorted(map(tuple, deduplicate_lines(table(rows)).collect())) == brute_force(rows)


def test_empty_table(table):
    assert deduplicate_lines(table([])).count() == 0
