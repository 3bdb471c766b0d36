"""SimHash groups against comparing all pairs."""

from __future__ import annotations

import re

import xxhash

from postlens.llm.common import read_table
from postlens.llm.simhash import BKTree, near_duplicates, without_near_duplicates


def plain_fingerprint(text, width=3):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    group = {i: i for i, _ in rows}
    for _ in range(len(rows)):
        before = dict(group)
        for i, a in prints:
            group[i] = min(group[j] for j, b in prints if (a ^ b).bit_count() <= 2)
        if group == before:
            break
    return sorted((i, a - (1 << 64) if a >> 63 else a, group[i]) for i, a in prints)


def test_odd_rows(table, odd_rows):
    found = near_duplicates(table(odd_rows)).collect()
    assert sorted(map(tuple, found)) == plain_groups([r[:2] for r in odd_rows])


def test_all_pairs_of_real_documents(spark, small_dir):
    documents = read_table(spark, small_dir, "documents")
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    expected = plain_groups(rows)
    assert sorted(map(tuple, near_duplicates(documents).collect())) == expected
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r[2] for r in expected}


def test_tree_finds_all_within_the_radius():
    values = [(i * 0x9E3779B97F4A7C15 >> 40) & 0xFFF for i in range(300)]
    values = list(dict.fromkeys(values))
    tree = BKTree(values[0])
    for v in values[1:]:
        tree.add(v)
    for v in values[::17]:
        assert sorted(tree.near(v, 2)) == sorted(w for w in values if (v ^ w).bit_count() <= 2)


def test_empty_table(table):
    assert near_duplicates(table([])).count() == 0
