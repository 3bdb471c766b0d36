"""Benchmark search against comparing every document with every item."""

from __future__ import annotations

from postlens.llm.common import read_table
from postlens.llm.decontamination import build_index, decontaminate, find_leaks, shingles


def plain(documents, items):
    found = []
    for doc, text in documents:
        own = shingles((text or "").lower(), 5)
        for item, words in items:
            wanted = shingles((words or "").lower(), 5)
            if wanted and len(own & wanted) >= 0.8 * len(wanted):
                found.append((doc, item, len(own & wanted) / len(wanted), len(wanted)))
    return sorted(found)


def test_real_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    documents, benchmark = (read_table(spark, folder, t) for t in ("documents", "benchmark"))
    expected = plain(*[[tuple(r) for r in t.collect()]
                       for t in (documents.select("doc_id", "text"), benchmark.select("item_id", "text"))])
    assert expected
    assert sorted(map(tuple, find_leaks(documents, benchmark).collect())) == expected
    kept = decontaminate(documents, benchmark)
    assert kept.columns == documents.columns
    assert kept.count() == documents.count() - len({r[0] for r in expected})


def test_partial_and_odd_items(spark, table, odd_rows):
    item = "Seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty"
    almost = " ".join(item.split()[1:]).upper()
    rows = [*odd_rows, (50, f"before {item} after"), (51, f"{almost} and more"), (52, " ".join(item.split()[4:]))]
    items = [(1, item), (2, None), (3, ""), (4, "too short"), (4, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(map(tuple, find_leaks(table(rows), benchmark).collect()))
    assert found == plain([r[:2] for r in rows], items)
    assert [r[0] for r in found] == [50, 51]
    assert find_leaks(table(rows), benchmark.where("false")).count() == 0
    assert find_leaks(table([]), benchmark).count() == 0


def test_short_items_are_found_whole(spark, table):
    rows = [(1, "they say that Four  words\nare enough"), (2, "four other words are"), (3, "one"), (4, None)]
    items = [(1, "four words are enough"), (2, "One"), (3, "say that"), (4, " "), (5, "they say that four words are")]
    found = find_leaks(table(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1.0, 1), (1, 3, 1.0, 1), (1, 5, 1.0, 2), (3, 2, 1.0, 1)]


def test_a_common_instruction_leads_to_no_candidates():
    instruction = "Read the question with care and choose the one best answer from the list below"
    items = [(i, f"{instruction} {' '.join(f'w{i}x{j}' for j in range(12))}") for i in range(50)]
    index, alone = (build_index(texts, 5, 0.8) for texts in (items, [(0, instruction)]))
    assert len(index["hashes"]) == len(set(index["hashes"].tolist())) >= 50 * 7
    assert not set(index["hashes"].tolist()) & set(alone["hashes"].tolist())
