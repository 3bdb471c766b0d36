"""Removal of repeated bytes and words against a set of all windows seen so far."""

from __future__ import annotations

import pytest

from postlens.llm.common import read_table
from postlens.llm.substring_dedup import remove_repeated_words
from postlens.llm.suffix_dedup import remove_repeated_bytes


def plain(rows, window, split, join):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        parts = split((text or "").encode())
        gone = [False] * len(parts)
        for i in range(len(parts) - window + 1):
            key = join(parts[i:i + window])
            if key in seen:
                gone[i:i + window] = [True] * window
            seen.add(key)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out.append((doc_id, len(parts), sum(gone), spans, join([parts[i:i + 1] if split is bytes else parts[i]
                                                               for i, g in enumerate(gone) if not g])))
    return out


def plain_bytes(rows):
    return plain(rows, 100, bytes, lambda p: p if isinstance(p, bytes) else b"".join(p))


def plain_words(rows):
    return plain(rows, 20, bytes.split, b" ".join)


CASES = [(remove_repeated_bytes, plain_bytes), (remove_repeated_words, plain_words)]


@pytest.mark.parametrize(("remove", "expected"), CASES)
@pytest.mark.parametrize("most_pieces", [100_000, 1])
def test_odd_rows(table, odd_rows, remove, expected, most_pieces):
    rows = [r[:2] for r in odd_rows[:-1]]
    found = sorted(tuple(r)[:4] + (bytes(r.kept),) for r in remove(table(rows), most_pieces).collect())
    assert found == expected(rows)


@pytest.mark.parametrize(("remove", "expected"), CASES)
def test_real_documents(spark, data_root, remove, expected):
    documents = read_table(spark, f"{data_root}/sf0.01", "documents")
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    found = sorted(tuple(r)[:4] + (bytes(r.kept),) for r in remove(documents).collect())
    assert found == expected(rows)


@pytest.mark.parametrize(("remove", "_expected"), CASES)
def test_repeated_rows_and_empty_table(table, odd_rows, remove, _expected):
    assert remove(table(odd_rows)).count() == len(odd_rows)
    assert remove(table([(None, "x")])).count() == 1
    assert remove(table([])).count() == 0


@pytest.mark.parametrize(("remove", "window", "split", "join"), [
    (remove_repeated_bytes, 100, bytes, b"".join), (remove_repeated_words, 20, bytes.split, b" ".join)])
@pytest.mark.parametrize("most_pieces", [100_000, 1])
def test_rows_that_share_an_id_keep_what_starts_first(table, odd_rows, remove, window, split, join, most_pieces):
    passage = odd_rows[3][1][:900]
    rows = [r[:2] for r in odd_rows] + [(50, f"{i} new {passage[300:]} {i}") for i in (1, 2, 22)]
    rows += [(3, passage), (3, passage), (3, f"some other words come first {passage}"), (3, passage[200:])]

    def windows(text):
        parts = split((text or "").encode())
        parts = [parts[i:i + 1] for i in range(len(parts))] if split is bytes else parts
        return parts, [join(parts[i:i + window]) for i in range(len(parts) - window + 1)]

    first = {}
    for doc_id, text in rows:
        for i, key in enumerate(windows(text)[1]):
            first[key] = min(first.get(key, (doc_id, i)), (doc_id, i))
    expected = []
    for doc_id, text in rows:
        parts, keys = windows(text)
        gone = {j for i, key in enumerate(keys) if first[key] < (doc_id, i) for j in range(i, i + window)}
        expected.append((doc_id, join([p for j, p in enumerate(parts) if j not in gone])))
    found = [(r.doc_id, bytes(r.kept)) for r in remove(table(rows), most_pieces).collect()]
    assert sorted(found) == sorted(expected)


@pytest.mark.parametrize(("remove", "_expected"), CASES)
def test_a_row_delivered_twice_keeps_its_text(table, remove, _expected):
    text = " ".join(f"word{i}" for i in range(60))
    kept = [bytes(r.kept).decode() for r in remove(table([(1, text), (1, text), (2, text)])).collect()]
    assert sorted(kept) == ["", text, text]
