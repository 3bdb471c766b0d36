"""The digests that the named queries report, against plain-Python versions over all documents."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

from postlens.llm.common import read_table
from postlens.llm.language import document_languages
from postlens.llm.line_dedup import repeated_lines
from postlens.llm.mixing import source_mix
from postlens.llm.quality import document_quality
from postlens.llm.simhash import near_duplicate_groups
from postlens.llm.substring_dedup import repeated_passages
from postlens.llm.suffix_dedup import repeated_bytes

from .test_line_dedup import brute_force
from .test_repeats import plain_bytes, plain_words
from .test_simhash import plain_fingerprint


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]


def digest(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def found(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_lines(spark, folder, rows):
    expected = [(doc, lines, dropped, digest(kept)) for doc, lines, dropped, kept in brute_force(rows)]
    assert found(repeated_lines(spark, folder)) == expected


def test_bytes(spark, folder, rows):
    expected = [(doc, n, gone, spans, digest(kept)) for doc, n, gone, spans, kept in plain_bytes(rows)]
    assert found(repeated_bytes(spark, folder)) == expected


def test_words(spark, folder, rows):
    expected = [(doc, n, gone, digest(kept)) for doc, n, gone, _, kept in plain_words(rows)]
    assert found(repeated_passages(spark, folder)) == expected


def test_fingerprints(spark, folder, rows):
    got = {r.doc_id: r.fingerprint for r in near_duplicate_groups(spark, folder).collect()}
    assert got == {doc: f"{plain_fingerprint(text):016x}" for doc, text in rows}


def test_mix(spark, folder, rows):
    sizes = {doc: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows}
    mixed = source_mix(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in mixed} == sizes
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in mixed)
    assert abs(sum(r.taken for r in mixed) - 1.5 * sum(sizes.values())) < 0.01 * sum(sizes.values())


def test_held_out_documents(spark, folder, rows):
    folds = {doc: zlib.crc32(str(doc).encode()) for doc, _ in rows}
    quality = document_quality(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in quality} == {doc: f % 5 == 0 for doc, f in folds.items()}
    assert all(r.predicted == (r.score >= 0.3) for r in quality)
    languages = document_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in languages} == {doc: f % 4 == 2 for doc, f in folds.items()}
    lettered = {doc: any(c.isalpha() for c in text or "") for doc, text in rows}
    assert {r.doc_id: r.lang_pred != "und" for r in languages} == lettered
