"""Documents without an id pass through every operator, and large ids beside them stay exact."""

from __future__ import annotations

import pytest

from postlens.llm import quality
from postlens.llm.decontamination import decontaminate
from postlens.llm.language import identify, learn
from postlens.llm.line_dedup import deduplicate_lines
from postlens.llm.mixing import mix, mixed_documents
from postlens.llm.quality import ByteNetwork, score_documents
from postlens.llm.secrets import find_secrets
from postlens.llm.simhash import near_duplicates, without_near_duplicates
from postlens.llm.substring_dedup import remove_repeated_words
from postlens.llm.suffix_dedup import remove_repeated_bytes

LARGE = (1 << 60) + 1
OPERATORS = {
    "quality": lambda d: score_documents(d, ByteNetwork()),
    "language": lambda d: identify(d, learn(d)),
    "simhash": near_duplicates,
    "lines": deduplicate_lines,
    "bytes": remove_repeated_bytes,
    "words": remove_repeated_words,
    "secrets": find_secrets,
    "mix": lambda d: mix(d, (5, 2, 1)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_ids(table, name):
    rows = [(None, "some words here"), (LARGE, "other words there"), (LARGE + 1, None), (None, None)]
    found = OPERATORS[name](table(rows)).collect()
    assert sorted((r.doc_id or 0) for r in found) == [0, 0, LARGE, LARGE + 1]


def test_filters_judge_every_row_without_an_id(spark, table, monkeypatch):
    class ByLength:
        def score(self, texts):
            return [float(len(t) > 20) for t in texts]

    monkeypatch.setattr(quality, "trained_on_folds", lambda *_: ByLength())
    long, other = "a text of more than twenty characters", "quite another text, which is just as long"
    docs = table([(None, "short"), (None, long), (1, "short"), (1, other)])
    assert sorted(r.text for r in quality.good_documents(docs, None).collect()) == [long, other]
    items = spark.createDataFrame([(1, long)], "item_id long, text string")
    assert sorted(r.text for r in decontaminate(docs, items).collect()) == [other, "short", "short"]


def test_one_row_of_each_group_stays(table):
    first, second = "one text that comes again and again", "something else that nobody has seen so far"
    rows = [(5, first), (5, first), (None, first), (7, first), (None, second), (None, second)]
    found = without_near_duplicates(table(rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, second), (5, first)]


def test_rows_without_an_id_are_drawn_on_their_own(table):
    rows = [(None, f"text {i} of four", source) for source in "abc" for i in range(200)]
    drawn = [r.text + r.source for r in mixed_documents(table(rows)).collect()]
    expected = [r.copies for r in mix(table(rows), (5, 2, 1)).collect()]
    assert len(drawn) == sum(expected)
    assert 0 < len({d for d in drawn if d.endswith("c")}) < 200
