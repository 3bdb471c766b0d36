"""Trained operators: accuracy on documents they haven't seen, and defined results for odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from postlens.llm.common import read_table
from postlens.llm.language import STRETCH, PhraseParser, document_languages, identify, learn, suffix_automaton
from postlens.llm.quality import CHUNK, FAR, STEP, STEPS, ByteNetwork, document_quality, good_documents, score_documents, train


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = document_quality(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id")
    rows = scores.where("quality is not null").collect()
    good, poor = ([r.predicted for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) / len(good) > 0.97
    assert sum(poor) / len(poor) < 0.2


def test_quality_of_odd_rows(spark, table, odd_rows):
    labels = spark.createDataFrame([(4, 1), (32, 0), (5, None), (None, 1)], "doc_id long, quality int")
    network = train(table(odd_rows), labels)
    scores = score_documents(table(odd_rows), network).collect()
    assert len(scores) == len(odd_rows)
    assert all(0 <= r.score <= 1 for r in scores)
    assert score_documents(table([]), network).count() == 0
    assert good_documents(table([]), labels).count() == 0


def whole_text_score(network, text):
    """The network over a whole text at once, one window of bytes after the other."""
    w = network.weights
    data = text + bytes(-len(text) % STEP + STEP * STEPS)
    seen = [0 < i and data[i] > 0 and any(data[max(0, i - 3):i + 1] == data[max(0, i - 3 - b):i + 1 - b] for b in range(1, min(FAR, i + 1)))
            for i in range(len(data))]
    inputs = np.column_stack((w["bytes"][list(data)], seen)).reshape(-1, STEP * (w["bytes"].shape[1] + 1))
    best = np.max([np.einsum("fsc,sc->f", w["filters"], inputs[i:i + STEPS]) for i in range(len(inputs) - STEPS + 1)], axis=0)
    return 1 / (1 + np.exp(-(np.tanh(best + w["bias"]) @ w["out"] + w["base"][0])))


def test_chunks_cover_long_texts():
    """Texts of several chunks score as a whole, also if what counts lies across a border."""
    rnd, network = random.Random(4), ByteNetwork(seed=3)
    words = ["plain", "words", "of", "a", "long", "text"]
    body = " ".join(rnd.choice(words) for _ in range(CHUNK // 2)).encode()[:2 * CHUNK + 500]
    striking = "ÿþ~~~~~~~~ÿÿÿÿþþ".encode()
    texts = [b"", b"short", body, body[:CHUNK - 9] + striking + body[CHUNK:], body + striking]
    assert network.score(texts) == pytest.approx([whole_text_score(network, t) for t in texts], abs=1e-4)


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = document_languages(spark, folder).where("held_out").join(read_table(spark, folder, "documents"), "doc_id")
    rows = found.where("lang_pred != 'und'").collect()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97


def test_languages_of_odd_rows(table, odd_rows):
    rows = {r.doc_id: r for r in identify(table(odd_rows), learn(table(odd_rows))).collect()}
    assert rows[1].lang_pred == rows[2].lang_pred == rows[3].lang_pred == "und"
    assert rows[4].lang_pred == "en"
    nothing = learn(table([]))
    assert {r.lang_pred for r in identify(table(odd_rows), nothing).collect()} == {"und"}


def test_automaton_knows_exactly_the_substrings():
    text = b"abcbcabb"
    moves = suffix_automaton(text)

    def known(string):
        state = 0
        for byte in string:
            state = moves[state].get(byte)
            if state is None:
                return False
        return True

    strings = {bytes(s) for s in (text[i:j] for i in range(len(text)) for j in range(i, len(text) + 1))}
    assert all(map(known, strings))
    assert not any(known(s + bytes([c])) for s in strings for c in b"abcd" if s + bytes([c]) not in strings)


def test_phrases_are_counted_greedily():
    rnd = random.Random(5)
    known = {"a": bytes(rnd.choice(b"abc ") for _ in range(300)), "b": bytes(rnd.choice(b"bcd ") for _ in range(90))}
    texts = [bytes(rnd.choice(b"abcdx ") for _ in range(n)) for n in (0, 1, 40, STRETCH, STRETCH + 1, 700)]
    expected = []
    for text in texts:
        row = []
        for language in known.values():
            phrases = 0
            for at in range(0, len(text), STRETCH):
                phrase, phrases = b"", phrases + 1
                for byte in text[at:at + STRETCH]:
                    phrase += bytes([byte])
                    if phrase not in language:
                        phrases += 1
                        phrase = bytes([byte]) if byte in language else b""
            row.append(phrases * np.log2(len(language) + 2))
        expected.append(row)
    assert PhraseParser(known).phrases(texts) == pytest.approx(np.array(expected))
