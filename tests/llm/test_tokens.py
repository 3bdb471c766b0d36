"""Word hashes: equal words get equal hashes wherever they stand, and parts are cut only between words."""

from __future__ import annotations

import numpy as np

from postlens.llm import tokens


def test_words_and_parts(monkeypatch):
    text = ("one two\tthree  one\n" + "x" * 50 + " é one " + "y" * 5000 + " " + "y" * 4999 + "z").encode()
    codes, begins, ends = tokens.word_codes(text)
    words = text.split()
    assert [text[a:b] for a, b in zip(begins, ends, strict=True)] == words
    assert len(set(codes.tolist())) == len(set(words))
    for part in (1, 3, 8, 64):
        monkeypatch.setattr(tokens, "PART", part)
        again = tokens.word_codes(text)
        assert all(np.array_equal(a, b) for a, b in zip(again, (codes, begins, ends), strict=True))


def test_shingles():
    codes = tokens.word_codes(b"a b c a b c a")[0]
    hashes = tokens.shingle_hashes(codes, 3)
    assert hashes[0] == hashes[3]
    assert len(set(hashes.tolist())) == 3
    assert len(tokens.shingle_hashes(codes, 8)) == 0
    assert [len(x) for x in tokens.word_codes(b" \n ")] == [0, 0, 0]
