"""Language-model scores: plain counts against brute force, chances that sum to one, and gains on unseen texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from postlens.llm import maxent
from postlens.llm.maxent import Lexicon, language_model_scores, score_texts, sums_of_groups, token_codes, train


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def expected(rows):
    """held_out, n_tokens, n_known, train_tokens and base_score of each document, in plain Python."""
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, *_ in rows}
    counts = Counter(t for i, text, *_ in rows if not held[i] for t in tokens_of(text))
    total = sum(counts.values())
    for i, text, *_ in rows:
        own = tokens_of(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        yield i, held[i], len(own), sum(t in counts for t in own), total, pytest.approx(base)


@pytest.mark.parametrize("most", [5, 1 << 19])
def test_counts_of_all_words(table, odd_rows, most):
    """The same result, whether counts are broadcast or joined."""
    rows = odd_rows + [(i, f"only{i} here here Here", "a") for i in range(50, 90)]
    found = language_model_scores(table(rows), most_frequent=most).collect()
    assert sorted(tuple(r)[:6] for r in found) == sorted(expected(rows), key=lambda r: r[:5])
    assert all(r.score < 0 for r in found)


def test_without_texts(table):
    assert language_model_scores(table([])).count() == 0
    held_out = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0)
    row = language_model_scores(table([(held_out, "never seen")])).first()
    assert tuple(row)[:5] == (held_out, True, 3, 0, 0)
    assert row.base_score == 0


def prose(rnd, count):
    """Made-up texts in which every word calls for one of two others."""
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("", "n", "st")]
    for _ in range(count):
        at, text = rnd.randrange(len(words)), []
        for _ in range(rnd.randrange(5, 60)):
            at = (at * 7 + rnd.choice((1, 12))) % len(words)
            text.append(words[at])
        yield " ".join(text).encode()


def model_of(texts):
    codes, counts = np.unique(token_codes(texts)[0], return_counts=True)
    own = (codes & maxent.CLASS_BITS).astype(int)
    lexicon = Lexicon.build(codes, counts, np.bincount(own, counts, 32), np.bincount(own, minlength=32).astype(float))
    weights = np.zeros((maxent.ROWS, maxent.OUTCOMES), np.float32)
    return lexicon, train(weights, iter([texts]), lexicon, maxent.RATE)[0]


def test_chances_of_all_words_sum_to_one():
    texts = list(prose(random.Random(1), 300))
    lexicon, weights = model_of(texts)
    words = sorted({w for t in texts for w in t.split()})
    start = b" ".join(texts[0].split()[:3])
    ends = score_texts([start, *(start + b" " + w for w in words)], lexicon, weights)
    assert score_texts([start], lexicon, weights)["score"][0] == pytest.approx(ends["score"][0])  # whatever its neighbours
    # P(start) without its end, from the chance of the end after it
    codes, _ = token_codes([start])
    rows, classes = maxent.features(codes, 0, len(codes))
    places = lexicon.find(codes)[1]
    n = len(codes)
    chances = maxent.chances(weights, rows, lexicon.priors[np.concatenate((np.zeros(n, int), classes + 1))])
    history = np.log10(chances[range(n - 1), classes[:-1]] * chances[range(n, 2 * n - 1), places[:-1]]).sum()
    total = 10 ** (ends["score"][0] - history)
    for word in words:
        codes, _ = token_codes([start + b" " + word])
        rows, classes = maxent.features(codes, 3, 4)
        likely = maxent.chances(weights, rows, lexicon.priors[np.concatenate(([0], classes + 1))])
        total += likely[0, classes[0]] * likely[1, lexicon.find(codes[3:4])[1][0]]
    assert 0.98 < total <= 1.0001  # unseen words have the rest


def test_histories_improve_unseen_texts():
    rnd = random.Random(2)
    lexicon, weights = model_of(list(prose(rnd, 2000)))
    found = score_texts(list(prose(rnd, 100)), lexicon, weights)
    assert (found["score"] > found["base_score"]).mean() > 0.95
    shuffled = score_texts([b" ".join(rnd.sample(t.split(), len(t.split()))) for t in prose(rnd, 100)], lexicon, weights)
    assert found["score"].sum() / found["n_tokens"].sum() > shuffled["score"].sum() / shuffled["n_tokens"].sum() + 0.3


def test_sums_of_groups():
    rng = np.random.default_rng(3)
    groups = np.sort(rng.zipf(1.5, 500) % 40)
    values, members = rng.normal(size=(100, 4)), rng.integers(0, 100, 500)
    _, first, sizes = np.unique(groups, return_index=True, return_counts=True)
    assert np.allclose(sums_of_groups(values, members, first, sizes), np.add.reduceat(values[members], first))
