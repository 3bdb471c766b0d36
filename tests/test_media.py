"""Quotes of posts in articles against plain search. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from postlens.plans import media
from postlens.plans.media import anchors, posts_in_news


def even(text):
    return re.sub(r"[ \t\r\n]+", " ", text)


def test_equal_stretches_share_an_anchor():
    rnd = random.Random(1)
    for _ in range(200):
        quote = bytes(rnd.choice(b"ab c") for _ in range(40))
        before = bytes(rnd.choice(b"ab c") for _ in range(rnd.randrange(60)))
        hashes, places = anchors(quote, 40)
        found = anchors(before + quote + before[::-1], 40)
        assert (int(hashes[0]), int(places[0]) + len(before)) in set(zip(found[0].tolist(), found[1].tolist(), strict=True))
    assert len(anchors(b"short", 40)[0]) == 0
    assert np.mean([len(anchors(rnd.randbytes(4000), 40)[0]) for _ in range(9)]) < 400


def test_quotes_are_found(spark):
    rnd = random.Random(2)
    words = ["vote", "Война", "é", "RT @someone:", "now", "🙂", "the", "  ", "\n", "great\tcountry"]
    start = "RT @someone: the same first words of very many posts, "

    def text(n):
        return " ".join(rnd.choice(words) for _ in range(n))

    posts = [(i, f"u{i}", rnd.choice([start, ""]) + text(rnd.randrange(1, 25))) for i in range(150)]
    posts += [(200, "u", None), (201, "u", ""), (202, "u", "x" * 40), (203, "u", "x" * 39), (204, "u", f"\n{posts[0][2]}  ")]
    articles = [(text(30) + rnd.choice(["", ",", "é"]) + "".join(rnd.choice(posts[:150])[2] for _ in range(rnd.randrange(4))) + text(9),
                 rnd.choice(["a", "b", None])) for _ in range(60)]
    articles += [(None, "a"), ("", "a"), ("y" + "x" * 90, "c"), ("x" * 39, "d")]
    expected = {}
    for tweet, _, post in posts:
        wanted = even(post or "").strip(" ")
        hits = [s for a, s in articles if wanted in even(a or "")]
        if len(wanted) >= 40 and hits:
            expected[tweet] = (len(hits), len(set(hits) - {None}))
    found = posts_in_news(spark.createDataFrame(posts, "tweetid long, user_screen_name string, tweet_text string"),
                          spark.createDataFrame(articles, "text string, source string")).collect()
    assert {r.tweetid: (r.articles, r.outlets) for r in found} == expected
    assert len(expected) > 30


def test_posts_with_a_common_phrase_are_not_tried_for_each_other(spark, monkeypatch):
    """Posts that only share a phrase near their beginning don't add to what is tried in an article."""
    rnd = random.Random(5)
    posts = [(i, "u", f"{i:05d} the very same words in all of them {'x' * rnd.randrange(200)}") for i in range(400)]
    tried, digests = spark.sparkContext.accumulator(0), media._digests

    def counted(batches):
        for batch in batches:
            tried.add(sum(map(len, batch["stretches"])))
            yield from digests(iter([batch]))

    monkeypatch.setattr(media, "_digests", counted)
    found = posts_in_news(spark.createDataFrame(posts, "tweetid long, user_screen_name string, tweet_text string"),
                          spark.createDataFrame([(" ".join(p[2] for p in posts[:100]), "a")], "text string, source string"))
    assert {r.tweetid for r in found.collect()} == set(range(100))
    assert 100 <= tried.value < 1000
