"""Whether the accounts reached the media: posts that news articles quote word for word.

Comparing every post with every article is out of the question, and a post can begin anywhere in an article. Both are
therefore filed under anchors: short byte strings that have the smallest hash of their neighbourhood. An article that
holds a post has the anchor of the post's beginning at the same place. Anchors are short, so in a large archive many posts
share one by chance. They only tell where a post could begin in an article. The whole beginning there then has to be that
of a post, and only the lengths of posts with this beginning are tried: a stretch of an article is a quote if its digest
is that of a post. A phrase that many posts begin with thus costs one digest per length, not one comparison per post.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.lookups import broadcast_if_small
from postlens.sources.stages import keep

# Bytes of an anchor.
ANCHOR = 16
# Rows that a task collects before it hands them on.
_AT_ONCE = 500_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def even_space(text: Column) -> Column:
    """Runs of spaces, tabs and line breaks as one space."""
    return F.regexp_replace(text, r"[ \t\r\n]+", " ")


def _hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width`` bytes from each place on, along the last axis."""
    count = data.shape[-1] - width + 1
    hashes = np.zeros((*data.shape[:-1], count), np.uint64)
    for place in range(width):
        hashes = hashes * _MULTIPLIER + data[..., place:place + count]
    return (hashes ^ (hashes >> np.uint64(29))) * _MULTIPLIER


def anchors(text: bytes, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the anchors of a text. Every stretch of ``least`` bytes holds at least one."""
    count = len(text) - ANCHOR + 1
    if len(text) < least:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = _hashes(np.frombuffer(text, np.uint8), ANCHOR)
    reach, width, smallest = least - ANCHOR + 1, 1, hashes
    while width < reach:  # smallest of `reach` neighbours, by doubling
        step = min(width, reach - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    chosen = np.zeros(count, bool)
    for place in range(reach):
        chosen[place:place + len(smallest)] |= hashes[place:place + len(smallest)] == smallest
    found = np.flatnonzero(chosen)
    return hashes[found].view(np.int64), found


def _as_rows(beginnings: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(beginnings), np.uint8).reshape(len(beginnings), -1)


def _beginnings_of_posts(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """The hash of each post's beginning, its first anchor and the anchor's place, and the length of the post."""
    for batch in batches:
        if len(batch):
            texts = [bytes(text) for text in batch["body"]]
            data = _as_rows([text[:least] for text in texts])
            hashes = _hashes(data, ANCHOR)
            shifts = hashes.argmin(axis=1)
            yield pd.DataFrame({"anchor": hashes[np.arange(len(texts)), shifts].view(np.int64), "shift": shifts,
                                "beginning": _hashes(data, least)[:, 0].view(np.int64), "length": [len(text) for text in texts]})


def _anchors_of_articles(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    def together() -> pd.DataFrame:
        rows, hashes, places = zip(*found, strict=True)
        return pd.DataFrame({"row": np.repeat(np.array(rows, np.int64), [len(p) for p in places]),
                             "anchor": np.concatenate(hashes), "place": np.concatenate(places)})

    found, count = [], 0
    for batch in batches:
        for row, text in batch.itertuples(index=False):
            found.append((row, *anchors(bytes(text), least)))
            count += len(found[-1][1])
            if count >= _AT_ONCE:
                yield together()
                found, count = [], 0
    if found:
        yield together()


def _beginnings_of_articles(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """Hashes of what stands at the places of an article where a post could begin."""
    def together() -> pd.DataFrame:
        return pd.DataFrame({"row": rows, "begin": places, "beginning": _hashes(_as_rows(found), least)[:, 0].view(np.int64)})

    rows, places, found = [], [], []
    for batch in batches:
        for row, text, begins in batch.itertuples(index=False):
            text = bytes(text)
            begins = [begin for begin in begins.tolist() if begin + least <= len(text)]
            rows += [row] * len(begins)
            places += begins
            found += [text[begin:begin + least] for begin in begins]
            if len(found) >= _AT_ONCE:
                yield together()
                rows, places, found = [], [], []
    if found:
        yield together()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digests of the stretches that could be posts, each once per article."""
    for batch in batches:
        rows = []
        for row, text, stretches in batch.itertuples(index=False):
            text = bytes(text)
            found = {hashlib.sha256(text[s["begin"]:s["begin"] + s["length"]]).digest() for s in stretches
                     if s["begin"] + s["length"] <= len(text)}
            rows += [(row, digest) for digest in found]
        yield pd.DataFrame(rows, columns=["row", "digest"])


def posts_in_news(posts: DataFrame, articles: DataFrame, least: int = 40) -> DataFrame:
    """Posts whose whole text stands in an article, with the number of these articles and of their outlets.

    ``articles`` has ``text`` and ``source``. Case counts; runs of white space are even. Posts of fewer than ``least``
    characters are left out, as are NULL texts. Posts with equal texts have equal counts.
    """
    usable = posts.where("tweet_text is not null").withColumn("_even", F.trim(even_space(F.col("tweet_text")))).where(
        F.char_length("_even") >= least)
    texts = usable.select(F.col("_even").cast("binary").alias("body")).distinct()
    shapes = keep(texts.mapInPandas(
        lambda b: _beginnings_of_posts(b, least), "anchor long, shift int, beginning long, length int").distinct())
    shifts = keep(shapes.select("anchor", "shift").distinct())
    lengths = keep(shapes.select("beginning", "length").distinct())
    news = keep(articles.select(F.monotonically_increasing_id().alias("row"), "source",
                                even_space(F.coalesce("text", F.lit(""))).cast("binary").alias("body")))
    placed = news.select("row", "body").mapInPandas(lambda b: _anchors_of_articles(b, least), "row long, anchor long, place int")
    begins = placed.join(broadcast_if_small(shifts), "anchor").where("place >= shift").groupBy("row").agg(
        F.collect_set(F.col("place") - F.col("shift")).alias("begins"))
    begun = news.join(begins, "row").select("row", "body", "begins").mapInPandas(
        lambda b: _beginnings_of_articles(b, least), "row long, begin int, beginning long")
    stretches = begun.join(broadcast_if_small(lengths), "beginning").groupBy("row").agg(
        F.collect_set(F.struct("begin", "length")).alias("stretches"))
    quoted = news.join(stretches, "row").select("row", "body", "stretches").mapInPandas(_digests, "row long, digest binary")
    counts = quoted.join(news.select("row", "source"), "row").groupBy("digest").agg(
        F.count(F.lit(1)).alias("articles"), F.count_distinct("source").alias("outlets"))
    return usable.withColumn("digest", F.unhex(F.sha2("_even", 256))).join(counts, "digest").select(
        "tweetid", "user_screen_name", "tweet_text", "articles", "outlets")
