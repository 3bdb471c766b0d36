"""Exports for others: no handle is left in the anonymised table. All names and texts are made up for the tests."""

from __future__ import annotations

import re
import tempfile

from postlens.plans import jobs as J
from postlens.plans import merging as M
from postlens.plans.sharing import new_names, without_handles
from postlens.sources import stages

NAMES = ["bob", "Bob", "BOB_1", "a b", "e" * 64, None, "x"]


def python_text(text, names):
    lower = {n.lower() for n in names if n is not None}

    def new(match):
        after_at = match.start() > 0 and text[match.start() - 1] == "@"
        return "user" if after_at or match.group().lower() in lower else match.group()

    return text and re.sub(r"[A-Za-z0-9_]+", new, text)


def test_handles_become_user(spark):
    texts = ["Hi @bobby, bob? @ bob @@x!", "BOB_1 bob_12 éBob a b", "", None, f"{'E' * 64} @é nobody@bob.org", "x" * 5, "@"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    names = spark.createDataFrame([(n,) for n in NAMES], "user_screen_name string")
    found = {r.id: r.text for r in without_handles(rows, names, "id", "text").collect()}
    assert found == {i: python_text(t, NAMES) for i, t in enumerate(texts)}


def test_new_names_have_no_gaps_and_no_order(spark):
    names = [f"name{i:03}" for i in range(200)] + [None, "name001"]
    frame = spark.createDataFrame([(n,) for n in names], "user_screen_name string")
    found = {r.user_screen_name: int(r.user_name.removeprefix("ANON-")) for r in new_names(frame, "one").collect()}
    assert sorted(found.values()) == list(range(1, 202))
    in_order = [found[n] for n in sorted(n for n in found if n)]
    assert 60 < sum(a < b for a, b in zip(in_order, in_order[1:])) < 140
    assert found != {r.user_screen_name: int(r.user_name.removeprefix("ANON-")) for r in new_names(frame, "two").collect()}


def test_anonymised_table(spark, odd_dir):
    days = M.combined_table(spark, odd_dir)
    found, out = J.export_anonymised(days, tempfile.mkdtemp(prefix="anonymised-", dir="/tmp"), "secret")
    names = {r.user_screen_name: r.user_name for r in stages.read_run(spark, out.paths["new_names"]).collect()}
    key = ["date", "tweet_language", "dataset", "num_tweets", "num_likes", "comb_text"]
    expected = sorted(repr((names[r.user_screen_name], *[r[c] for c in key[:-1]], python_text(r.comb_text, names))) for r in days.collect())
    assert sorted(repr((r.user_name, *[r[c] for c in key])) for r in found.collect()) == expected
    assert not {"user_screen_name", "user_reported_location", "follower_count"} & set(found.columns)
