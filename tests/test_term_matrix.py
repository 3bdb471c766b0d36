"""The term matrix over a few made-up posts."""

from __future__ import annotations

import datetime as dt

from postlens.plans import sharing


def test_terms_are_not_shuffled_to_their_documents(spark, capsys, monkeypatch):
    saved, keep = [], sharing.keep
    monkeypatch.setattr(sharing, "keep", lambda frame: saved.append(frame) or keep(frame))
    day = dt.date(2016, 1, 1)
    rows = [("a", day, "en", "Red red blue"), ("a", day, "en", "RED"), ("b", day, "en", "green"), (None, day, "en", "red @red")]
    posts = spark.createDataFrame(rows, "user_screen_name string, date date, tweet_language string, tweet_text string")
    matrix, _ = sharing.term_matrix(posts, least=2, most_share=1.0)
    assert {(r.user_screen_name, r.term, r.n) for r in matrix.collect()} == {("a", "red", 3), (None, "red", 1)}
    capsys.readouterr()
    saved[0].explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert plan.index("Generate") < plan.index("Exchange")  # the tree lists later steps first
