"""CSV documents parsed in Spark against Python's csv module."""

from __future__ import annotations

import csv
import io

from postlens.sources import csv_documents as CSV
from postlens.sources.tables import POST_COLUMNS


def _python_parse(content: str) -> list[dict]:
    text = content.removeprefix("﻿")
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    header, data = rows[0], rows[1:]
    out = []
    for r in data:
        rec = {h: (r[i] if i < len(r) and r[i] != "" else None) for i, h in enumerate(header)}
        out.append({c: rec.get(c) for c in ("tweetid", *POST_COLUMNS)})
    return out


def _doc(header, records, line_end="\n", bom=False, blank_lines=False):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator=line_end, quoting=csv.QUOTE_MINIMAL)
    w.writerow(header)
    for r in records:
        w.writerow(r)
        if blank_lines:
            buf.write(line_end)
    return ("﻿" if bom else "") + buf.getvalue()


# Made-up records for the test: odd text, quotes, line breaks and Cyrillic.
RECORDS = [
    ["1", "user_a", "Town, Region", "12", "2010-01-01", "en", "en", 'say "hi",\nthen go', "2016-01-01 10:00", "0", "1", "2", "3"],
    ["2", "user_b", "", "NA", "2011-02-02", "ru", "ru", "Привет \\", "2016-02-30 10:00", "", "", "", ""],
    ["3", "f" * 64, "  padded  ", "12.5", "", "de", "uk", "", "2016-03-27 02:30:15", "1", "1", "1", "1"],
]
HEADER = ["tweetid", *POST_COLUMNS]


def _parse(spark, docs):
    df = spark.createDataFrame(docs, "file_name string, chunk_no int, content string")
    return CSV.parse_documents(df)


def test_matches_python_csv_on_odd_documents(spark):
    reordered = HEADER[::-1] + ["hashtags", "is_retweet"]
    reorder_records = [r[::-1] + ["#x", "true"] for r in RECORDS]
    short = [r[:9] for r in RECORDS]  # missing trailing fields
    docs = [
        ("a.csv", 0, _doc(HEADER, RECORDS)),
        ("a.csv", 1, _doc(HEADER, RECORDS, bom=True, blank_lines=True)),
        ("b.csv", 0, _doc(reordered, reorder_records, line_end="\r\n")),
        ("c.csv", 0, _doc(HEADER, short)),
    ]
    parsed = _parse(spark, docs)
    rows = parsed.orderBy("source_file", "line_no").collect()
    assert all(r.problem is None for r in rows)
    want = []
    for name, chunk, content in sorted(docs, key=lambda d: (d[0], d[1])):
        want.extend(_python_parse(content))
    got = [{c: r[c] for c in ("tweetid", *POST_COLUMNS)} for r in rows]
    assert got == want


def test_line_numbers_follow_file_order(spark):
    docs = [("a.csv", 1, _doc(HEADER, RECORDS)), ("a.csv", 0, _doc(HEADER, RECORDS[:2]))]
    rows = _parse(spark, docs).orderBy("line_no").collect()
    assert [(r.chunk_no, r.tweetid) for r in rows] == [(0, "1"), (0, "2"), (1, "1"), (1, "2"), (1, "3")]


def test_malformed_records_are_quarantined(spark):
    # Deliberately malformed records, made up for the test.
    header = ",".join(HEADER)
    good = ",".join(RECORDS[0][:1] + ["user_a"] + [""] * (len(HEADER) - 2))
    too_many = good + ",extra"
    stray_quote = good.replace("user_a", '"us"er')
    content = "\n".join([header, good, too_many, stray_quote]) + "\n"
    parsed = _parse(spark, [("q.csv", 0, content)])
    problems = [r.problem for r in parsed.orderBy("line_no").collect()]
    assert problems == [None, CSV.PROBLEM_TOO_MANY_FIELDS, CSV.PROBLEM_UNBALANCED_QUOTE]
    assert CSV.quarantined_records(parsed).count() == 2
    assert CSV.parsed_records(parsed).count() == 1


def test_quotes_and_carriage_returns_inside_unquoted_text(spark):
    # Made-up fields: a quote that doesn't start its field, and a carriage return without a line feed.
    content = 'tweetid,tweet_text,user_screen_name\r\n1,5" tall,x\r\n2,ab\rcd,y\n3,"a ""b""",z\n'
    rows = _parse(spark, [("q.csv", 0, content), ("only_header.csv", 0, "tweetid,tweet_text\n")]).orderBy("line_no").collect()
    assert [(r.tweetid, r.tweet_text, r.user_screen_name, r.problem) for r in rows] == [
        ("1", '5" tall', "x", None), ("2", "ab\rcd", "y", None), ("3", 'a "b"', "z", None)]


def test_documents_are_cut_into_records_once(spark, capsys):
    parsed = _parse(spark, [("a.csv", 0, _doc(HEADER, RECORDS))])
    capsys.readouterr()
    parsed.where("problem is null").select("tweetid", "tweet_text").explain()
    assert capsys.readouterr().out.count("regexp_extract_all(regexp_replace(content") == 1


def test_release_documents_match_python_csv(spark, small_dir):
    from postlens.sources import tables

    docs = tables.release_csv(spark, small_dir)
    parsed = CSV.parse_documents(docs)
    clean = {(r.source_file, r.line_no): r for r in CSV.parsed_records(parsed).collect()}
    quarantined = {(r.source_file, r.line_no) for r in CSV.quarantined_records(parsed).collect()}
    for d in docs.collect():
        for n, rec in enumerate(_python_parse(d.content), start=1):
            key = (d.file_name, d.chunk_no * CSV.RECORD_SHIFT + n)
            if key in quarantined:
                continue
            got = clean[key]
            assert {c: got[c] for c in rec} == rec
