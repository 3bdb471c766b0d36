"""Parse CSV documents held as text in a table column into post records.

Each input row is one whole CSV document: a header line, then records. The
parser is written in Spark's own expressions (regular expressions and array
functions), so it runs inside the JVM on every executor with no Python per
row:

1. a leading byte-order mark is removed;
2. the document is cut into records: fields separated by commas, a field
   either quoted (``"..."`` with ``""`` for a quote, commas and line breaks
   allowed inside) or unquoted (a quote further inside is then ordinary text);
   LF and CRLF both end a record, a lone CR is text, blank lines are skipped;
3. each record is cut into fields once, and quoted fields are unquoted;
4. values are matched to columns by header name, never by position; extra
   columns are dropped and missing trailing fields are NULL.

Records with more fields than the header, or with a quoted field that doesn't
end at its closing quote, are not guessed at: they are returned separately for
quarantine together with their file and document.

Record numbers: ``line_no`` is ``chunk_no * 2**32 + n`` where ``n`` counts the
document's records from 1. It follows file order (documents by ``chunk_no``,
records in document order) and needs no shuffle, so documents may be parsed
in any order and in any partition - in batch or as they stream in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.sources.tables import POST_COLUMNS

# Unquoted text: anything but a comma and a line end.
_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
# One CSV field: a quoted field or none, plus any text up to the next comma or
# line end (which makes a quoted field malformed).
_FIELD = r'(?:"(?:[^"]++|"")*+")?+' + _TEXT
# One record: fields separated by commas, ending before a line break.
RECORD_PATTERN = _FIELD + r"(?:," + _FIELD + r")*+"
# Fields of one record that has been given a leading comma.
FIELD_PATTERN = r",(" + _FIELD + r")"
QUOTED_FIELD = r'^"(?:[^"]++|"")*+"$'

RECORD_SHIFT = 2**32

PROBLEM_TOO_MANY_FIELDS = "more fields than header"
PROBLEM_UNBALANCED_QUOTE = "unbalanced quote"
# Flag of records that could not be parsed, which keeps them in a folder of their own.
QUARANTINED = "quarantined"


def split_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.nullif(F.when(field.rlike(QUOTED_FIELD), inner).otherwise(field), F.lit(""))


def _parse_record(record: Column) -> Column:
    """The record with its values and whether a quoted field is malformed. Its fields are cut out once."""
    return F.transform(F.array(split_fields(record)), lambda fields: F.struct(
        record.alias("record"), F.transform(fields, _unquote).alias("values"),
        F.exists(fields, lambda f: f.startswith('"') & ~f.rlike(QUOTED_FIELD)).alias("unbalanced"),
    ))[0]


def parse_documents(docs: DataFrame, columns: Sequence[str] = POST_COLUMNS) -> DataFrame:
    """All records of all documents, with a ``problem`` column (NULL when parsed cleanly).

    ``docs`` has ``file_name, chunk_no, content``. The result has ``source_file,
    chunk_no, line_no, record, problem, tweetid`` and one string column per
    name in ``columns``, taken by header name. Empty fields are NULL; other
    values are kept as written, untrimmed.
    """
    body = F.regexp_replace(F.col("content"), "^\ufeff", "")
    records = F.filter(
        F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0), lambda r: F.trim(r) != ""
    )
    per_doc = docs.select(
        F.col("file_name").alias("source_file"), "chunk_no", F.transform(records, _parse_record).alias("_records")
    )
    # The outer form keeps the planner from parsing all documents a second time, only to drop empty ones.
    exploded = per_doc.select(
        "source_file", "chunk_no", F.get("_records", F.lit(0))["values"].alias("_header"),
        F.posexplode_outer("_records").alias("_pos", "_record"),
    ).where(F.col("_pos") > 0)
    values = F.col("_record.values")
    problem = (
        F.when(F.size(values) > F.size("_header"), F.lit(PROBLEM_TOO_MANY_FIELDS))
        .when(F.col("_record.unbalanced"), F.lit(PROBLEM_UNBALANCED_QUOTE))
    )

    def by_name(name: str) -> Column:
        return F.get(values, F.array_position(F.col("_header"), name).cast("int") - 1)

    line_no = F.col("chunk_no").cast("bigint") * F.lit(RECORD_SHIFT) + F.col("_pos")
    return exploded.select(
        by_name("tweetid").alias("tweetid"),
        "source_file",
        "chunk_no",
        line_no.alias("line_no"),
        *[by_name(c).alias(c) for c in columns],
        F.col("_record.record").alias("record"),
        problem.alias("problem"),
    )


def flag_quarantined(parsed: DataFrame) -> DataFrame:
    """Parsed records with a flag for those that have a problem."""
    return parsed.withColumn(QUARANTINED, F.col("problem").isNotNull())


def parsed_records(parsed: DataFrame, columns: Sequence[str] = POST_COLUMNS) -> DataFrame:
    """Cleanly parsed records: ``tweetid, source_file, line_no`` and the post columns."""
    return parsed.where(F.col("problem").isNull()).select(
        "tweetid", "source_file", "line_no", *columns
    )


def quarantined_records(parsed: DataFrame) -> DataFrame:
    """Records that could not be parsed, with file, document, position and reason."""
    return parsed.where(F.col("problem").isNotNull()).select(
        "source_file", "chunk_no", "line_no", "record", "problem"
    )
