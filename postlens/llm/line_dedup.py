"""Drop lines that many documents repeat.

Line hashes are range-partitioned by hash and document, and sorted by position within a document, so a line that
a third of all documents hold is spread over many tasks. The first occurrence of a line in each document streams out
of that order; a count with partial sums finds the repeated lines. The few most common ones are broadcast, so no task
gets all places of one line. What comes back to a document is not text but a
compressed bitmap: 64 lines a word, only for words with dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.common import WHITE_SPACE, ascii_lower, read_table
from postlens.sources.stages import keep

LINE = ["hash", "hash2"]
#: A line is common if more than one in this many lines is equal to it. There are never more common lines than this.
MOST_COMMON = 200_000


def split_lines(text: Column) -> Column:
    """Lines of a text between line feeds; NULL and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(documents: DataFrame, min_length: int) -> DataFrame:
    """128-bit key hash, doc_id and position of every line whose key has at least `min_length` characters."""
    lines = documents.select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("pos", "line"))
    keys = lines.select("doc_id", "pos", ascii_lower(F.btrim("line", F.lit(WHITE_SPACE))).alias("key"))
    return keys.where(F.char_length("key") >= min_length).select(
        F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2"), "doc_id", "pos")


def dropped_lines(documents: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """Bitmaps of the lines to drop: doc_id and `dropped`, a map from word number to 64 bits.

    A line is dropped if its key has at least `min_length` characters, is found in at least `min_documents`
    documents, and the document isn't the one with the largest doc_id among them.
    """
    placed = keep(line_hashes(documents, min_length))
    in_document = F.row_number().over(Window.partitionBy(*LINE, "doc_id").orderBy("pos"))
    in_order = placed.repartitionByRange(*LINE, "doc_id").withColumn("first", in_document == 1)
    repeated = keep(in_order.groupBy(*LINE)
                    .agg(F.count_if("first").alias("documents"), F.count("*").alias("lines"), F.max("doc_id").alias("keeper"))
                    .where(F.col("documents") >= min_documents))
    # Lines with more than their share of all lines are few, so they are looked up without moving anything. The others
    # are spread evenly by their hash.
    common = F.col("lines") > placed.count() / MOST_COMMON
    looked_up = F.broadcast(repeated.where(common).select(*LINE, "keeper"))
    found = placed.join(looked_up, LINE).union(
        placed.join(looked_up, LINE, "left_anti").join(repeated.where(~common).select(*LINE, "keeper"), LINE))
    bit = F.expr("shiftleft(1L, pos % 64)")
    words = (found.where(F.col("doc_id") != F.col("keeper"))
             .groupBy("doc_id", F.expr("pos div 64").alias("word")).agg(F.bit_or(bit).alias("bits")))
    return words.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def kept_text(text: Column, dropped: Column) -> Column:
    """A text without the lines that its bitmap drops. Without a bitmap, the text as it is."""
    def stays(_line: Column, i: Column) -> Column:
        return F.coalesce(F.getbit(F.try_element_at(dropped, F.floor(i / 64)), i % 64), F.lit(0)) == 0

    return F.when(dropped.isNull(), text).otherwise(F.array_join(F.filter(split_lines(text), stays), "\n"))


def deduplicate_lines(documents: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """doc_id, n_lines, n_dropped and the `kept` text of every document.

    NULL and empty texts are one empty line, which stays. Repeated rows give the same result twice. Documents without
    an id keep all lines. An empty table gives an empty result.
    """
    texts = documents.select("doc_id", "text")
    joined = texts.join(dropped_lines(texts, min_length, min_documents), "doc_id", "left")
    dropped = F.aggregate(F.map_values("dropped"), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits))
    return joined.select(
        "doc_id", F.size(split_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(kept_text(F.col("text"), F.col("dropped")), F.lit("")).alias("kept"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with the lines that they keep, and n_chars to match. Every document stays, even with no line."""
    bitmaps = dropped_lines(documents).select(F.col("doc_id").alias("of"), "dropped")
    rows = documents.select(F.struct("*").alias("document")).join(bitmaps, F.col("document.doc_id") == F.col("of"), "left")
    text = kept_text(F.col("document.text"), F.col("dropped"))
    new = {"text": text, "n_chars": F.when(F.col("dropped").isNull(), F.col("document.n_chars"))
           .otherwise(F.char_length(text).cast("long"))}
    return rows.select(*[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in documents.columns])


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps after dropping lines of 40 characters or more that five documents share."""
    kept = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
