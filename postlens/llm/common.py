"""What the corpus operators share: reading tables, word rules, and stable random numbers per row."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.stages import keep

#: A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: The same white space, as the characters to strip from a line's ends.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Column that tells the rows of a table apart, whatever their ids.
ROW_KEY = "_row_key"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder of tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_row_keys(documents: DataFrame) -> DataFrame:
    """The documents with a ROW_KEY each. They are saved, so that every later read sees the same keys."""
    return keep(documents.withColumn(ROW_KEY, F.monotonically_increasing_id()))


def by_row_key(rows: DataFrame) -> DataFrame:
    """The rows with their ROW_KEY in place of their doc_id, for operators that report by doc_id."""
    return rows.withColumn("doc_id", F.col(ROW_KEY))


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is.

    For pure ASCII text this is `lower`, which is much faster than a character-by-character translation.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def uniform(*key: Column | str, seed: int = 0) -> Column:
    """A number in (0, 1) that depends on the key and seed alone, so reruns and retried tasks agree."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 12)
    return (bits.cast("double") + 0.5) / float(1 << 52)


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string")) % folds


def by_document(documents: DataFrame, inputs: list[Column | str], function: Callable, outputs: str) -> DataFrame:
    """Apply a pandas function to batches of (doc_id, inputs); it returns doc_id and `outputs`.

    Ids travel as text: pandas would turn them into floats as soon as one is missing, and large ones would change.
    """
    found = documents.select(F.col("doc_id").cast("string"), *inputs).mapInPandas(function, f"doc_id string, {outputs}")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def rows_where(documents: DataFrame, text: Column, judge: Callable[[list], Sequence[bool]]) -> DataFrame:
    """The rows whose `text` passes. `judge` gets the texts of a batch at a time.

    Rows pass through as they are, so they need no id, nothing is joined and nothing is written.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last = batch.num_columns - 1
            passed = pa.array([bool(p) for p in judge(batch.column(last).to_pylist())], pa.bool_())
            yield batch.select(list(range(last))).filter(passed)

    return documents.select("*", text.alias("_judged")).mapInArrow(of_batches, documents.schema)
