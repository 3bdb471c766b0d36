"""From raw documents to a training mix: quality, repeated lines, near-duplicates, benchmark leaks, source weights.

`run` applies the stages one after the other. Each stage's documents are written as Parquet below the session's
checkpoint folder and read again by the next one, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.llm.common import read_table
from postlens.llm.decontamination import decontaminate
from postlens.llm.line_dedup import without_repeated_lines
from postlens.llm.mixing import mixed_documents
from postlens.llm.quality import good_documents
from postlens.llm.simhash import without_near_duplicates
from postlens.sources.stages import keep


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality network scores at 0.3 or more.

    Each row is judged by its own text, repeated rows alike. A NULL text counts as an empty one. No documents give none.
    """
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(_spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """Take lines that five documents share out of all but the one with the largest id.

    Every row stays, even without a line. Rows without an id keep all lines; repeated rows lose the same ones.
    """
    return without_repeated_lines(docs)


def drop_near_duplicates(_spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Of repeated rows, one stays. NULL and empty texts are copies of each other. A row without an id only stays if no
    other of its group has one.
    """
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item. Documents without a text and NULL items match nothing."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(_spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """Draw every source's share of the mix. Documents that are taken twice appear twice.

    Repeated rows are drawn on their own. NULL is a source like others. Texts without words fill no share.
    """
    return mixed_documents(docs)


STAGES = [
    ("quality", drop_poor_documents),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
