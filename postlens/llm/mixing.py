"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words. The expected number of copies of a document follows from its source's
target (and, if given, from its own weight). The whole part of that number is certain. The fractional part is the
probability of one further copy: documents are ranked by their random odds divided by their inclusion odds, and the
first ones whose words fill what the whole copies leave open are taken. One closing document, the one whose size is
nearest to the rest, ends the selection, so a source misses its target by little even if its documents are long.

Nothing needs one task to sort a source. Ranks fall into fixed buckets, and only sums of buckets are compared; each
bucket of each source is then ordered on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.common import ROW_KEY, read_table, uniform, with_row_keys, word_count
from postlens.sources.stages import keep

RANK_BUCKETS = 4096
LENGTH_WEIGHT = "_length_weight"
#: Levels of weight for each doubling.
LEVELS = 16


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Words to take from each source.

    `sizes` has one row per source with its `source_size`. Sources in code-point order, NULL last, take the weights
    in turn and share `share` times all words. No target exceeds `cap` times its source's size; what a capped source
    leaves goes to the others by weight. All windows here run over one small row per source.
    """
    everything, by_need = Window.partitionBy(), Window.orderBy("need", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limit = F.col("source_size") * float(cap)
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
              .withColumn("need", limit / F.col("weight")))
    # Sources whose cap is reached first come first. The level is the words per unit of weight of all later ones.
    before = F.coalesce(F.sum(limit).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * float(share)
    levels = ranked.withColumn("level", (total - before) / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("need"), F.col("level"))).over(everything)
    return levels.withColumn("common", level).select(
        "source", "source_size", F.least(limit, F.coalesce(F.col("common") * F.col("weight"), limit)).alias("target"))


def inclusion_rates(levels: DataFrame, targets: DataFrame, cap: int) -> DataFrame:
    """The rate of each source: a document's expected copies are the rate times its weight, but at most `cap`.

    `levels` has one row per source and level of weight, so these windows hold few rows. If the heaviest levels reach the
    cap, the lighter ones get what is left of the target. The rate is the one at which no further level does.
    """
    heaviest_first = Window.partitionBy("source").orderBy(F.desc("level"))
    capped = F.coalesce(F.sum("size").over(heaviest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("liked").over(heaviest_first.rowsBetween(0, Window.unboundedFollowing))
    open_levels = levels.withColumns({"capped": capped, "rest": rest}).alias("l").join(
        targets.alias("t"), F.col("l.source").eqNullSafe(F.col("t.source")))
    rate = F.try_divide(F.col("target") - cap * F.col("capped"), F.col("rest"))
    below = F.col("rate") * F.col("most") <= cap * (1 + 1e-9)
    return open_levels.withColumn("rate", rate).groupBy(F.col("t.source").alias("from")).agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.coalesce(F.max_by("rate", F.when(below, F.col("level"))), F.lit(1e99)).alias("rate"),
        F.coalesce(F.try_divide(F.first("target"), F.first("source_size")), F.lit(0.0)).alias("usual"))


def ranked(facts: DataFrame, targets: DataFrame, cap: int, seed: int) -> DataFrame:
    """Certain copies (`whole`) of every document, its `rank` for one more, and the `bucket` of that rank.

    Expected copies are the certain ones plus the probability of one more. Buckets follow the ranks, but are counted
    from the usual probability of the source, so they fill evenly whatever the target. Documents that have all their
    copies for certain have no rank and are spread over the buckets by chance. Documents without an id have the luck of
    their row.
    """
    luck = uniform("doc_id", F.when(F.col("doc_id").isNull(), F.col("row")), seed=seed)

    def odds(chance: Column) -> Column:
        return chance / (1 - chance)

    def further(expected: Column) -> Column:
        """Probability of one more copy than the whole ones."""
        return F.greatest(expected - F.floor(expected + 1e-9), F.lit(1e-12))

    def share(odds: Column) -> Column:
        return odds / (1 + odds)

    expected = F.least(F.lit(float(cap)), F.col("rate") * F.col("liking"))
    usual = F.least(F.lit(float(cap)), F.col("usual"))
    has_rank = F.col("whole") < cap
    return (facts.join(targets, F.col("source").eqNullSafe(F.col("from"))).drop("from")
            .withColumn("expected", expected)
            .withColumn("whole", F.floor(F.col("expected") + 1e-9))
            .withColumn("order", odds(luck) / odds(further(F.col("expected"))))
            .withColumn("rank", F.when(has_rank, share(F.col("order"))))
            .withColumn("place", F.when(has_rank, share(F.col("order") * odds(further(usual)))).otherwise(luck))
            .withColumn("bucket", F.floor(F.col("place") * RANK_BUCKETS))
            .select("row", "doc_id", "source", "size", "source_size", "target", "whole", "rank", "bucket"))


def mix(documents: DataFrame, weights: Sequence[float], share: float = 1.5, cap: int = 2, seed: int = 0,
        weight_column: str | None = None, key_column: str | None = None) -> DataFrame:
    """Copies to take of every document: row per document with doc_id, source, size, source_size, target, copies.

    `documents` needs doc_id, source and text; `weight_column` may name a positive weight that makes a document
    likelier than others of its source. `key_column` may name a saved number that tells all rows apart; it is returned
    too. A NULL or empty text has size 0 and gets whole copies only. A NULL source is
    a source of its own. Repeated rows count as separate documents. No document gets more than `cap` copies. An
    empty table gives an empty result.
    """
    weight = F.greatest(F.coalesce(F.col(weight_column).cast("double"), F.lit(0.0)), F.lit(1e-9)) \
        if weight_column else F.lit(1.0)
    facts = keep(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), weight.alias("liking"),
                             (F.col(key_column) if key_column else F.monotonically_increasing_id()).alias("row")))
    levels = keep(facts.groupBy("source", F.floor(F.log2("liking") * LEVELS).alias("level")).agg(
        F.sum("size").alias("size"), F.sum(F.col("size") * F.col("liking")).alias("liked"), F.max("liking").alias("most")))
    sizes = levels.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = inclusion_rates(levels, source_targets(sizes, weights, share, cap), cap)

    drawn = ranked(facts, targets, cap, seed)
    further = F.when(F.col("rank").isNotNull(), F.col("size")).otherwise(0)
    sums = drawn.groupBy("source", "bucket").agg(
        F.sum(further).alias("words"), F.sum(F.col("size") * F.col("whole")).alias("certain"),
        F.first("target").alias("goal"))
    of_source = Window.partitionBy("source")
    begin = F.sum("words").over(of_source.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select(F.col("source").alias("from"), F.col("bucket").alias("part"),
                       F.coalesce(begin, F.lit(0)).alias("begin"),
                       (F.col("goal") - F.sum("certain").over(of_source)).alias("open"))
    in_order = (Window.partitionBy("source", "bucket").orderBy("rank", "doc_id", "row")
                .rowsBetween(Window.unboundedPreceding, 0))
    filled = keep(drawn.join(sums, F.col("source").eqNullSafe(F.col("from")) & F.col("bucket").eqNullSafe(F.col("part")))
              .withColumn("end", F.col("begin") + F.sum(further).over(in_order))
              .withColumn("extra", F.col("rank").isNotNull() & (F.col("end") <= F.col("open")) & (F.col("size") > 0))
              .drop("from", "part", "begin", "end"))

    # The closing document: of those left, the one whose size comes nearest to the words still missing.
    missing = filled.groupBy("source").agg(
        (F.first("open") - F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))).alias("gap")) \
        .withColumnRenamed("source", "from")
    left = filled.where(F.col("rank").isNotNull() & ~F.col("extra") & (F.col("size") > 0))
    off = F.abs(F.col("gap") - F.col("size"))
    closing = (left.join(missing, F.col("source").eqNullSafe(F.col("from"))).where(off < F.col("gap"))
               .groupBy("source").agg(F.min(F.struct(off, "rank", "row")).alias("nearest"))
               .select(F.col("nearest.row").alias("row"), F.lit(1).alias("last")))
    copies = F.col("whole") + F.col("extra").cast("long") + F.coalesce("last", F.lit(0))
    return filled.join(closing, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"),
        *([F.col("row").alias(key_column)] if key_column else []))


def with_length_weights(documents: DataFrame) -> DataFrame:
    """The documents with a weight that grows by one with each doubling of their length: longer ones hold more context."""
    return documents.withColumn(LENGTH_WEIGHT, F.log2(F.coalesce(F.char_length("text"), F.lit(0)) + 2))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2, 1 in turn and share 150% of all words, at most two copies each.

    Longer documents are likelier to be drawn than others of their source.
    """
    mixed = mix(with_length_weights(read_table(spark, data_dir, "documents")), weights=(5, 2, 1), share=1.5, cap=2,
                weight_column=LENGTH_WEIGHT)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """The mix itself: every row as often as it was drawn, whether or not it has an id or shares it."""
    rows = with_row_keys(documents)
    drawn = mix(with_length_weights(rows), weights, key_column=ROW_KEY, weight_column=LENGTH_WEIGHT)
    copies = drawn.where("copies > 0").select(ROW_KEY, F.col("copies").alias("_times"))
    return (rows.join(copies, ROW_KEY).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times")))
            .select(*documents.columns))
