"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sources.stages import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that can be reached) for every node with a link.

    ``links`` has the columns a and b, numbers or strings. Each round connects every node's larger neighbours, then
    its smaller ones, to the smallest node known (alternating stars), until a round changes no row. Rounds grow with the
    logarithm of the longest chain. Minima are summed up before they are shuffled, so a node with very many links does
    not fill a task.
    """
    stars = keep(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct())
    while True:
        both = stars.union(stars.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("low")).withColumn("low", F.least("node", "low"))
        large = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        least = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(least, "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        before, stars = stars, keep(small.union(least).distinct())
        # Neither state holds a row twice. Equal numbers of rows are read from the files' footers.
        if stars.count() == before.count() and stars.join(before, ["node", "to"], "left_anti").isEmpty():
            return stars.select("node", F.col("to").alias("component"))
