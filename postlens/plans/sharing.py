"""Tables for use outside the project: the combined table without any handle, and term counts for topic models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import columns as C
from postlens.operators.lookups import broadcast_if_small
from postlens.operators.numbering import number_sorted_keys
from postlens.plans.accounts import LINK_PATTERN
from postlens.sources.stages import keep

# Columns that can tell who an account is.
REVEALING = ("user_screen_name", "user_reported_location", "follower_count")
# What stands for a handle in a text.
SOMEONE = "user"
WORD_OR_REST = r"[A-Za-z0-9_]+|[^A-Za-z0-9_]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def new_names(names: DataFrame, secret: str) -> DataFrame:
    """``user_screen_name -> user_name`` with a number for every distinct name, in an order that tells nothing about it.

    Numbers follow a digest of the name and a secret. Who has neither the secret nor this table can't undo them. NULL
    counts as one name.
    """
    def digest(name: str) -> Column:
        return F.sha2(F.concat(F.lit(secret), F.when(F.col(name).isNull(), "-").otherwise(F.concat(F.lit("+"), F.col(name)))), 256)

    known = keep(names.select("user_screen_name").distinct().withColumn("_digest", digest("user_screen_name")))
    numbers = number_sorted_keys(known, "_digest", "_number")
    return known.join(numbers, "_digest").select("user_screen_name", C.alias_label("_number").alias("user_name"))


def without_handles(texts: DataFrame, names: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and ``text``, where ``user`` stands for every word after an ``@`` and every word that is a screen name.

    A word is a longest run of ASCII letters, digits and underscores; the case of A-Z is ignored. The names are joined to
    the distinct words of each text, so any number of them can be looked up. NULL texts stay NULL.
    """
    words = texts.select(key, F.explode(F.array_distinct(F.regexp_extract_all(
        _ascii_lower(F.col(text)), F.lit("[a-z0-9_]+"), 0))).alias("_word"))
    lower = keep(names.where("user_screen_name is not null").select(
        _ascii_lower(F.col("user_screen_name")).alias("_word")).distinct())
    found = words.join(broadcast_if_small(lower), "_word").groupBy(key).agg(F.collect_set("_word").alias("_names"))
    parts = F.regexp_extract_all(text, F.lit(WORD_OR_REST), 0)

    def replaced(part: Column, place: Column) -> Column:
        after_at = F.coalesce(F.endswith(F.get(F.col("_parts"), place - 1), F.lit("@")), F.lit(False))
        named = F.coalesce(F.array_contains("_names", _ascii_lower(part)), F.lit(False))
        return F.when(part.rlike("^[A-Za-z0-9_]") & (after_at | named), SOMEONE).otherwise(part)

    return texts.select(key, parts.alias("_parts")).join(found, key, "left").select(
        key, F.array_join(F.transform("_parts", replaced), "").alias(text))


def anonymised(days: DataFrame, secret: str) -> tuple[DataFrame, DataFrame]:
    """The combined table without handles, locations and follower counts, and the list of new names."""
    rows = keep(days.withColumn("_row", F.monotonically_increasing_id()))
    names = keep(new_names(rows, secret))
    texts = without_handles(rows, names, "_row", "comb_text")
    renamed = rows.drop("comb_text", "user_name").join(
        broadcast_if_small(names.withColumnRenamed("user_screen_name", "_name")), F.col("user_screen_name").eqNullSafe(F.col("_name")))
    kept = [c for c in days.columns if c not in REVEALING]
    return renamed.join(texts, "_row").select(*kept), names


def term_matrix(posts: DataFrame, least: int = 10, most_share: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """How often each account uses each term per day and language, and the vocabulary with its document counts.

    A document is all posts of an account on a day in a language. Terms are runs of letters in lower case, without links
    and handles. A language keeps a term if at least ``least`` of its documents and at most the share ``most_share`` of
    them have it. Posts without a text are left out.
    """
    document = ("user_screen_name", "date", "tweet_language")
    texts = posts.where("tweet_text is not null").select(*document, "tweet_text")
    plain = F.regexp_replace(F.regexp_replace("tweet_text", LINK_PATTERN, " "), "@[A-Za-z0-9_]*", " ")
    # Texts are brought together by document before they are cut up: one text is far smaller than a row for each term.
    counts = keep(texts.repartition(*document).select(*document, F.explode(F.regexp_extract_all(plain, F.lit(r"\p{L}+"), 0)).alias("term")).groupBy(
        *document, F.lower("term").alias("term")).agg(F.count(F.lit(1)).alias("n")))
    documents = texts.select(*document).distinct().groupBy("tweet_language").agg(F.count(F.lit(1)).alias("all_documents"))
    vocabulary = keep(counts.groupBy("tweet_language", "term").agg(F.count(F.lit(1)).alias("documents"))
                      .where(F.col("documents") >= least)
                      .join(F.broadcast(documents), "tweet_language")  # one row per language
                      .where(F.col("documents") <= most_share * F.col("all_documents")).drop("all_documents"))
    kept = broadcast_if_small(vocabulary.select("tweet_language", "term"))
    return counts.join(kept, ["tweet_language", "term"]).select(*document, "term", "n"), vocabulary
