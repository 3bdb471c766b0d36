"""Find credentials in documents, and tell live-looking ones from widely copied examples.

Three kinds are always reported: assignments such as `password=...`, access key ids, and long hexadecimal strings.
A fourth, any long token that mixes cases and digits, is too common in examples and sample files to report by its
form alone. Ownership decides: candidate hashes are counted by the distinct owners and repositories that hold them
over the whole corpus. A token is reported only if few owners have it, and these keep it in few repositories: a live
credential is not copied all over an owner's texts, an example is. Values never leave the first step; later
steps see their hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.common import read_table
from postlens.sources.stages import keep

#: Kinds in the order in which spans at one position are listed, with the pattern, the group that holds the value and
#: the least length of the value.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "token": (r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])"
              r"[A-Za-z0-9+/_-]{20,}", 0, 20),
}
BASE_KINDS = ("assign", "access", "hex")


def _matches(text: Column, order: int, pattern: str, group: int, least: int) -> Column:
    """All matches of one kind, each with the number of characters since the end of the previous match."""
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    found = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value")),
        lambda m: F.struct(F.lit(order).alias("kind"), F.char_length(m["gap"]).alias("gap"),
                           F.char_length(m["whole"]).alias("length"), F.xxhash64(m["value"]).alias("hash"),
                           (F.char_length(m["value"]) >= least).alias("valid")))
    return F.when(text.rlike(pattern), F.filter(found, lambda m: m["length"].isNotNull()))


def find_secrets(documents: DataFrame, owner: str = "source", repository: str = "doc_id",
                 most_owners: int = 1, most_repositories: int = 20) -> DataFrame:
    """Secrets per document: doc_id and `spans`, an array of (start, kind, end, owners, repositories).

    `kind` numbers the entries of KINDS; positions count code points and `end` is exclusive. `owners` and
    `repositories` say how many distinct ones hold the same value anywhere; a row without an owner counts as owned by
    one unknown owner. Tokens are listed only if at most `most_owners` owners have them in at most `most_repositories`
    repositories, and no other span overlaps.
    NULL and empty texts have no spans. Repeated rows are reported each. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = [F.coalesce(_matches(text, n, *kind), F.array()) for n, kind in enumerate(KINDS.values())]
    # Only short rows without text are kept. The row number is saved with them, so later steps agree on it.
    scanned = keep(documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col(owner).cast("string").alias("owner"),
        F.col(repository).cast("string").alias("repository"), F.concat(*kinds).alias("found")))

    each = scanned.select("row", "owner", "repository", F.posexplode("found").alias("place", "m")).select(
        "row", "owner", "repository", "place", "m.*")
    passed = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("place"))
    placed = (each.withColumn("end", passed).withColumn("start", F.col("end") - F.col("length")).where("valid")
              .select("row", "owner", "repository", "kind", "hash", "start", "end"))
    holders = placed.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
    known = (holders.groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
             .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    spans = placed.join(known, "hash").groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", "kind", "end", "owners", "repositories"))).alias("spans"))

    token, base = list(KINDS).index("token"), lambda s: s["kind"] < len(BASE_KINDS)
    firm = F.filter("spans", base)
    free = F.filter("spans", lambda s: base(s) | (
        (s["kind"] == token) & (s["owners"] <= most_owners) & (s["repositories"] <= most_repositories)
        & ~F.exists(firm, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))
    return scanned.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id", F.coalesce(free, F.filter("spans", base), F.array()).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-separated."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document. Sources are the owners, documents the repositories."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}")
              for n, kind in enumerate(BASE_KINDS)]
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    shared = F.filter("spans", lambda s: s["owners"] > 1)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), F.size(shared).cast("long").alias("n_copied"))
