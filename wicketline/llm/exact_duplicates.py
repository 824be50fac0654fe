"""Exact duplicates by merging runs of text digests in rounds.

Every text is normalised (white space deleted) and hashed with SHA-256. Documents are dealt
into runs. In each round, groups of ``FAN_IN`` neighbouring runs exchange their rows and are
merged: of equal digests one row stays, with the best document so far and the number of
copies. After the last round one run is left, spread over all partitions by digest. However
many copies one text has, a task merges at most ``FAN_IN`` rows of it per group of runs after
the first round, and the first round counts copies before the exchange.

Defined results for odd input: a null text counts as empty, and all texts without a visible
character are equal to each other. Among equals the longest original text stays, then the
smallest id; a null id ranks after all others. Repeated rows are copies of each other, and one
of them stays. Rows that share an id, null or not, but not a text are judged each by its own
text. A table without rows gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketline.llm.storage import sized, stored

SPACE = r"[\x20\x09-\x0D]+"
FAN_IN = 8
RUNS = 64


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, ""), 256))


def digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One narrow row per document: key, digest of the normalised text, rank for staying.

    The rank ends with a number of the row, which is only fixed once the result is stored.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(key).alias("key"),
        _digest(text).alias("digest"),
        F.struct(
            (-F.length(whole)).alias("shorter"), F.col(key).isNull().alias("no_key"), F.col(key).alias("key"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("rank"),
    )


def merge_runs(marked: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """Merge runs until one is left: one row per digest with the smallest rank and the copies."""
    run = marked.select(
        F.pmod(F.xxhash64("key"), F.lit(runs)).alias("run"), "digest", "rank", F.lit(1).cast("long").alias("copies")
    )
    while True:
        run = run.groupBy("run", "digest").agg(F.min("rank").alias("rank"), F.sum("copies").alias("copies"))
        if runs == 1:
            return run.select("digest", F.col("rank.key").alias("keep"), F.col("rank.row").alias("keep_row"), "copies")
        runs = -(-runs // fan_in)
        run = run.withColumn("run", F.floor(F.col("run") / fan_in))


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``keep`` (the key that stays), ``copies``, ``digest``, ``kept``.

    ``kept`` is true for exactly one row of each digest.
    """
    marked = stored(digests(docs, key, text), "text-digests")
    groups = merge_runs(marked)
    return marked.join(groups, "digest").select(
        "key", "keep", "copies", "digest", (F.col("rank.row") == F.col("keep_row")).alias("kept")
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without exact copies, all columns kept.

    Only the ids and digests of dropped documents are joined back, so texts move only where that
    list is too large to broadcast. Of rows that repeat the id and text that stay, the one with
    the longest original text is left.
    """
    found = find(docs, key, text).where("copies > 1").groupBy("key", "digest")
    pairs = found.agg(F.max("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1")
    pairs = stored(pairs.select(F.col("key").alias("_key"), F.col("digest").alias("_of"), "kept"), "dropped-copies")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(key).alias("_id"), _digest(text).alias("_digest"))
    same = F.col("_id").eqNullSafe(F.col("_key")) & (F.col("_digest") == F.col("_of"))
    others = rows.join(sized(pairs.drop("kept")), same, "left_anti").select("_row.*")
    repeated = pairs.where("kept").drop("kept")
    if repeated.isEmpty():
        return others
    whole = F.col("_row").getField(text)
    one = rows.join(sized(repeated), same, "left_semi").groupBy("_id", "_digest").agg(
        F.max_by("_row", F.struct(F.length(whole), whole)).alias("_row")
    )
    return others.union(one.select("_row.*"))
