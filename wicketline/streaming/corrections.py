"""Corrections: facts of resent matches, brought in line with their latest document.

The refresh adds a match to the facts once and never looks at later resends. A corrections run
compares, for every match with new documents since the run before, the latest document of then
with the latest of now. Where they differ it works out the match's facts from the new document
alone, with the dimension ids as they are, and says delivery by delivery what has changed. All
replacements of a run become visible together. Other matches' facts aren't touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.latest import DOC_KEY, latest_documents
from ..operators.lookup import sized_broadcast
from ..plans import clean, facts
from ..plans.build import DIMENSIONS, Layout
from .increments import BATCH, INCREMENT, REPLACED, publish, published, upto, write_partition
from .ingest import BULK_BATCH
from .refresh import DELIVERED, complete, small

CORRECTIONS = "corrections"
REPORT = (
    "match_type_number bigint, old_revision bigint, new_revision bigint, deliveries_added bigint, deliveries_removed bigint, "
    "deliveries_changed bigint, old_runs bigint, new_runs bigint, old_wickets bigint, new_wickets bigint"
)


def resent(raw: DataFrame, since: int) -> DataFrame:
    """Matches whose latest document isn't the one it was after batch ``since``, with both."""
    old = latest_documents(raw.where(F.col(BATCH) <= since)).select(
        "match_type_number", F.struct("revision", *DOC_KEY).alias("old")
    )
    new = latest_documents(raw).select("match_type_number", F.struct("revision", *DOC_KEY).alias("new"))
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in DOC_KEY]
    return old.join(new, "match_type_number").where(~(same[0] & same[1] & same[2]))


def changes(raw: DataFrame, pairs: DataFrame) -> DataFrame:
    """What the new document of each match changed, delivery by delivery: one row per match."""
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("doc")) for s in ("old", "new")]))
    keys = pairs.select("match_type_number", sides.alias("s")).select(
        "match_type_number", "s.side", *[F.col(f"s.doc.{c}").alias(c) for c in DOC_KEY]
    )
    said = raw.join(sized_broadcast(keys), list(DOC_KEY))
    balls = clean.delivery_values(said, F.col("match_type_number"), F.col("side"))

    def of(side: str, value: Column) -> Column:
        return F.when(F.col("side") == side, value)

    told = F.struct("team_name", "value")
    per_ball = balls.groupBy("match_type_number", "innings_index", "over", "delivery_index").agg(
        *[F.max(of(s, told)).alias(s) for s in ("old", "new")],
        *[F.sum(of(s, F.col(c))).alias(f"{s}_{n}") for s in ("old", "new") for c, n in (("runs_total", "runs"), ("wicket_count", "wickets"))],
    )
    sums = [f"{s}_{n}" for n in ("runs", "wickets") for s in ("old", "new")]
    per_match = per_ball.groupBy("match_type_number").agg(
        F.count_if(F.col("old").isNull()).alias("deliveries_added"),
        F.count_if(F.col("new").isNull()).alias("deliveries_removed"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("deliveries_changed"),
        *[F.sum(c).alias(c) for c in sums],
    )
    counts = ["deliveries_added", "deliveries_removed", "deliveries_changed", *sums]
    return pairs.join(per_match, "match_type_number", "left").select(
        "match_type_number", F.col("old.revision").alias("old_revision"), F.col("new.revision").alias("new_revision"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def apply_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored facts of resent matches; one row per match that says what changed.

    Covers what was published since the run before (the first run: since the bulk load). Matches
    that were first seen since then are left as the refresh wrote them. A rerun without new files
    changes nothing and returns no row.
    """
    layout = Layout(root)
    complete(spark, layout)
    now = published(spark, layout)
    before = upto(spark, layout, CORRECTIONS, now)
    since = BULK_BATCH if before is None else before.agg(F.max(INCREMENT)).first()[0]
    if since >= now:
        return spark.createDataFrame([], REPORT)

    headers = upto(spark, layout, "match_detail_clean", now).select("match_type_number", BATCH)
    touched = headers.where(F.col(BATCH) > since).select("match_type_number").distinct()
    batches = small(spark, headers.join(touched, "match_type_number", "left_semi").select(BATCH).distinct())
    # Only the folders of batches that hold a document of these matches are read.
    raw = upto(spark, layout, "raw", now).join(batches.where(F.col(BATCH) <= now), BATCH, "left_semi")
    pairs = small(spark, resent(raw, since))

    number = now + 1
    current = raw.join(pairs.select(*[F.col(f"new.{c}").alias(c) for c in DOC_KEY]), list(DOC_KEY), "left_semi")
    dims = {d: upto(spark, layout, d, now) for d in DIMENSIONS}
    matches, deliveries = clean.clean_matches(current), clean.clean_deliveries(current)
    windows = matches.select(F.col("match_type_number").alias("match_id"), "load_window")
    replaced = {
        "match_fact": facts.match_fact(matches, deliveries, dims),
        "delivery_fact": facts.delivery_fact(deliveries, dims["team_dim"], dims["player_dim"]),
    }
    for table, fact in replaced.items():
        write_partition(fact.join(windows, "match_id"), layout.path(table), INCREMENT, number)
    matched = pairs.select(F.col("match_type_number").alias("match_id"))
    for table in (REPLACED, DELIVERED):
        write_partition(matched, layout.path(table), INCREMENT, number)
    write_partition(changes(raw, pairs), layout.path(CORRECTIONS), INCREMENT, number)
    publish(spark, layout, number)
    return upto(spark, layout, CORRECTIONS, number, after=now).drop(INCREMENT)
