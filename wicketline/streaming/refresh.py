"""The scheduled refresh: bring every layer up to date from newly landed files.

Order of one refresh: ingest stream -> clean feeds -> team, player, venue, match-type,
date and officials dimensions -> match fact -> delivery fact -> history -> publish.

Every raw row knows the clock-aligned five-minute window its file landed in (the bulk
load is window 0). The dimension and fact steps use those windows, so one refresh that
catches up on many windows (after a stop, or a slow run) writes exactly what a refresh
at the end of every window would have written:

* a new dimension key gets an id above every id before its window, in (window, key)
  order; ids once written never change;
* a match enters a fact at the first window in which it yields a fact row, computed over
  the rows and dimension keys that existed at the end of that window; later resends of
  a match already in the fact are applied by ``corrections`` only.

Each step writes one increment, named after the refresh's last ingest batch. Nothing is seen of
it before the refresh has ended and publishes all of them at once; a refresh that stops midway
leaves readers with the tables of the one before, and the next one writes the increment anew.

A refresh reads the clean rows of new batches only. What earlier rows still lack is kept in small
tables that are written anew each time: players whose team is unknown, and matches without a fact
with the team names that they wait for. Older documents are read for matches that enter a fact.
"""

from __future__ import annotations

import logging
import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import date_attributes
from ..operators.keys import next_id, number_rows
from ..operators.lookup import sized_broadcast
from ..plans import clean, facts
from ..plans.build import BUILD_ORDER, DIMENSIONS, Layout, run_side_by_side
from ..session import checkpoint_dir
from ..sources.documents import KNOWN, LOADED
from .increments import BATCH, INCREMENT, REPLACED, latest, publish, published, read, upto, write_partition
from .ingest import (
    BULK_BATCH,
    REFRESH_SECONDS,
    last_loaded,
    load_files,
    load_window,
    run_clean_feeds,
    run_ingest,
)

log = logging.getLogger(__name__)

WAITING_PLAYERS = "consumption/_waiting_players"
WAITING_MATCHES = "consumption/_waiting_matches"
# Matches whose delivery rows could not yet join any team or player.
WAITING_DELIVERIES = "consumption/_waiting_deliveries"
# One row per match in the delivery fact, so that no refresh has to read that fact.
DELIVERED = "consumption/_delivered_matches"
HISTORY = "refresh_history"


class Refresh:
    """What one refresh reads: rows of its new batches, and tables as the one before left them."""

    def __init__(self, spark: SparkSession, layout: Layout, number: int):
        self.spark, self.layout, self.number = spark, layout, number
        self.before = published(spark, layout)

    def new(self, table: str) -> DataFrame:
        return upto(self.spark, self.layout, table, self.number, after=self.before)

    def all(self, table: str) -> DataFrame:
        """Old and new rows, the ones that this refresh has written included."""
        return upto(self.spark, self.layout, table, self.number)

    def old(self, table: str) -> DataFrame | None:
        return upto(self.spark, self.layout, table, self.before)

    def waiting(self, table: str) -> DataFrame | None:
        return latest(self.spark, self.layout, table, self.before)

    def write(self, df: DataFrame, table: str) -> None:
        write_partition(df, self.layout.path(table), INCREMENT, self.number)


def _first_window(df: DataFrame, *keys: str) -> DataFrame:
    """Natural keys with the first window any row named them in."""
    return df.groupBy(*keys).agg(F.min("load_window").alias("load_window"))


def _append_keys(run: Refresh, table: str, keys: DataFrame, key_cols: list[str], id_col: str) -> None:
    """Give keys not yet in the dimension new ids in (window, key) order and store them."""
    old = run.old(table)
    start = 0
    if old is not None:
        keys = keys.join(old.select(*key_cols), key_cols, "left_anti")
        start = next_id(old, id_col)
    run.write(number_rows(keys, [F.col("load_window"), *[F.col(k) for k in key_cols]], id_col, start), table)


def refresh_team_dim(run: Refresh) -> None:
    names = run.new("match_detail_clean").select(
        F.explode(F.array("first_team", "second_team")).alias("team_name"), "load_window"
    ).where(F.col("team_name").isNotNull())
    _append_keys(run, "team_dim", _first_window(names, "team_name"), ["team_name"], "team_id")


def refresh_player_dim(run: Refresh) -> None:
    """A (team, player) pair enters once a team sheet names it and its team is in team_dim."""
    named = run.new("player_clean").where(F.col("country").isNotNull()).select("country", "player_name", "load_window")
    waiting = run.waiting(WAITING_PLAYERS)
    if waiting is not None:
        named = named.unionByName(waiting.select("country", "player_name", "load_window"))
    named = _first_window(named, "country", "player_name")
    teams = run.all("team_dim").select(F.col("team_name").alias("country"), "team_id", F.col("load_window").alias("team_window"))
    pairs = named.join(teams, "country").select(
        "team_id", "player_name", F.greatest("load_window", "team_window").alias("load_window")
    )
    _append_keys(run, "player_dim", pairs, ["team_id", "player_name"], "player_id")
    run.write(named.join(teams, "country", "left_anti"), WAITING_PLAYERS)


def refresh_venue_dim(run: Refresh) -> None:
    pairs = run.new("match_detail_clean").where(F.col("venue").isNotNull()).select(
        F.col("venue").alias("venue_name"), F.coalesce("city", F.lit("NA")).alias("city"), "load_window"
    )
    _append_keys(run, "venue_dim", _first_window(pairs, "venue_name", "city"), ["venue_name", "city"], "venue_id")


def refresh_match_type_dim(run: Refresh) -> None:
    types = run.new("match_detail_clean").where(F.col("match_type").isNotNull())
    _append_keys(run, "match_type_dim", _first_window(types, "match_type"), ["match_type"], "match_type_id")


def refresh_referee_dim(run: Refresh) -> None:
    officials = clean.match_officials(run.new("raw"))
    names = F.array(*[F.struct(F.col(r).alias("referee_name"), F.lit(r).alias("referee_type")) for r in clean.OFFICIAL_ROLES])
    roles = officials.select(F.explode(names).alias("o"), "load_window").select("o.*", "load_window")
    keys = ["referee_type", "referee_name"]
    _append_keys(run, "referee_dim", _first_window(roles.where(F.col("referee_name").isNotNull()), *keys), keys, "referee_id")


def refresh_date_dim(run: Refresh) -> None:
    """Extend the calendar to the new earliest and latest match dates, window by window.

    Days between the old and new extremes get ids above every old id, in (window, day)
    order. Only one row per window with new dates is ordered globally.
    """
    matches = run.new("match_detail_clean").where(F.col("event_date").isNotNull())
    per_window = matches.groupBy("load_window").agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    old = run.old("date_dim")
    start, old_lo, old_hi = 0, None, None
    if old is not None:
        bounds = old.agg(F.max("date_id"), F.min("full_dt"), F.max("full_dt")).first()
        start, old_lo, old_hi = int(bounds[0] or 0), bounds[1], bounds[2]
    lo0 = F.lit(old_lo).cast("date")
    hi0 = F.lit(old_hi).cast("date")
    upto = Window.orderBy("load_window").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("load_window").rowsBetween(Window.unboundedPreceding, -1)
    spans = per_window.select(
        "load_window",
        F.least(F.min("lo").over(upto), lo0).alias("cur_lo"),
        F.greatest(F.max("hi").over(upto), hi0).alias("cur_hi"),
        F.least(F.min("lo").over(before), lo0).alias("prev_lo"),
        F.greatest(F.max("hi").over(before), hi0).alias("prev_hi"),
    )
    first = F.col("prev_lo").isNull()
    ranges = F.when(first, F.array(F.struct(F.col("cur_lo").alias("a"), F.col("cur_hi").alias("b")))).otherwise(
        F.array(
            F.struct(F.col("cur_lo").alias("a"), F.date_sub("prev_lo", 1).alias("b")),
            F.struct(F.date_add("prev_hi", 1).alias("a"), F.col("cur_hi").alias("b")),
        )
    )
    days = (
        spans.select("load_window", F.explode(ranges).alias("r"))
        .where(F.col("r.a") <= F.col("r.b"))
        .select("load_window", F.explode(F.sequence("r.a", "r.b", F.expr("interval 1 day"))).alias("full_dt"))
        .groupBy("full_dt")
        .agg(F.min("load_window").alias("load_window"))
    )
    if old is not None:
        days = days.join(old.select("full_dt"), "full_dt", "left_anti")
    numbered = number_rows(days, [F.col("load_window"), F.col("full_dt")], "date_id", start)
    stored = numbered.select("date_id", *date_attributes(F.col("full_dt")), "load_window")
    run.write(stored, "date_dim")


def small(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A table of a few numbers per match, computed once and broadcast if it is small enough."""
    checkpoint_dir(spark)
    return sized_broadcast(df.checkpoint())


def _documents(run: Refresh, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers and delivery rows of the given matches, from the batches that hold them.

    The headers tell which batches these are. That small table meets both clean tables on the
    batch too, the column that they are stored by, so that Spark skips all other folders.
    """
    headers = run.all("match_detail_clean").where(F.col("match_type_number").isNotNull())
    deliveries = run.all("delivery_clean")
    if run.before is None:
        return headers, deliveries
    held = headers.select("match_type_number", BATCH).join(matches, "match_type_number", "left_semi").distinct()
    held = small(run.spark, held).where(F.col(BATCH) <= run.number)
    keys = ["match_type_number", BATCH]
    return headers.join(held, keys, "left_semi"), deliveries.join(held, keys, "left_semi")


def _without(matches: DataFrame, done: DataFrame | None) -> DataFrame:
    if done is None:
        return matches
    return matches.join(done.select(F.col("match_id").alias("match_type_number")), "match_type_number", "left_anti")


def refresh_match_fact(run: Refresh) -> None:
    """Append the match fact of every match not yet in it, as of its first yielding window."""
    dims = {d: run.all(d) for d in DIMENSIONS}
    fresh = run.new("match_detail_clean").where(F.col("match_type_number").isNotNull())
    names = dims["team_dim"].select("team_name")
    # Of a header's lookups, only those of its winner and toss winner can fail now and pass later.
    awaited = fresh.select("match_type_number", F.explode(F.array("winner", "toss_winner")).alias("team_name"))
    waiting = run.waiting(WAITING_MATCHES)
    candidates = fresh.select("match_type_number")
    if waiting is not None:
        waiting = waiting.select("match_type_number", "team_name")
        candidates = candidates.unionByName(waiting.join(names, "team_name", "left_semi").select("match_type_number"))
        awaited = awaited.unionByName(waiting)
    open_matches = _without(_without(candidates.distinct(), run.old("match_fact")), run.old(REPLACED))
    headers, deliveries = _documents(run, open_matches)
    # Window from which each header copy can pass every lookup of the fact. Its date, sides, type
    # and venue are in their dimensions from the window on in which it came itself.
    needed = reduce(Column.__and__, [F.col(c).isNotNull() for c in ("event_date", "first_team", "second_team", "match_type", "venue", "city")])
    teams = dims["team_dim"]
    h = (
        headers.where(needed)
        .join(teams.select(F.col("team_name").alias("toss_winner"), F.col("load_window").alias("w_toss")), "toss_winner")
        .join(teams.select(F.col("team_name").alias("winner"), F.col("load_window").alias("w_win")), "winner")
        .withColumn("w_header", F.greatest("load_window", "w_toss", "w_win"))
    )
    first_balls = deliveries.groupBy("match_type_number").agg(F.min("load_window").alias("w_balls"))
    entry = (
        h.join(first_balls, "match_type_number")
        .groupBy("match_type_number")
        .agg(F.min(F.greatest("w_header", "w_balls")).alias("w_entry"))
    )
    entry = small(run.spark, entry)
    headers = h.join(entry, "match_type_number").where(F.col("w_header") <= F.col("w_entry"))
    balls = deliveries.join(entry, "match_type_number").where(F.col("load_window") <= F.col("w_entry"))
    fact = facts.match_fact(headers, balls, dims).join(
        entry.select(F.col("match_type_number").alias("match_id"), F.col("w_entry").alias("load_window")),
        "match_id",
    )
    run.write(fact, "match_fact")
    awaited = awaited.where(F.col("team_name").isNotNull()).distinct().join(names, "team_name", "left_anti")
    run.write(_without(awaited, run.all("match_fact")), WAITING_MATCHES)


def refresh_delivery_fact(run: Refresh) -> None:
    """Append delivery facts of every match not yet in it, as of its first yielding window."""
    dims = {d: run.all(d) for d in DIMENSIONS}
    candidates = run.new("match_detail_clean").where(F.col("match_type_number").isNotNull()).select("match_type_number")
    waiting = run.waiting(WAITING_DELIVERIES)
    if waiting is not None:
        candidates = candidates.unionByName(waiting.select("match_type_number"))
    _, deliveries = _documents(run, _without(candidates.distinct(), run.old(DELIVERED)))
    teams = dims["team_dim"].select("team_name", "team_id", F.col("load_window").alias("w_team"))
    players = dims["player_dim"]
    name_windows = players.groupBy("player_name").agg(F.min("load_window").alias("w"))

    def named(role: str) -> DataFrame:
        return name_windows.select(F.col("player_name").alias(role), F.col("w").alias(f"w_{role}"))

    first = (
        deliveries.join(teams.select("team_name", "w_team"), "team_name")
        .join(named("bowler"), "bowler")
        .join(named("batter"), "batter")
        .join(named("non_striker"), "non_striker")
        .groupBy("match_type_number")
        .agg(F.min(F.greatest("load_window", "w_team", "w_bowler", "w_batter", "w_non_striker")).alias("w_entry"))
    )
    first = small(run.spark, first)
    rows = deliveries.join(first, "match_type_number").where(F.col("load_window") <= F.col("w_entry"))

    def role(name: str) -> DataFrame:
        return players.select(
            F.col("player_name").alias(name), F.col("player_id").alias(f"{name}_id"), F.col("load_window").alias(f"pw_{name}")
        )

    joined = (
        rows.join(teams, "team_name")
        .where(F.col("w_team") <= F.col("w_entry"))
        .join(role("bowler"), "bowler")
        .join(role("batter"), "batter")
        .join(role("non_striker"), "non_striker")
        .where(
            (F.col("pw_bowler") <= F.col("w_entry"))
            & (F.col("pw_batter") <= F.col("w_entry"))
            & (F.col("pw_non_striker") <= F.col("w_entry"))
        )
    )
    fact = joined.select(
        F.col("match_type_number").alias("match_id"),
        "team_id", "bowler_id", "batter_id", "non_striker_id", "over", "runs",
        F.coalesce("extra_runs", F.lit(0)).alias("extra_runs"),
        F.coalesce("extra_type", F.lit("None")).alias("extra_type"),
        F.coalesce("player_out", F.lit("None")).alias("player_out"),
        F.coalesce("player_out_kind", F.lit("None")).alias("player_out_kind"),
        F.col("w_entry").alias("load_window"),
    )
    run.write(fact, "delivery_fact")
    # Matches with delivery rows that still yield no fact row wait for new teams or players.
    run.write(first.select(F.col("match_type_number").alias("match_id")), DELIVERED)
    seen = deliveries.select("match_type_number").distinct()
    run.write(seen.join(first, "match_type_number", "left_anti"), WAITING_DELIVERIES)


def refresh_models(run: Refresh) -> None:
    """Dimensions (side by side, teams before players), then the match fact, then the delivery fact."""
    def teams_then_players() -> None:
        refresh_team_dim(run)
        refresh_player_dim(run)

    run_side_by_side(
        teams_then_players,
        lambda: refresh_venue_dim(run),
        lambda: refresh_match_type_dim(run),
        lambda: refresh_date_dim(run),
        lambda: refresh_referee_dim(run),
    )
    refresh_match_fact(run)
    refresh_delivery_fact(run)


def write_history(run: Refresh) -> None:
    """Store what the refresh picked up: one row per window in which files landed.

    A file is new if nothing had landed at its path before the window, overwritten if other bytes
    had, and unchanged if the same had. All of it is read from narrow columns of stored rows.
    """
    units = run.all("units").select("path", "hashkey", BATCH, "landings", "load_window", "status")
    fresh = units.where(F.col(BATCH) > run.before)
    landed = fresh.select("path", "hashkey", F.explode("landings").alias("landed_ts")).select(
        "path", "hashkey", load_window(F.col("landed_ts")).alias("load_window")
    ).distinct()
    earlier = units.join(sized_broadcast(landed.select("path").distinct()), "path", "left_semi")
    first = F.min("load_window").alias("first")
    bytes_first = earlier.groupBy("path", "hashkey").agg(first)
    path_first = bytes_first.groupBy("path").agg(F.min("first").alias("path_first"))
    window = F.col("load_window")
    files = landed.join(bytes_first, ["path", "hashkey"]).join(path_first, "path").groupBy("load_window").agg(
        F.count_if(window == F.col("path_first")).alias("files_new"),
        F.count_if((window > F.col("path_first")) & (window == F.col("first"))).alias("files_overwritten"),
        F.count_if(window > F.col("first")).alias("files_unchanged"),
    )
    documents = fresh.groupBy("load_window").agg(
        F.count_if(F.col("status") == LOADED).alias("documents_loaded"),
        F.count_if(~F.col("status").isin(LOADED, KNOWN)).alias("documents_rejected"),
    )
    history = files.join(documents, "load_window", "left")
    for table, name in (("match_fact", "match_facts"), ("delivery_fact", "delivery_facts")):
        added = run.new(table)
        if added is not None:
            history = history.join(added.groupBy("load_window").agg(F.count(F.lit(1)).alias(name)), "load_window", "left")
        else:
            history = history.withColumn(name, F.lit(0).cast("bigint"))
    counts = ("files_new", "files_overwritten", "files_unchanged", "documents_loaded", "documents_rejected", "match_facts", "delivery_facts")
    run.write(
        history.select(
            F.timestamp_seconds(window * REFRESH_SECONDS).alias("window_start"),
            *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts],
            (F.coalesce("documents_loaded", F.lit(0)) == 0).alias("skipped"),
        ),
        HISTORY,
    )


def complete(spark: SparkSession, layout: Layout) -> None:
    """Bring loaded batches that are not published yet into every layer, and publish them.

    Dimensions and facts are left as they are when no document came.
    """
    run = Refresh(spark, layout, last_loaded(spark, layout))
    if run.before is not None and run.number <= run.before:
        log.info("no file landed: nothing to refresh")
        return
    run_clean_feeds(spark, layout)
    if run.before is None or not run.new("raw").isEmpty():
        refresh_models(run)
    if run.before is not None:
        write_history(run)
    publish(spark, layout, run.number)


def initialize(spark: SparkSession, files: DataFrame, root: str) -> Layout:
    """Start a refreshed warehouse from a bulk load of ``files``, through the same feeds."""
    layout = Layout(root)
    if last_loaded(spark, layout) < BULK_BATCH:
        load_files(spark, files, layout, BULK_BATCH, bulk=True)
    complete(spark, layout)
    return layout


def refresh(spark: SparkSession, landing_path: str, root: str, listing: bool = True) -> DataFrame:
    """One scheduled refresh: load newly landed files and bring every layer up to date.

    Steps are skipped when their input has nothing new. Returns the row count per table.
    """
    layout = Layout(root)
    run_ingest(spark, landing_path, layout, listing=listing)
    complete(spark, layout)
    return table_counts(spark, layout)


def refresh_every(
    spark: SparkSession, landing_path: str, root: str, interval_seconds: int = 300, runs: int | None = None, listing: bool = True
) -> None:
    """Run :func:`refresh` on a fixed clock (every five minutes by default)."""
    done = 0
    while runs is None or done < runs:
        started = time.time()
        refresh(spark, landing_path, root, listing=listing)
        done += 1
        time.sleep(max(0.0, interval_seconds - (time.time() - started)))


def table_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """The published row count of every table."""
    frames = [
        read(spark, layout, t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in BUILD_ORDER
    ]
    return reduce(DataFrame.unionByName, frames)
