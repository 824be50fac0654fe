"""Scorecards and reports over the clean layer and the star schema.

Reports that follow "each match once" read only the latest document of each match
(:func:`wicketline.operators.latest.latest_raw`), so resends and live re-landings are not
counted twice. Compatible-mode scorecards read every document, as existing reports expect.
Per-delivery reports read header fields from the same raw row instead of joining back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import integer_at
from .clean import OFFICIAL_ROLES, clean_deliveries_corrected, delivery_grain, match_number
from .facts import ILLEGAL_BALL_EXTRAS

# Wicket kinds not credited to the bowler.
NOT_BOWLER_WICKETS = ("run out", "retired hurt", "retired out", "obstructing the field")
# Extras that count against the batting side but not the bowler.
NOT_BOWLER_RUNS = ("byes", "legbyes", "penalty")


def _has_any(extras: Column, keys: tuple[str, ...]) -> Column:
    return F.coalesce(F.exists(F.map_keys(extras), lambda k: k.isin(*keys)), F.lit(False))


def illegal_ball(extras: Column) -> Column:
    """True for a wide or no-ball."""
    return _has_any(extras, ILLEGAL_BALL_EXTRAS)


def batter_scores(deliveries: DataFrame, match_id: int | None = None) -> DataFrame:
    """Runs per match, team and batter over the crossed rows, as the compatible scorecard."""
    if match_id is not None:
        deliveries = deliveries.where(F.col("match_type_number") == F.lit(match_id))
    return (
        deliveries.groupBy("match_type_number", "team_name", "batter")
        .agg(F.sum("runs").cast("bigint").alias("score"))
        .orderBy("match_type_number", "team_name", "batter")
    )


def batter_scores_corrected(deliveries: DataFrame) -> DataFrame:
    """Runs, balls faced (wides excluded), fours and sixes, each delivery once."""
    return deliveries.groupBy("match_type_number", "team_name", "batter").agg(
        F.sum("runs_batter").cast("bigint").alias("score"),
        F.count_if(~_has_any(F.col("extras"), ("wides",))).cast("bigint").alias("balls"),
        F.count_if(F.col("runs_batter") == 4).cast("bigint").alias("fours"),
        F.count_if(F.col("runs_batter") == 6).cast("bigint").alias("sixes"),
    )


def team_totals(deliveries: DataFrame, match_id: int | None = None) -> DataFrame:
    """Batter runs plus extra runs per match and team over the crossed rows.

    NULL when a team has no extra runs at all: the compatible sum of two sums.
    """
    if match_id is not None:
        deliveries = deliveries.where(F.col("match_type_number") == F.lit(match_id))
    return deliveries.groupBy("match_type_number", "team_name").agg(
        (F.sum("runs") + F.sum("extra_runs")).cast("bigint").alias("total_score")
    )


def team_totals_corrected(deliveries: DataFrame) -> DataFrame:
    """Total, extras and wickets per match and team, each delivery once; never NULL."""
    return deliveries.groupBy("match_type_number", "team_name").agg(
        F.coalesce(F.sum("runs_total"), F.lit(0)).cast("bigint").alias("total_score"),
        F.coalesce(F.sum("runs_extras"), F.lit(0)).cast("bigint").alias("extras"),
        F.coalesce(F.sum("wicket_count"), F.lit(0)).cast("bigint").alias("wickets"),
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
    )


def innings_summary(deliveries: DataFrame) -> DataFrame:
    """One line per innings: runs, wickets, legal balls, overs and extras."""
    return deliveries.groupBy("match_type_number", "innings_index").agg(
        F.any_value("team_name").alias("team_name"),
        F.sum("runs_total").cast("bigint").alias("runs"),
        F.sum("wicket_count").cast("bigint").alias("wickets"),
        F.count_if(~illegal_ball(F.col("extras"))).cast("bigint").alias("legal_balls"),
        F.max("over").cast("bigint").alias("overs"),
        F.sum("runs_extras").cast("bigint").alias("extras"),
    )


def over_runs(deliveries: DataFrame) -> DataFrame:
    """Runs and wickets per over of each innings, with the innings' running total."""
    per_over = deliveries.groupBy("match_type_number", "innings_index", "over").agg(
        F.sum("runs_total").cast("bigint").alias("runs"),
        F.sum("wicket_count").cast("bigint").alias("wickets"),
    )
    so_far = (
        Window.partitionBy("match_type_number", "innings_index")
        .orderBy("over")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_over.withColumn("cumulative_runs", F.sum("runs").over(so_far).cast("bigint"))


def extras_by_type(extras: DataFrame) -> DataFrame:
    """Occurrences and runs per match type and extra type (rows carry ``match_type``)."""
    return extras.groupBy("match_type", "extra_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences"),
        F.sum("extra_runs").cast("bigint").alias("runs"),
    )


def dismissals_by_kind(wickets: DataFrame) -> DataFrame:
    """Wicket entries per match type and kind, and how many name a fielder."""
    return wickets.groupBy("match_type", "kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("wickets"),
        F.count_if(F.exists("fielders", lambda f: f.isNotNull())).cast("bigint").alias("with_fielder"),
    )


def bowler_figures(latest: DataFrame) -> DataFrame:
    """Legal balls, runs conceded and wickets credited per match and bowler."""
    balls = delivery_grain(latest)
    extras = F.col("d.extras")
    not_bowler = F.aggregate(
        F.array(*[F.coalesce(F.element_at(extras, F.lit(k)), F.lit(0)) for k in NOT_BOWLER_RUNS]),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    credited = F.size(
        F.filter(F.coalesce(F.col("d.wickets"), F.array()), lambda w: ~F.coalesce(w["kind"].isin(*NOT_BOWLER_WICKETS), F.lit(False)))
    )
    return balls.groupBy("match_type_number", F.col("d.bowler").alias("bowler")).agg(
        F.count_if(~illegal_ball(extras)).cast("bigint").alias("legal_balls"),
        F.sum(F.col("d.runs.total") - F.when(extras.isNull(), F.lit(0)).otherwise(not_bowler))
        .cast("bigint")
        .alias("runs_conceded"),
        F.sum(credited).cast("bigint").alias("wickets"),
    )


def team_results(headers: DataFrame) -> DataFrame:
    """Played, won, lost, tied, no result, drawn and other per team and season."""
    sides = headers.select(
        "season",
        "winner",
        "match_result",
        F.explode(
            F.array(
                F.struct(F.col("first_team").alias("team_name"), F.col("second_team").alias("opponent")),
                F.struct(F.col("second_team").alias("team_name"), F.col("first_team").alias("opponent")),
            )
        ).alias("s"),
    ).select("season", "winner", "match_result", "s.*").where(F.col("team_name").isNotNull())
    won = F.col("winner") == F.col("team_name")
    lost = ~won & (F.col("winner") == F.col("opponent"))
    rest = ~F.coalesce(won, F.lit(False)) & ~F.coalesce(lost, F.lit(False))
    tied = rest & (F.col("match_result") == "Tie")
    no_result = rest & (F.col("match_result") == "No Result")
    drawn = rest & (F.col("match_result") == "draw")
    return sides.groupBy("team_name", "season").agg(
        F.count(F.lit(1)).cast("bigint").alias("played"),
        F.count_if(won).cast("bigint").alias("won"),
        F.count_if(lost).cast("bigint").alias("lost"),
        F.count_if(tied).cast("bigint").alias("tied"),
        F.count_if(no_result).cast("bigint").alias("no_result"),
        F.count_if(drawn).cast("bigint").alias("drawn"),
        F.count_if(rest & ~F.coalesce(tied | no_result | drawn, F.lit(False))).cast("bigint").alias("other"),
    )


def head_to_head(headers: DataFrame) -> DataFrame:
    """Results between each unordered pair of different teams."""
    pairs = headers.where(
        F.col("first_team").isNotNull() & F.col("second_team").isNotNull() & (F.col("first_team") != F.col("second_team"))
    ).select(
        F.least("first_team", "second_team").alias("team_1"),
        F.greatest("first_team", "second_team").alias("team_2"),
        "winner",
    )
    one = F.col("winner") == F.col("team_1")
    two = F.col("winner") == F.col("team_2")
    return pairs.groupBy("team_1", "team_2").agg(
        F.count(F.lit(1)).cast("bigint").alias("matches"),
        F.count_if(one).cast("bigint").alias("team_1_wins"),
        F.count_if(two).cast("bigint").alias("team_2_wins"),
        F.count_if(~F.coalesce(one | two, F.lit(False))).cast("bigint").alias("other"),
    )


def toss_outcome(headers: DataFrame) -> DataFrame:
    """Decided matches per match type and toss decision, and how often the toss winner won."""
    decided = headers.where(F.col("match_result") == "Result Declared")
    return decided.groupBy("match_type", "toss_decision").agg(
        F.count(F.lit(1)).cast("bigint").alias("matches"),
        F.count_if(F.col("toss_winner") == F.col("winner")).cast("bigint").alias("toss_winner_won"),
    )


def venue_summary(headers: DataFrame, innings: DataFrame) -> DataFrame:
    """Matches per venue and city, and the mean first-innings score where there is one."""
    first = innings.where(F.col("innings_index") == 0).select("match_type_number", F.col("runs").alias("first_runs"))
    return (
        headers.join(first, "match_type_number", "left")
        .groupBy("venue", F.coalesce("city", F.lit("NA")).alias("city"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("matches"),
            F.avg("first_runs").cast("double").alias("avg_first_innings"),
        )
    )


def season_summary(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Matches, deliveries and runs per season, match type and gender."""
    per_match = deliveries.groupBy("match_type_number").agg(
        F.count(F.lit(1)).alias("n"), F.sum("runs_total").alias("r")
    )
    return (
        headers.join(per_match, "match_type_number", "left")
        .groupBy("season", "match_type", "gender")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("matches"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("deliveries"),
            F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("runs"),
        )
    )


def unpivot_officials(officials: DataFrame) -> DataFrame:
    """(match, name, role) for each non-NULL official of each document."""
    return (
        officials.select(
            "match_type_number",
            F.explode(
                F.array(*[F.struct(F.col(r).alias("referee_name"), F.lit(r).alias("referee_type")) for r in OFFICIAL_ROLES])
            ).alias("o"),
        )
        .select("match_type_number", "o.*")
        .where(F.col("referee_name").isNotNull())
    )


def official_appearances(officials: DataFrame) -> DataFrame:
    """Distinct matches per official and role."""
    return (
        unpivot_officials(officials)
        .select("referee_name", "referee_type", "match_type_number")
        .distinct()
        .groupBy("referee_name", "referee_type")
        .agg(F.count("match_type_number").cast("bigint").alias("matches"))
    )


def player_appearances(players: DataFrame) -> DataFrame:
    """Distinct matches and first and last match dates per team and player (rows carry event_date)."""
    return players.groupBy("country", "player_name").agg(
        F.count_distinct("match_type_number").cast("bigint").alias("matches"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def live_match_progress(raw: DataFrame, match_id: int) -> DataFrame:
    """Per landed document of one match: revision, landing time, deliveries, runs, result."""
    docs = raw.where(match_number(F.col("info")) == F.lit(match_id))
    outcome = F.try_variant_get(F.col("info"), "$.outcome", "variant")
    per_doc = docs.select(
        "stg_file_name", "stg_file_hashkey", "stg_file_row_number", "stg_landed_ts",
        integer_at(F.col("meta"), "$.revision").alias("revision"),
        (outcome.isNotNull() & ~F.coalesce(F.is_variant_null(outcome), F.lit(False))).alias("has_result"),
    )
    balls = (
        clean_deliveries_corrected(docs)
        .groupBy("stg_file_name", "stg_file_hashkey", "stg_file_row_number")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.sum("runs_total").alias("runs"))
    )
    return per_doc.join(balls, ["stg_file_name", "stg_file_hashkey", "stg_file_row_number"], "left").select(
        "stg_file_name",
        "stg_file_row_number",
        "revision",
        F.col("stg_landed_ts").alias("landed_ts"),
        F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        "has_result",
    )


def delivery_match_count(raw: DataFrame, headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Control totals: documents, matches with headers, matches with deliveries, delivery rows."""
    a = raw.agg(F.count(F.lit(1)).alias("raw_documents")).withColumn("_k", F.lit(1))
    b = headers.agg(F.count_distinct("match_type_number").alias("header_matches")).withColumn("_k", F.lit(1))
    c = deliveries.agg(
        F.count_distinct("match_type_number").alias("delivery_matches"), F.count(F.lit(1)).alias("delivery_rows")
    ).withColumn("_k", F.lit(1))
    # Three one-row aggregates side by side.
    return (
        a.join(b, "_k")
        .join(c, "_k")
        .select(*[F.col(x).cast("bigint").alias(x) for x in ("raw_documents", "header_matches", "delivery_matches", "delivery_rows")])
    )


def overcount_by_match(default_totals: DataFrame, corrected_totals: DataFrame) -> DataFrame:
    """Default against once-per-delivery team totals, per match and team."""
    d = default_totals.select("match_type_number", "team_name", F.col("total_score").alias("default_total"))
    c = corrected_totals.select(
        F.col("match_type_number").alias("c_match"), F.col("team_name").alias("c_team"),
        F.col("total_score").alias("corrected_total"),
    )
    on = d["match_type_number"].eqNullSafe(c["c_match"]) & d["team_name"].eqNullSafe(c["c_team"])
    return d.join(c, on, "left").select(
        "match_type_number", "team_name", "default_total", "corrected_total",
        (F.col("default_total") - F.col("corrected_total")).alias("difference"),
    )


def players_on_two_teams(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Player names held by two or more player-dimension rows, with their teams."""
    return (
        players.join(teams, "team_id", "left")
        .groupBy("player_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("team_id").cast("bigint").alias("teams"),
            F.sort_array(F.collect_set("team_name")).alias("team_names"),
        )
        .where(F.col("rows") >= 2)
        .select("player_name", "teams", "team_names")
    )


def matches_outside_calendar(headers: DataFrame, calendar: DataFrame, column: str = "calendar_date") -> DataFrame:
    """Matches whose date is NULL or missing from an explicit calendar."""
    days = calendar.select(F.col(column).alias("event_date")).where(F.col("event_date").isNotNull()).distinct()
    return (
        headers.groupBy("match_type_number", "event_date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("headers"))
        .join(days, "event_date", "left_anti")
        .select("match_type_number", "event_date", "headers")
    )


def duplicate_content_files(keys: DataFrame) -> DataFrame:
    """Contents found under two or more paths (``keys`` from landing.file_keys)."""
    return (
        keys.groupBy("hashkey")
        .agg(
            F.sort_array(F.collect_set("path")).alias("paths"),
            F.count_distinct("path").cast("bigint").alias("copies"),
            F.max("length").cast("bigint").alias("length"),
        )
        .where(F.col("copies") >= 2)
        .select("paths", "copies", "length")
    )


def resent_matches(raw: DataFrame) -> DataFrame:
    """Matches that arrived in more than one document, with their files and revisions."""
    docs = raw.select(
        match_number(F.col("info")).alias("match_type_number"),
        integer_at(F.col("meta"), "$.revision").alias("revision"),
        "stg_file_name",
        "stg_landed_ts",
    ).where(F.col("match_type_number").isNotNull())
    per_match = docs.groupBy("match_type_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"),
        F.count_distinct("revision").cast("bigint").alias("revisions"),
        F.max("revision").cast("bigint").alias("max_revision"),
        F.min("stg_landed_ts").alias("first_landed"),
        F.max("stg_landed_ts").alias("last_landed"),
    ).where(F.col("documents") >= 2)
    # Paths are made distinct per match first, so a heavily re-landed match is spread over
    # many tasks before its list is assembled.
    files = (
        docs.select("match_type_number", "stg_file_name").distinct()
        .groupBy("match_type_number")
        .agg(F.sort_array(F.collect_list("stg_file_name")).alias("files"))
    )
    return per_match.join(files, "match_type_number").select(
        "match_type_number", "documents", "revisions", "max_revision", "files", "first_landed", "last_landed"
    )


def dropped_matches(
    headers: DataFrame, deliveries: DataFrame, facts: DataFrame, dates: DataFrame, teams: DataFrame
) -> DataFrame:
    """Why each clean match has no default match fact: the first reason true for all its header copies."""
    missing = headers.join(
        facts.select(F.col("match_id").alias("match_type_number")).distinct(), "match_type_number", "left_anti"
    ).where(F.col("match_type_number").isNotNull())
    with_balls = deliveries.select("match_type_number").distinct().withColumn("has_balls", F.lit(True))
    day = dates.select(F.col("full_dt").alias("event_date")).distinct().withColumn("has_date", F.lit(True))
    names = teams.select("team_name").distinct()

    def known(col: str, flag: str) -> DataFrame:
        return names.select(F.col("team_name").alias(col)).withColumn(flag, F.lit(True))

    h = (
        missing.join(with_balls, "match_type_number", "left")
        .join(day, "event_date", "left")
        .join(known("first_team", "t1"), "first_team", "left")
        .join(known("second_team", "t2"), "second_team", "left")
        .join(known("toss_winner", "t3"), "toss_winner", "left")
        .join(known("winner", "t4"), "winner", "left")
    )
    def yes(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(False))

    per_match = h.groupBy("match_type_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("headers"),
        F.bool_or(yes("has_balls")).alias("has_balls"),
        F.bool_and(~yes("has_date")).alias("no_date"),
        F.bool_and(~(yes("t1") & yes("t2") & yes("t3"))).alias("no_team"),
        F.bool_and(~yes("t4")).alias("no_winner"),
        F.bool_and(F.col("city").isNull()).alias("no_city"),
    )
    reason = (
        F.when(~F.col("has_balls"), "no_deliveries")
        .when(F.col("no_date"), "no_date")
        .when(F.col("no_team"), "no_team")
        .when(F.col("no_winner"), "no_winner")
        .when(F.col("no_city"), "no_city")
        .otherwise("other")
    )
    return per_match.select("match_type_number", reason.alias("reason"), "headers")



def partnerships(latest: DataFrame) -> DataFrame:
    """Runs and deliveries per batting pair in each innings (pair order ignored)."""
    balls = delivery_grain(latest)
    batter, partner = F.col("d.batter"), F.col("d.non_striker")
    # least/greatest skip NULLs; a missing name stays NULL as the second of the pair.
    known = batter.isNotNull() & partner.isNotNull()
    pair = balls.select(
        "match_type_number",
        F.col("innings_index").cast("bigint").alias("innings_index"),
        "team_name",
        F.when(known, F.least(batter, partner)).otherwise(F.coalesce(batter, partner)).alias("batter_1"),
        F.when(known, F.greatest(batter, partner)).alias("batter_2"),
        F.col("d.runs.total").alias("runs_total"),
    )
    return pair.groupBy("match_type_number", "innings_index", "batter_1", "batter_2").agg(
        F.any_value("team_name").alias("team_name"),
        F.coalesce(F.sum("runs_total"), F.lit(0)).cast("bigint").alias("runs"),
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
    )


def fall_of_wickets(latest: DataFrame) -> DataFrame:
    """The team's score when each wicket fell, wickets numbered in batting order per innings."""
    balls = delivery_grain(latest).select(
        "match_type_number",
        F.col("innings_index").cast("bigint").alias("innings_index"),
        "team_name",
        "over",
        F.col("delivery_index").cast("bigint").alias("delivery_index"),
        F.col("d.runs.total").alias("runs_total"),
        F.col("d.wickets").alias("wickets"),
    )
    innings = Window.partitionBy("match_type_number", "innings_index")
    so_far = innings.orderBy("over", "delivery_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = balls.withColumn("score", F.coalesce(F.sum("runs_total").over(so_far), F.lit(0)).cast("bigint"))
    per_wicket = scored.select(
        "match_type_number", "innings_index", "team_name", "over", "delivery_index", "score",
        F.posexplode("wickets").alias("wicket_index", "w"),
    )
    order = innings.orderBy("over", "delivery_index", "wicket_index")
    return per_wicket.select(
        "match_type_number",
        "innings_index",
        "team_name",
        F.row_number().over(order).cast("bigint").alias("wicket_number"),
        F.col("w.player_out").alias("player_out"),
        F.col("w.kind").alias("kind"),
        "score",
        "over",
    )
