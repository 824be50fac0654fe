"""Dimensions of the star schema, built from the clean layer.

Natural keys are deduplicated with a shuffle on the key (partial aggregation first), and
ids come from :func:`wicketline.operators.keys.number_rows`, never from a one-partition
window. The calendar is numbered arithmetically: day n after the first has id n + 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_attributes
from ..operators.keys import number_rows
from .clean import OFFICIAL_ROLES

DATE_COLUMNS = (
    "date_id", "full_dt", "day", "month", "year", "quarter", "dayofweek", "dayofmonth", "dayofyear",
    "dayofweekname", "isweekend",
)
TEAM_COLUMNS = ("team_id", "team_name")
PLAYER_COLUMNS = ("player_id", "team_id", "player_name")
MATCH_TYPE_COLUMNS = ("match_type_id", "match_type")
REFEREE_COLUMNS = ("referee_id", "referee_name", "referee_type")
# Venue attributes the source never carries; declared by the model and left NULL.
VENUE_EMPTY_COLUMNS = (
    ("state", "string"), ("country", "string"), ("continent", "string"), ("end_names", "string"),
    ("capacity", "bigint"), ("pitch", "string"), ("flood_light", "boolean"), ("established_dt", "date"),
    ("playing_area", "string"), ("other_sports", "string"), ("curator", "string"),
    ("lattitude", "decimal(10,6)"), ("longitude", "decimal(10,6)"),
)
VENUE_COLUMNS = ("venue_id", "venue_name", "city") + tuple(n for n, _ in VENUE_EMPTY_COLUMNS)


def match_date_range(matches: DataFrame) -> DataFrame:
    """Smallest and largest non-NULL match date, one row."""
    return matches.agg(
        F.min("event_date").alias("min_event_date"), F.max("event_date").alias("max_event_date")
    )


def calendar_between(first: F.Column, last: F.Column, bounds: DataFrame, first_id: F.Column | int = 1) -> DataFrame:
    """Every day from ``first`` to ``last`` with its attributes; ids rise by one per day."""
    days = bounds.select(
        F.lit(first_id).cast("bigint").alias("_first_id"),
        first.alias("_first"),
        F.explode(F.sequence(first, last, F.expr("interval 1 day"))).alias("_d"),
    )
    return days.select(
        (F.col("_first_id") + F.datediff("_d", "_first")).cast("bigint").alias("date_id"),
        *date_attributes(F.col("_d")),
    )


def date_dim_full_range(matches: DataFrame) -> DataFrame:
    """Gap-free calendar from the earliest to the latest match date; id 1 is the earliest."""
    bounds = match_date_range(matches)
    return calendar_between(F.col("min_event_date"), F.col("max_event_date"), bounds)


def date_dim_from_calendar(calendar: DataFrame, column: str = "calendar_date") -> DataFrame:
    """One row per calendar literal, repeats kept, numbered in date order with NULLs last."""
    numbered = number_rows(calendar.select(F.col(column).alias("_d")), [F.col("_d").asc_nulls_last()], "date_id")
    return numbered.select("date_id", *date_attributes(F.col("_d")))


def team_names(matches: DataFrame) -> DataFrame:
    """Distinct non-NULL names from both sides of every header."""
    return (
        matches.select(F.explode(F.array("first_team", "second_team")).alias("team_name"))
        .where(F.col("team_name").isNotNull())
        .distinct()
    )


def team_dim(matches: DataFrame) -> DataFrame:
    """Teams numbered 1..n in code-point order of their names."""
    return number_rows(team_names(matches), [F.col("team_name")], "team_id").select(*TEAM_COLUMNS)


def player_pairs(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct (team id, player name) for team-sheet rows whose team is in the team dimension."""
    return (
        players.join(teams, players["country"] == teams["team_name"])
        .select("team_id", "player_name")
        .distinct()
    )


def player_dim(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct players per team, linked to the team dimension by exact team name."""
    pairs = player_pairs(players, teams)
    return number_rows(pairs, [F.col("team_id"), F.col("player_name")], "player_id").select(*PLAYER_COLUMNS)


def venue_pairs(matches: DataFrame) -> DataFrame:
    """Distinct (venue, city) with a missing city stored as 'NA'; no venue, no row."""
    return (
        matches.where(F.col("venue").isNotNull())
        .select(F.col("venue").alias("venue_name"), F.coalesce("city", F.lit("NA")).alias("city"))
        .distinct()
    )


def with_empty_venue_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "venue_id", "venue_name", "city", *[F.lit(None).cast(t).alias(n) for n, t in VENUE_EMPTY_COLUMNS]
    )


def venue_dim(matches: DataFrame) -> DataFrame:
    numbered = number_rows(venue_pairs(matches), [F.col("venue_name"), F.col("city")], "venue_id")
    return with_empty_venue_columns(numbered)


def match_types(matches: DataFrame) -> DataFrame:
    return matches.select("match_type").where(F.col("match_type").isNotNull()).distinct()


def match_type_dim(matches: DataFrame) -> DataFrame:
    return number_rows(match_types(matches), [F.col("match_type")], "match_type_id").select(*MATCH_TYPE_COLUMNS)


def official_roles(officials: DataFrame) -> DataFrame:
    """Distinct (name, role) from the five official columns, unpivoted; NULL names dropped."""
    return (
        officials.select(
            F.explode(
                F.array(*[F.struct(F.col(r).alias("referee_name"), F.lit(r).alias("referee_type")) for r in OFFICIAL_ROLES])
            ).alias("o")
        )
        .select("o.*")
        .where(F.col("referee_name").isNotNull())
        .distinct()
    )


def referee_dim(officials: DataFrame) -> DataFrame:
    """Officials dimension: one row per name and role."""
    roles = official_roles(officials)
    return number_rows(roles, [F.col("referee_type"), F.col("referee_name")], "referee_id").select(
        *REFEREE_COLUMNS
    )
