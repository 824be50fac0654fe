"""Clean layer: flat tables read out of the raw documents.

Every function takes raw-table rows (``meta``, ``info``, ``innings`` as VARIANT plus
lineage) and returns flat rows. Each root is cast once to a typed struct with
``try_variant_get``, so a field of the wrong type becomes NULL without losing the rest,
and the flatten steps are Generate nodes in one stage: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import (
    DELIVERY_TYPE,
    INFO_TYPE,
    INNINGS_TYPE,
    INNINGS_VALUES_TYPE,
    PLAYERS_TYPE,
    capitalize_first,
    integer_at,
    iso_date,
    null_tokens_to_null,
    text_at,
)

LINEAGE = ("stg_file_name", "stg_file_row_number", "stg_file_hashkey", "stg_modified_ts")
# Identifies one document: its file (path and content) and its position in the file.
DOC_KEY = ("stg_file_name", "stg_file_hashkey", "stg_file_row_number")

MATCH_COLUMNS = (
    "match_type_number", "event_name", "match_stage", "event_date", "event_year", "event_month",
    "event_day", "match_type", "season", "team_type", "overs", "city", "venue", "gender",
    "first_team", "second_team", "match_result", "winner", "toss_winner", "toss_decision",
) + LINEAGE

PLAYER_COLUMNS = ("match_type_number", "country", "player_name") + LINEAGE

DELIVERY_COLUMNS = (
    "match_type_number", "team_name", "over", "bowler", "batter", "non_striker", "runs", "extras",
    "total", "extra_type", "extra_runs", "player_out", "player_out_kind", "player_out_fielders",
    "innings_index", "delivery_index",
) + LINEAGE

DELIVERY_CORRECTED_COLUMNS = (
    "match_type_number", "innings_index", "team_name", "over", "delivery_index", "batter", "bowler",
    "non_striker", "runs_batter", "runs_extras", "runs_total", "extras", "wicket_count",
) + LINEAGE

OFFICIAL_ROLES = ("match_referee", "reserve_umpire", "tv_umpire", "first_umpire", "second_umpire")


# Carried along when present: landing time, the refresh window a row was loaded in, and
# the ingest batch that loaded its document (lets a refresh read only the batches it needs).
CARRIED = ("stg_landed_ts", "load_window", "ingest_batch")


def _lineage(df: DataFrame) -> list[Column]:
    """Lineage columns, plus the carried ones the input has."""
    return [F.col(c) for c in LINEAGE + CARRIED if c in df.columns]


def match_number(info: Column) -> Column:
    return integer_at(info, "$.match_type_number")


def _text(c: Column) -> Column:
    return null_tokens_to_null(c)


def clean_matches(raw: DataFrame) -> DataFrame:
    """One header row per document, with the stage, result and winner rules.

    * match_stage: the event's match number as text, else its stage, else 'NA'
    * event_date: the first of ``dates``; first_team, second_team: ``teams`` in listing order
    * match_result: 'Result Declared' with a winner; 'Tie' and 'No Result' for those
      results; otherwise the result as written (possibly NULL)
    * winner: the winner, else 'NA'; toss_decision: first letter upper-cased
    * Text equal to a null token reads as NULL.
    """
    i = F.try_variant_get(F.col("info"), "$", INFO_TYPE)
    event_date = iso_date(_text(F.get(i["dates"], 0)))
    winner = _text(i["outcome"]["winner"])
    result = _text(i["outcome"]["result"])
    return raw.select(
        i["match_type_number"].alias("match_type_number"),
        _text(i["event"]["name"]).alias("event_name"),
        F.coalesce(_text(i["event"]["match_number"]), _text(i["event"]["stage"]), F.lit("NA")).alias(
            "match_stage"
        ),
        event_date.alias("event_date"),
        F.year(event_date).cast("bigint").alias("event_year"),
        F.month(event_date).cast("bigint").alias("event_month"),
        F.dayofmonth(event_date).cast("bigint").alias("event_day"),
        _text(i["match_type"]).alias("match_type"),
        _text(i["season"]).alias("season"),
        _text(i["team_type"]).alias("team_type"),
        i["overs"].alias("overs"),
        _text(i["city"]).alias("city"),
        _text(i["venue"]).alias("venue"),
        _text(i["gender"]).alias("gender"),
        _text(F.get(i["teams"], 0)).alias("first_team"),
        _text(F.get(i["teams"], 1)).alias("second_team"),
        F.when(winner.isNotNull(), "Result Declared")
        .when(result == "tie", "Tie")
        .when(result == "no result", "No Result")
        .otherwise(result)
        .alias("match_result"),
        F.coalesce(winner, F.lit("NA")).alias("winner"),
        _text(i["toss"]["winner"]).alias("toss_winner"),
        capitalize_first(_text(i["toss"]["decision"])).alias("toss_decision"),
        *_lineage(raw),
    )


def clean_players(raw: DataFrame, header: dict[str, Column] | None = None) -> DataFrame:
    """One row per match, team and listed name; the team is the team-sheet key as written."""
    header = header or {}
    sheets = raw.select(
        match_number(F.col("info")).alias("match_type_number"),
        F.explode(F.try_variant_get(F.col("info"), "$.players", PLAYERS_TYPE)).alias("country", "names"),
        *[c.alias(n) for n, c in header.items()],
        *_lineage(raw),
    )
    return sheets.select(
        "match_type_number", "country", F.explode("names").alias("player_name"), *header.keys(), *_lineage(raw)
    )


def delivery_grain(raw: DataFrame, *header: Column) -> DataFrame:
    """One row per delivery: match, innings position, team, one-based over, position in the over.

    ``d`` is the typed delivery struct. Innings or overs without deliveries give no row.
    """
    innings = raw.select(
        match_number(F.col("info")).alias("match_type_number"),
        *header,
        *_lineage(raw),
        F.posexplode(F.try_variant_get(F.col("innings"), "$", INNINGS_TYPE)).alias("innings_index", "inn"),
    )
    overs = innings.select(
        "*", F.col("inn.team").alias("team_name"), F.explode("inn.overs").alias("ov")
    ).drop("inn")
    return overs.select(
        "*", (F.col("ov.over") + 1).alias("over"), F.posexplode("ov.deliveries").alias("delivery_index", "d")
    ).drop("ov")


def clean_deliveries(raw: DataFrame) -> DataFrame:
    """Ball-by-ball rows crossed with extras members and wicket entries.

    A ball with e extras members and w wickets gives max(e,1) * max(w,1) rows; absent or
    empty extras or wickets give one row with NULLs in their columns.
    """
    balls = delivery_grain(raw)
    crossed = balls.select(
        "*", F.explode_outer("d.extras").alias("extra_type", "extra_runs")
    ).select("*", F.explode_outer("d.wickets").alias("w"))
    return crossed.select(
        "match_type_number",
        "team_name",
        "over",
        F.col("d.bowler").alias("bowler"),
        F.col("d.batter").alias("batter"),
        F.col("d.non_striker").alias("non_striker"),
        F.col("d.runs.batter").alias("runs"),
        F.col("d.runs.extras").alias("extras"),
        F.col("d.runs.total").alias("total"),
        "extra_type",
        "extra_runs",
        F.col("w.player_out").alias("player_out"),
        F.col("w.kind").alias("player_out_kind"),
        F.col("w.fielders").alias("player_out_fielders"),
        F.col("innings_index").cast("bigint").alias("innings_index"),
        F.col("delivery_index").cast("bigint").alias("delivery_index"),
        *_lineage(raw),
    )


def clean_deliveries_corrected(raw: DataFrame, with_teams: bool = False) -> DataFrame:
    """One row per delivery, extras kept as a map and wickets counted.

    ``with_teams`` adds the document's first and second team, read in the same pass.
    """
    header = []
    if with_teams:
        teams = F.try_variant_get(F.col("info"), "$.teams", "array<string>")
        header = [_text(F.get(teams, 0)).alias("first_team"), _text(F.get(teams, 1)).alias("second_team")]
    balls = delivery_grain(raw, *header)
    wickets = F.col("d.wickets")
    return balls.select(
        "match_type_number",
        F.col("innings_index").cast("bigint").alias("innings_index"),
        "team_name",
        "over",
        F.col("delivery_index").cast("bigint").alias("delivery_index"),
        F.col("d.batter").alias("batter"),
        F.col("d.bowler").alias("bowler"),
        F.col("d.non_striker").alias("non_striker"),
        F.col("d.runs.batter").alias("runs_batter"),
        F.col("d.runs.extras").alias("runs_extras"),
        F.col("d.runs.total").alias("runs_total"),
        F.col("d.extras").alias("extras"),
        F.when(wickets.isNull(), F.lit(0)).otherwise(F.size(wickets)).cast("bigint").alias("wicket_count"),
        *[c for c in ("first_team", "second_team") if with_teams],
        *_lineage(raw),
    )


def delivery_values(raw: DataFrame, *header: Column) -> DataFrame:
    """One row per delivery with everything it says, as JSON text whose keys are in order.

    Equal texts mean equal deliveries, whatever order their keys were written in. The rows are
    numbered as in :func:`clean_deliveries_corrected`, whose runs and wickets they carry.
    """
    innings = raw.select(
        *header, F.posexplode(F.try_variant_get(F.col("innings"), "$", INNINGS_VALUES_TYPE)).alias("innings_index", "inn")
    )
    overs = innings.select("*", F.explode("inn.overs").alias("ov"))
    balls = overs.select("*", F.posexplode("ov.deliveries").alias("delivery_index", "value"))
    d = F.try_variant_get(F.col("value"), "$", DELIVERY_TYPE)
    return balls.select(
        *[c for c in innings.columns if c != "inn"], F.col("inn.team").alias("team_name"), (F.col("ov.over") + 1).alias("over"),
        "delivery_index", F.to_json("value").alias("value"), d["runs"]["total"].alias("runs_total"),
        F.coalesce(F.array_size(d["wickets"]), F.lit(0)).alias("wicket_count"),
    )


def header_fields(raw_info: Column) -> dict[str, Column]:
    """Header fields that per-delivery reports carry, read from the same document."""
    return {
        "match_type": text_at(raw_info, "$.match_type"),
        "event_date": iso_date(text_at(raw_info, "$.dates[0]")),
    }


def delivery_extras(raw: DataFrame, header: dict[str, Column] | None = None) -> DataFrame:
    """One row per member of a delivery's extras object: type as written and runs.

    ``header`` maps names to expressions over the same raw row, carried along.
    """
    header = header or {}
    balls = delivery_grain(raw, *[c.alias(n) for n, c in header.items()])
    return balls.select(
        "match_type_number",
        "team_name",
        F.col("innings_index").cast("bigint").alias("innings_index"),
        "over",
        F.col("delivery_index").cast("bigint").alias("delivery_index"),
        F.explode("d.extras").alias("extra_type", "extra_runs"),
        *header.keys(),
        *_lineage(raw),
    )


def delivery_wickets(raw: DataFrame, header: dict[str, Column] | None = None) -> DataFrame:
    """One row per wicket entry: who, how, the fielders' names in order, and the bowler."""
    header = header or {}
    balls = delivery_grain(raw, *[c.alias(n) for n, c in header.items()])
    per_wicket = balls.select("*", F.posexplode("d.wickets").alias("wicket_index", "w"))
    fielders = F.try_variant_get(F.col("w.fielders"), "$", "array<struct<name:string>>")
    return per_wicket.select(
        "match_type_number",
        "team_name",
        F.col("innings_index").cast("bigint").alias("innings_index"),
        "over",
        F.col("delivery_index").cast("bigint").alias("delivery_index"),
        F.col("wicket_index").cast("bigint").alias("wicket_index"),
        F.col("w.player_out").alias("player_out"),
        F.col("w.kind").alias("kind"),
        F.coalesce(F.transform(fielders, lambda f: f["name"]), F.array().cast("array<string>")).alias(
            "fielders"
        ),
        F.col("d.bowler").alias("bowler"),
        *header.keys(),
        *_lineage(raw),
    )


def match_officials(raw: DataFrame) -> DataFrame:
    """Referee, reserve umpire, TV umpire and the two field umpires of each document."""
    info = F.col("info")
    return raw.select(
        match_number(info).alias("match_type_number"),
        text_at(info, "$.officials.match_referees[0]").alias("match_referee"),
        text_at(info, "$.officials.reserve_umpires[0]").alias("reserve_umpire"),
        text_at(info, "$.officials.tv_umpires[0]").alias("tv_umpire"),
        text_at(info, "$.officials.umpires[0]").alias("first_umpire"),
        text_at(info, "$.officials.umpires[1]").alias("second_umpire"),
        *_lineage(raw),
    )


def document_meta(raw: DataFrame) -> DataFrame:
    """Data version, creation date (exact YYYY-MM-DD) and revision (number or numeric text)."""
    meta = F.col("meta")
    return raw.select(
        F.try_variant_get(meta, "$.data_version", "string").alias("data_version"),
        iso_date(F.try_variant_get(meta, "$.created", "string")).alias("created"),
        integer_at(meta, "$.revision").alias("revision"),
        match_number(F.col("info")).alias("match_type_number"),
        *_lineage(raw),
    )
