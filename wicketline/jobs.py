"""Runnable jobs: each takes a session and a folder holding the landing listings.

The folder holds ``match_files.parquet`` (the landing folder at the first bulk load),
``new_files.parquet`` (files landed afterwards) and ``calendar_dates.parquet`` (explicit
calendar literals). Jobs that must store tables write them under a fresh folder below
the session's checkpoint directory and return DataFrames read back from there.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import quality
from .operators.latest import DOC_KEY, latest_documents, latest_raw
from .operators.quality import ForeignKey, Width
from .plans import analysis, build, clean, dimensions, facts
from .plans.build import Layout, read, write
from .session import new_work_root
from .sources import documents, landing

log = logging.getLogger(__name__)

LIVE_MATCH = 1999000017

CALENDAR = "calendar_dates"
FIRST_LOAD = "match_files"
LATER_FILES = "new_files"


# ---------------------------------------------------------------------------- inputs


def first_load_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder as the first bulk load found it."""
    return landing.read_listing(spark, folder, FIRST_LOAD)


def all_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of the first load and every file landed after it, as one landing folder."""
    return first_load_files(spark, folder).unionByName(landing.read_listing(spark, folder, LATER_FILES))


def raw_of(files: DataFrame) -> DataFrame:
    """Raw documents of a landing listing, computed without storing them."""
    return documents.raw_rows(documents.parse_units(files))


def stored_raw(spark: SparkSession, files: DataFrame, purpose: str) -> tuple[Layout, DataFrame]:
    """Load the raw table (and rejects) under a fresh root; return it read back."""
    layout = Layout(new_work_root(spark, purpose))
    build.load_raw(spark, files, layout)
    return layout, read(spark, layout, "raw")


def built(spark: SparkSession, folder: str, purpose: str) -> Layout:
    """Run the full batch build over the first load into a fresh root."""
    layout = Layout(new_work_root(spark, purpose))
    build.full_build(spark, first_load_files(spark, folder), layout.root)
    return layout


def modelled(spark: SparkSession, folder: str, purpose: str) -> Layout:
    """Store raw, clean headers and team sheets, and every dimension; no facts."""
    layout, raw = stored_raw(spark, first_load_files(spark, folder), purpose)
    build.run_side_by_side(
        lambda: write(clean.clean_matches(raw), layout.path("match_detail_clean")),
        lambda: write(clean.clean_players(raw), layout.path("player_clean")),
    )
    build.build_dimensions(spark, layout)
    return layout


def _select(df: DataFrame, columns) -> DataFrame:
    return df.select(*columns)


# ------------------------------------------------------------------ loading jobs


def raw_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load every landed file: accepted documents to raw, the rest quarantined."""
    layout = Layout(new_work_root(spark, "raw-load"))
    build.load_raw(spark, first_load_files(spark, folder), layout)
    return _select(read(spark, layout, "raw"), documents.RAW_COLUMNS)


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine report of the bulk load: every rejected document or file, with the reason."""
    layout = Layout(new_work_root(spark, "rejects"))
    build.load_raw(spark, first_load_files(spark, folder), layout)
    return read(spark, layout, "rejects").select("path", "modified_ts", "position", "reason")


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file outcome of the bulk load: documents loaded and rejected, and a status."""
    return documents.load_history(documents.parse_units(first_load_files(spark, folder)))


# SQL (DuckDB, over the listing table) stating what file_inventory returns with the default pattern.
FILE_INVENTORY_SQL = """
SELECT path, max(length) AS length, min(modified_ts) AS modified_ts, ends_with(path, '.gz') AS compressed
FROM match_files
GROUP BY path, content
"""


def file_inventory(spark: SparkSession, folder: str, pattern: str = ".*") -> DataFrame:
    """Landed files whose whole path matches a regular expression, one row per file."""
    keys = landing.file_keys(first_load_files(spark, folder))
    return keys.where(F.col("path").rlike(f"^(?:{pattern})$")).select(
        "path", "length", "modified_ts", landing.is_compressed(F.col("path")).alias("compressed")
    )


def scan_documents(spark: SparkSession, folder: str, prefix: str = "cricket/json/") -> DataFrame:
    """Query landed JSON in place: the roots of every parsed document under a path prefix."""
    files = first_load_files(spark, folder).where(F.col("path").startswith(prefix))
    return documents.scan_rows(documents.parse_units(files))


def preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any n rows of the raw table, as a quick look at a load."""
    _, raw = stored_raw(spark, first_load_files(spark, folder), "preview")
    return _select(raw, documents.RAW_COLUMNS).limit(n)


def document_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw document's data version, creation date and revision."""
    meta = clean.document_meta(raw_of(first_load_files(spark, folder)))
    return meta.select("data_version", "created", "revision", "stg_file_name", "stg_modified_ts", "stg_file_row_number")


# SQL (DuckDB, over the listing table) stating what duplicate_content_files returns.
DUPLICATE_CONTENT_FILES_SQL = """
SELECT list_sort(list(DISTINCT path)) AS paths, count(DISTINCT path) AS copies, max(length) AS length
FROM match_files
GROUP BY content
HAVING count(DISTINCT path) >= 2
"""


def duplicate_content_files(spark: SparkSession, folder: str) -> DataFrame:
    """Contents landed under more than one path, which a load counts once per path."""
    return analysis.duplicate_content_files(landing.file_keys(first_load_files(spark, folder)))


# -------------------------------------------------------------------- clean layer


def clean_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean match headers; report match numbers that clash rather than fail."""
    layout, raw = stored_raw(spark, first_load_files(spark, folder), "clean-matches")
    write(clean.clean_matches(raw), layout.path("match_detail_clean"))
    stored = read(spark, layout, "match_detail_clean")
    clashes = quality.check_primary_key({"match_detail_clean": (stored, "match_type_number")}).first()
    log.info("match_type_number clashes: %s", clashes.asDict())
    return _select(stored, clean.MATCH_COLUMNS)


def clean_players(spark: SparkSession, folder: str) -> DataFrame:
    """Store the team sheets; report NULL match, team or player name."""
    layout, raw = stored_raw(spark, first_load_files(spark, folder), "clean-players")
    write(clean.clean_players(raw), layout.path("player_clean"))
    stored = read(spark, layout, "player_clean")
    nulls = quality.check_not_null({"player_clean": (stored, ["match_type_number", "country", "player_name"])})
    log.info("player_clean NULLs: %s", [r.asDict() for r in nulls.collect()])
    return _select(stored, clean.PLAYER_COLUMNS)


def clean_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Store the crossed ball-by-ball rows; report NULLs in the required columns."""
    layout, raw = stored_raw(spark, first_load_files(spark, folder), "clean-deliveries")
    write(clean.clean_deliveries(raw), layout.path("delivery_clean"))
    stored = read(spark, layout, "delivery_clean")
    required = ["match_type_number", "team_name", "over", "bowler", "batter", "non_striker"]
    nulls = quality.check_not_null({"delivery_clean": (stored, required)})
    log.info("delivery_clean NULLs: %s", [r.asDict() for r in nulls.collect()])
    return _select(stored, clean.DELIVERY_COLUMNS)


def clean_deliveries_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Ball-by-ball rows once per delivery, extras kept as a map and wickets counted."""
    rows = clean.clean_deliveries_corrected(raw_of(first_load_files(spark, folder)))
    return _select(rows, clean.DELIVERY_CORRECTED_COLUMNS)


def delivery_extras(spark: SparkSession, folder: str) -> DataFrame:
    """One row per extras member of a delivery: the extra type as written and its runs."""
    rows = clean.delivery_extras(raw_of(first_load_files(spark, folder)))
    return rows.select(
        "match_type_number", "team_name", "innings_index", "over", "delivery_index", "extra_type", "extra_runs",
        "stg_file_name", "stg_modified_ts", "stg_file_row_number",
    )


def delivery_wickets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per wicket entry of a delivery, with kind, fielders and bowler."""
    rows = clean.delivery_wickets(raw_of(first_load_files(spark, folder)))
    return rows.select(
        "match_type_number", "team_name", "innings_index", "over", "delivery_index", "wicket_index",
        "player_out", "kind", "fielders", "bowler", "stg_file_name", "stg_modified_ts", "stg_file_row_number",
    )


def match_officials(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's match referee, reserve umpire, TV umpire and two field umpires."""
    rows = clean.match_officials(raw_of(first_load_files(spark, folder)))
    return rows.select(
        "match_type_number", *clean.OFFICIAL_ROLES, "stg_file_name", "stg_modified_ts", "stg_file_row_number"
    )


def match_lookup(spark: SparkSession, folder: str, match_id: int = LIVE_MATCH) -> DataFrame:
    """Every clean header row of one match."""
    headers = clean.clean_matches(raw_of(first_load_files(spark, folder)))
    return headers.where(F.col("match_type_number") == F.lit(match_id)).select(
        "match_type_number", "event_name", "match_stage", "event_date", "match_type", "first_team",
        "second_team", "match_result", "winner", "toss_winner", "toss_decision", "stg_file_name",
        "stg_modified_ts", "stg_file_row_number",
    )


def latest_revision_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of each match over every landed file; stored as the current-matches table."""
    layout, raw = stored_raw(spark, all_landed_files(spark, folder), "current-matches")
    winners = latest_documents(raw)
    headers = clean.clean_matches(raw.join(winners.select(*DOC_KEY), list(DOC_KEY), "left_semi"))
    current = headers.join(winners.select(*DOC_KEY, "revision"), list(DOC_KEY)).select(
        "match_type_number", "revision", "event_date", "first_team", "second_team", "match_result", "winner",
        "stg_file_name",
    )
    write(current, layout.path("clean/current_matches"))
    return read(spark, layout, "clean/current_matches")


# ------------------------------------------------------------------------ reports


def _latest_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Latest document of each match, from a stored raw table.

    The raw table is read twice (winners, then the documents themselves); stored, the
    first read touches only the small meta and info columns instead of parsing JSON again.
    """
    _, raw = stored_raw(spark, first_load_files(spark, folder), "latest")
    return latest_raw(raw)


def batter_scores(spark: SparkSession, folder: str, match_id: int | None = None) -> DataFrame:
    """Compatible batting scorecard, over crossed rows and every document."""
    deliveries = clean.clean_deliveries(raw_of(first_load_files(spark, folder)))
    return analysis.batter_scores(deliveries, match_id)


def batter_scores_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Batting scorecard from each match's latest document, each delivery once."""
    rows = clean.clean_deliveries_corrected(_latest_first_load(spark, folder))
    return analysis.batter_scores_corrected(rows)


def team_totals(spark: SparkSession, folder: str, match_id: int | None = None) -> DataFrame:
    """Batter plus extra runs per match and team over crossed rows; NULL without extras."""
    deliveries = clean.clean_deliveries(raw_of(first_load_files(spark, folder)))
    return analysis.team_totals(deliveries, match_id)


def team_totals_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Team totals, extras, wickets and deliveries from each match's latest document."""
    return analysis.team_totals_corrected(clean.clean_deliveries_corrected(_latest_first_load(spark, folder)))


def delivery_match_count(spark: SparkSession, folder: str) -> DataFrame:
    """Control totals: documents loaded, matches with headers and with deliveries, delivery rows."""
    layout, raw = stored_raw(spark, first_load_files(spark, folder), "control-totals")
    return analysis.delivery_match_count(raw, clean.clean_matches(raw), clean.clean_deliveries(raw))


def innings_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per innings of each match's latest document: runs, wickets, legal balls, overs, extras."""
    rows = clean.clean_deliveries_corrected(_latest_first_load(spark, folder))
    return analysis.innings_summary(rows)


def over_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs and wickets per over with the innings' running total, for over-by-over charts."""
    rows = clean.clean_deliveries_corrected(_latest_first_load(spark, folder))
    return analysis.over_runs(rows)


def extras_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Extras conceded per match type and extra type, from each match's latest document."""
    latest = _latest_first_load(spark, folder)
    rows = clean.delivery_extras(latest, {"match_type": clean.header_fields(F.col("info"))["match_type"]})
    return analysis.extras_by_type(rows)


def dismissals_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Wicket entries per match type and kind, and how many name a fielder."""
    latest = _latest_first_load(spark, folder)
    rows = clean.delivery_wickets(latest, {"match_type": clean.header_fields(F.col("info"))["match_type"]})
    return analysis.dismissals_by_kind(rows)


def bowler_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Legal balls, runs conceded and wickets credited per match and bowler."""
    return analysis.bowler_figures(_latest_first_load(spark, folder))


def partnerships(spark: SparkSession, folder: str) -> DataFrame:
    """Runs and deliveries per batting pair in each innings of each match's latest document."""
    return analysis.partnerships(_latest_first_load(spark, folder))


def fall_of_wickets(spark: SparkSession, folder: str) -> DataFrame:
    """Score at the fall of each wicket, per innings of each match's latest document."""
    return analysis.fall_of_wickets(_latest_first_load(spark, folder))


def _latest_headers(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_matches(_latest_first_load(spark, folder))


def team_results(spark: SparkSession, folder: str) -> DataFrame:
    """Played, won, lost, tied, no result, drawn and other per team and season."""
    return analysis.team_results(_latest_headers(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Results between each unordered pair of teams."""
    return analysis.head_to_head(_latest_headers(spark, folder))


def toss_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """How often the toss winner wins, by match type and toss decision."""
    return analysis.toss_outcome(_latest_headers(spark, folder))


def venue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Matches and mean first-innings score per venue and city."""
    layout, raw = stored_raw(spark, first_load_files(spark, folder), "venues")
    latest = latest_raw(raw)
    innings = analysis.innings_summary(clean.clean_deliveries_corrected(latest))
    return analysis.venue_summary(clean.clean_matches(latest), innings)


def season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Matches, deliveries and runs per season, match type and gender."""
    layout, raw = stored_raw(spark, first_load_files(spark, folder), "seasons")
    latest = latest_raw(raw)
    return analysis.season_summary(clean.clean_matches(latest), clean.clean_deliveries_corrected(latest))


def official_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """Matches each official worked in each role."""
    return analysis.official_appearances(clean.match_officials(_latest_first_load(spark, folder)))


def player_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """Matches per team and player from team sheets, with first and last match dates."""
    latest = _latest_first_load(spark, folder)
    players = clean.clean_players(latest, {"event_date": clean.header_fields(F.col("info"))["event_date"]})
    return analysis.player_appearances(players)


def live_match_progress(spark: SparkSession, folder: str, match_id: int = LIVE_MATCH) -> DataFrame:
    """Per landed document of one (live) match: revision, landing time, deliveries, runs, result."""
    return analysis.live_match_progress(raw_of(all_landed_files(spark, folder)), match_id)


def resent_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Matches that arrived in more than one document, with their files and revisions."""
    return analysis.resent_matches(raw_of(all_landed_files(spark, folder)))


def overcount_by_match(spark: SparkSession, folder: str) -> DataFrame:
    """How far crossed rows and repeated documents inflate each team total."""
    layout, raw = stored_raw(spark, first_load_files(spark, folder), "overcount")
    default = analysis.team_totals(clean.clean_deliveries(raw))
    corrected = analysis.team_totals_corrected(clean.clean_deliveries_corrected(latest_raw(raw)))
    return analysis.overcount_by_match(default, corrected)


def matches_outside_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Matches whose date is missing from the explicit calendar, and so leave the fact."""
    headers = clean.clean_matches(raw_of(first_load_files(spark, folder)))
    calendar = landing.read_listing(spark, folder, CALENDAR)
    return analysis.matches_outside_calendar(headers, calendar)


# --------------------------------------------------------------------- dimensions


def _headers(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_matches(raw_of(first_load_files(spark, folder)))


def match_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest match date, which size the calendar."""
    return dimensions.match_date_range(_headers(spark, folder))


def date_dim_full_range(spark: SparkSession, folder: str) -> DataFrame:
    """Store the gap-free calendar of match dates."""
    layout = Layout(new_work_root(spark, "date-dim"))
    write(dimensions.date_dim_full_range(_headers(spark, folder)), layout.path("date_dim"))
    return _select(read(spark, layout, "date_dim"), dimensions.DATE_COLUMNS)


# SQL (DuckDB, over the calendar table) stating what date_dim_from_calendar returns.
DATE_DIM_FROM_CALENDAR_SQL = """
SELECT row_number() OVER (ORDER BY calendar_date ASC NULLS LAST) AS date_id,
       calendar_date AS full_dt,
       day(calendar_date) AS day, month(calendar_date) AS month, year(calendar_date) AS year,
       quarter(calendar_date) AS quarter, isodow(calendar_date) AS dayofweek,
       day(calendar_date) AS dayofmonth, dayofyear(calendar_date) AS dayofyear,
       strftime(calendar_date, '%a') AS dayofweekname,
       isodow(calendar_date) IN (6, 7) AS isweekend
FROM calendar_dates
"""


def date_dim_from_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension from explicit calendar literals, numbered in date order, NULLs last."""
    calendar = landing.read_listing(spark, folder, CALENDAR)
    return _select(dimensions.date_dim_from_calendar(calendar), dimensions.DATE_COLUMNS)


def team_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Store the team dimension, numbered in name order."""
    layout = Layout(new_work_root(spark, "team-dim"))
    write(dimensions.team_dim(_headers(spark, folder)), layout.path("team_dim"))
    return read(spark, layout, "team_dim")


def player_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Store teams, then the player dimension: distinct players per team."""
    layout, raw = stored_raw(spark, first_load_files(spark, folder), "player-dim")
    write(dimensions.team_dim(clean.clean_matches(raw)), layout.path("team_dim"))
    players = dimensions.player_dim(clean.clean_players(raw), read(spark, layout, "team_dim"))
    write(players, layout.path("player_dim"))
    return read(spark, layout, "player_dim")


def venue_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Venue dimension: distinct venue and city, a missing city stored as 'NA'."""
    return _select(dimensions.venue_dim(_headers(spark, folder)), dimensions.VENUE_COLUMNS)


def match_type_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Match-type dimension: distinct match types."""
    return dimensions.match_type_dim(_headers(spark, folder))


def referee_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Officials dimension: distinct name and role over the five official roles."""
    return dimensions.referee_dim(clean.match_officials(raw_of(first_load_files(spark, folder))))


def players_on_two_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Player names held by more than one team, which multiply name-only lookups."""
    layout = built(spark, folder, "two-teams")
    return analysis.players_on_two_teams(read(spark, layout, "player_dim"), read(spark, layout, "team_dim"))


# -------------------------------------------------------------------------- facts


def full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build every layer from the first load; one row per table with its row count."""
    root = new_work_root(spark, "full-build")
    return build.full_build(spark, first_load_files(spark, folder), root)


def match_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Compatible-mode match fact, from a full build."""
    return _select(read(spark, built(spark, folder, "match-fact"), "match_fact"), facts.MATCH_FACT_COLUMNS)


def delivery_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Compatible-mode delivery fact, from a full build."""
    return _select(read(spark, built(spark, folder, "delivery-fact"), "delivery_fact"), facts.DELIVERY_FACT_COLUMNS)


def match_fact_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected match fact over the latest document of each match, with the batch dimensions."""
    layout = modelled(spark, folder, "match-fact-corrected")
    latest = latest_raw(read(spark, layout, "raw"))
    return facts.match_fact_corrected(
        clean.clean_matches(latest),
        clean.clean_deliveries_corrected(latest),
        clean.match_officials(latest),
        build.stored_dimensions(spark, layout),
    )


def delivery_fact_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery fact with players looked up within their batting and bowling sides."""
    layout = modelled(spark, folder, "delivery-fact-corrected")
    rows = clean.clean_deliveries_corrected(read(spark, layout, "raw"), with_teams=True)
    dims = build.stored_dimensions(spark, layout)
    return facts.delivery_fact_corrected(rows, dims["team_dim"], dims["player_dim"])


def dropped_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Why each clean match is missing from the compatible-mode match fact."""
    layout = built(spark, folder, "dropped")
    return analysis.dropped_matches(
        read(spark, layout, "match_detail_clean"),
        read(spark, layout, "delivery_clean"),
        read(spark, layout, "match_fact"),
        read(spark, layout, "date_dim"),
        read(spark, layout, "team_dim"),
    )


# ------------------------------------------------------------------ quality checks


def _tables(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    return {t: read(spark, layout, t) for t in build.BUILD_ORDER}


NOT_NULL = {
    "raw": ["meta", "info", "innings", *clean.LINEAGE],
    "player_clean": ["match_type_number", "country", "player_name"],
    "delivery_clean": ["match_type_number", "team_name", "over", "bowler", "batter", "non_striker"],
    "date_dim": ["date_id"],
    "team_dim": ["team_id", "team_name"],
    "player_dim": ["player_id", "team_id", "player_name"],
    "venue_dim": ["venue_id", "venue_name", "city"],
    "match_type_dim": ["match_type_id", "match_type"],
    "referee_dim": ["referee_id", "referee_name", "referee_type"],
    "match_fact": [
        "match_id", "date_id", "referee_id", "team_a_id", "team_b_id", "match_type_id", "venue_id",
        "toss_winner_team_id", "toss_decision", "match_result", "winner_team_id",
    ],
}

PRIMARY_KEYS = {
    "match_detail_clean": "match_type_number",
    "date_dim": "date_id",
    "referee_dim": "referee_id",
    "team_dim": "team_id",
    "player_dim": "player_id",
    "venue_dim": "venue_id",
    "match_type_dim": "match_type_id",
    "match_fact": "match_id",
}

FOREIGN_KEYS = [
    ForeignKey("player_clean", "match_type_number", "match_detail_clean", "match_type_number"),
    ForeignKey("delivery_clean", "match_type_number", "match_detail_clean", "match_type_number"),
    ForeignKey("player_dim", "team_id", "team_dim", "team_id"),
    ForeignKey("match_fact", "date_id", "date_dim", "date_id"),
    ForeignKey("match_fact", "referee_id", "referee_dim", "referee_id"),
    ForeignKey("match_fact", "team_a_id", "team_dim", "team_id"),
    ForeignKey("match_fact", "team_b_id", "team_dim", "team_id"),
    ForeignKey("match_fact", "match_type_id", "match_type_dim", "match_type_id"),
    ForeignKey("match_fact", "venue_id", "venue_dim", "venue_id"),
    ForeignKey("match_fact", "toss_winner_team_id", "team_dim", "team_id"),
    ForeignKey("match_fact", "winner_team_id", "team_dim", "team_id"),
    ForeignKey("delivery_fact", "match_id", "match_fact", "match_id"),
    ForeignKey("delivery_fact", "team_id", "team_dim", "team_id"),
    ForeignKey("delivery_fact", "bowler_id", "player_dim", "player_id"),
    ForeignKey("delivery_fact", "batter_id", "player_dim", "player_id"),
    ForeignKey("delivery_fact", "non_striker_id", "player_dim", "player_id"),
]

WIDTHS = (
    [Width("match_fact", "total_overs", 3, "digits"), Width("match_fact", "balls_per_over", 1, "digits")]
    + [
        Width("match_fact", f"{m}_by_team_{x}", 2 if m in ("overs_played", "wicket_lost") else 3, "digits")
        for x in ("a", "b")
        for m in facts.MEASURES
    ]
    + [Width("date_dim", "dayofweekname", 3, "chars")]
    + [Width("delivery_fact", c, 255, "chars") for c in ("extra_type", "player_out", "player_out_kind")]
)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts in every column declared required, over a full build."""
    tables = _tables(spark, built(spark, folder, "check-not-null"))
    return quality.check_not_null({t: (tables[t], cols) for t, cols in NOT_NULL.items()})


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate and NULL values of the declared primary keys, over a full build."""
    tables = _tables(spark, built(spark, folder, "check-primary-key"))
    return quality.check_primary_key({t: (tables[t], c) for t, c in PRIMARY_KEYS.items()})


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Orphans of the declared foreign keys, over a full build."""
    tables = _tables(spark, built(spark, folder, "check-foreign-key"))
    return quality.check_foreign_key(tables, FOREIGN_KEYS)


def check_column_width(spark: SparkSession, folder: str) -> DataFrame:
    """Values wider than their declared digits or characters, over a full build."""
    tables = _tables(spark, built(spark, folder, "check-column-width"))
    return quality.check_column_width(tables, WIDTHS)
