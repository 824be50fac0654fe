"""The golden match through every layer, in both modes, against hand-computed values."""

from __future__ import annotations

import pytest
from golden import golden
from listing import file_row, listing
from wicketline.plans import analysis, build, clean
from wicketline.plans.build import Layout, read

DEFAULT = {"overs_played": (2, 1), "bowls_played": (5, 3), "extra_bowls_played": (13, 0),
           "extra_runs_scored": (7, 0), "fours": (0, 0), "sixes": (0, 0), "total_score": (15, 8),
           "wicket_lost": (1, 2)}
CORRECTED = {"overs_played": (2, 1), "bowls_played": (2, 2), "extra_bowls_played": (2, 0),
             "extra_runs_scored": (7, 0), "fours": (1, 0), "sixes": (0, 1), "total_score": (13, 7),
             "wicket_lost": (1, 2)}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    files = listing(spark, [file_row("cricket/json/2023/9001.json", golden())])
    counts = {r.table_name: r.row_count for r in build.full_build(spark, files, root).collect()}
    return Layout(root), counts


def test_row_counts(warehouse):
    _, counts = warehouse
    assert counts["raw"] == 1
    assert counts["player_clean"] == 4
    assert counts["delivery_clean"] == 8
    assert counts["delivery_fact"] == 8
    assert counts["match_fact"] == 1


def test_header_rules(spark, warehouse):
    layout, _ = warehouse
    h = read(spark, layout, "match_detail_clean").first()
    assert (h.match_stage, h.match_result, h.toss_decision, h.winner) == ("Final", "Result Declared", "Field", "Alpha")
    officials = clean.match_officials(read(spark, layout, "raw")).first()
    assert officials.reserve_umpire is None and officials.second_umpire == "U2"


def test_date_attributes(spark, warehouse):
    layout, _ = warehouse
    d = read(spark, layout, "date_dim").first()
    assert (d.dayofweek, d.dayofweekname, d.isweekend, d.dayofyear, d.quarter) == (7, "Sun", True, 365, 4)


def _sides(row, measures):
    return {m: (row[f"{m}_by_team_a"], row[f"{m}_by_team_b"]) for m in measures}


def test_default_match_fact(spark, warehouse):
    layout, _ = warehouse
    assert _sides(read(spark, layout, "match_fact").first(), DEFAULT) == DEFAULT


def test_scorecards(spark, warehouse):
    layout, _ = warehouse
    raw = read(spark, layout, "raw")
    default = {r.batter: r.score for r in analysis.batter_scores(clean.clean_deliveries(raw)).collect()}
    assert default == {"A1": 8, "A2": 0, "B1": 8}
    corrected = {r.batter: r.score for r in analysis.batter_scores_corrected(clean.clean_deliveries_corrected(raw)).collect()}
    assert corrected == {"A1": 6, "A2": 0, "B1": 7}
    totals = {r.team_name: r.total_score for r in analysis.team_totals(clean.clean_deliveries(raw)).collect()}
    assert totals == {"Alpha": 15, "Beta Isles": None}
    fixed = {r.team_name: r.total_score for r in analysis.team_totals_corrected(clean.clean_deliveries_corrected(raw)).collect()}
    assert fixed == {"Alpha": 13, "Beta Isles": 7}


def test_match_without_city_leaves_default_fact(spark, tmp_path):
    files = listing(spark, [file_row("a.json", golden(city="null"))])
    counts = {r.table_name: r.row_count for r in build.full_build(spark, files, str(tmp_path)).collect()}
    assert counts["match_fact"] == 0
    venue = read(spark, Layout(str(tmp_path)), "venue_dim").first()
    assert venue.city == "NA"
