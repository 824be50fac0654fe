"""Default facts on two small matches, with rows worked out by hand from the arithmetic's rules.

Every copy of a match's header counts all of its delivery rows again, and a delivery has one
row for each pair of an extra and a wicket.
"""

from __future__ import annotations

import pytest
from listing import file_row, listing

from wicketline.plans.build import Layout, full_build, read


def _ball(batter, bowler, runs, extras=None, out=()):
    ball = {"batter": batter, "bowler": bowler, "non_striker": "Ann", "runs": {"batter": runs, "extras": sum((extras or {}).values()), "total": 0}}
    if extras:
        ball["extras"] = extras
    if out:
        ball["wickets"] = [{"player_out": name, "kind": "bowled"} for name in out]
    return ball


def _match(number, revision):
    # Made-up players and teams.
    return {
        "meta": {"data_version": "1", "created": "2024-01-01", "revision": revision},
        "info": {
            "match_type_number": number, "event": {"name": "Cup"}, "dates": ["2024-01-02"], "match_type": "T20",
            "season": "2024", "team_type": "club", "gender": "female", "overs": 20, "city": "Town", "venue": "Park",
            "teams": ["Reds", "Blues"], "outcome": {"winner": "Reds"}, "toss": {"winner": "Blues", "decision": "bat"},
            "players": {"Reds": ["Ann", "Bea"], "Blues": ["Cat", "Dot"]},
        },
        "innings": [
            {"team": "Reds", "overs": [
                {"over": 0, "deliveries": [_ball("Bea", "Cat", 4), _ball("Bea", "Cat", 0, {"wides": 1, "byes": 2}, ["Bea"])]},
                {"over": 3, "deliveries": [_ball("Bea", "Dot", 1)]},
            ]},
            {"team": "Blues", "overs": [{"over": 1, "deliveries": [_ball("Cat", "Bea", 6)]}]},
        ],
    }


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    # Match 1 comes twice, match 2 once.
    rows = [file_row("a.json", _match(1, 1)), file_row("b.json", _match(1, 2)), file_row("c.json", _match(2, 1))]
    root = str(tmp_path_factory.mktemp("facts"))
    full_build(spark, listing(spark, rows), root)
    return Layout(root)


def test_match_fact(spark, stored):
    columns = [
        "match_id", "overs_played_by_team_a", "bowls_played_by_team_a", "extra_runs_scored_by_team_a",
        "total_score_by_team_a", "wicket_lost_by_team_a", "bowls_played_by_team_b", "total_score_by_team_b",
    ]
    got = {tuple(int(v) for v in r) for r in read(spark, stored, "match_fact").select(*columns).collect()}
    # Overs count from 1. One document has 4 delivery rows of the Reds: two balls without extras and one with two of
    # them. Match 1 has two documents and two header copies, so its rows count four times.
    assert got == {(2, 4, 4, 3, 8, 2, 1, 6), (1, 4, 16, 12, 32, 8, 4, 24)}


def test_delivery_fact(spark, stored):
    fact = read(spark, stored, "delivery_fact").where("match_id = 2")
    got = sorted(tuple(r) for r in fact.select("over", "runs", "extra_runs", "extra_type", "player_out").collect())
    assert got == [
        (1, 0, 1, "wides", "Bea"), (1, 0, 2, "byes", "Bea"), (1, 4, 0, "None", "None"), (2, 6, 0, "None", "None"),
        (4, 1, 0, "None", "None"),
    ]
