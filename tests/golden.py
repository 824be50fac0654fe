"""A small made-up match with hand-computed scorecard values (all names invented)."""

import copy

GOLDEN = {
    "meta": {"data_version": "1.0", "created": "2023-12-31", "revision": 1},
    "info": {
        "match_type_number": 9001, "match_type": "ODI", "season": "2023/24", "team_type": "international",
        "gender": "female", "overs": 50, "event": {"name": "Sample Cup", "stage": "Final"},
        "dates": ["2023-12-31"], "city": "Port Sample", "venue": "North Ground",
        "teams": ["Alpha", "Beta Isles"], "toss": {"winner": "Beta Isles", "decision": "field"},
        "outcome": {"winner": "Alpha"},
        "players": {"Alpha": ["A1", "A2"], "Beta Isles": ["B1", "B2"]},
        "officials": {"match_referees": ["R1"], "tv_umpires": ["U3"], "umpires": ["U1", "U2"]},
    },
    "innings": [
        {"team": "Alpha", "overs": [
            {"over": 0, "deliveries": [
                {"batter": "A1", "non_striker": "A2", "bowler": "B1", "runs": {"batter": 4, "extras": 0, "total": 4}},
                {"batter": "A1", "non_striker": "A2", "bowler": "B1", "runs": {"batter": 0, "extras": 1, "total": 1},
                 "extras": {"wides": 1}},
                {"batter": "A1", "non_striker": "A2", "bowler": "B1", "runs": {"batter": 2, "extras": 6, "total": 8},
                 "extras": {"noballs": 1, "penalty": 5}}]},
            {"over": 1, "deliveries": [
                {"batter": "A2", "non_striker": "A1", "bowler": "B2", "runs": {"batter": 0, "extras": 0, "total": 0},
                 "wickets": [{"player_out": "A2", "kind": "caught", "fielders": [{"name": "B1"}]}]}]}]},
        {"team": "Beta Isles", "overs": [
            {"over": 0, "deliveries": [
                {"batter": "B1", "non_striker": "B2", "bowler": "A1", "runs": {"batter": 6, "extras": 0, "total": 6}},
                {"batter": "B1", "non_striker": "B2", "bowler": "A1", "runs": {"batter": 1, "extras": 0, "total": 1},
                 "wickets": [{"player_out": "B1", "kind": "run out"}, {"player_out": "B2", "kind": "retired out"}]}]}]},
    ],
}


def golden(**info_changes):
    doc = copy.deepcopy(GOLDEN)
    doc["info"].update(info_changes)
    return doc
