"""Control reports and small dimensions against plain-Python counts on the odd sample."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

import brute
import pyarrow.parquet as pq
import pytest

from wicketline import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def headers(folder):
    """(document, header) of every accepted document, repeats and old revisions included."""
    return [(doc, brute.header(doc)) for _, _, doc in brute.raw_documents(f"{folder}/match_files.parquet")]


def day(header):
    dates = header["dates"] if isinstance(header["dates"], list) else []
    try:
        return datetime.date.fromisoformat(dates[0])
    except (IndexError, TypeError, ValueError):
        return None


def test_dates(spark, folder, headers):
    days = [day(h) for _, h in headers if day(h)]
    assert [tuple(r) for r in jobs.match_date_range(spark, folder).collect()] == [(min(days), max(days))]
    calendar = set(pq.read_table(f"{folder}/calendar_dates.parquet").column("calendar_date").to_pylist())
    outside = Counter((h["match"], day(h)) for _, h in headers if day(h) is None or day(h) not in calendar)
    assert Counter({(r.match_type_number, r.event_date): r.headers for r in jobs.matches_outside_calendar(spark, folder).collect()}) == outside


def test_match_types_and_officials(spark, folder, headers):
    types = sorted({h["match_type"] for _, h in headers} - {None})
    assert [tuple(r) for r in jobs.match_type_dim(spark, folder).orderBy("match_type_id").collect()] == list(enumerate(types, 1))
    places = {
        "match_referee": ("match_referees", 0), "reserve_umpire": ("reserve_umpires", 0), "tv_umpire": ("tv_umpires", 0),
        "first_umpire": ("umpires", 0), "second_umpire": ("umpires", 1),
    }
    roles = set()
    for doc, _ in headers:
        officials = doc["info"].get("officials")
        for role, (field, place) in places.items():
            names = officials.get(field) if isinstance(officials, dict) else None
            if isinstance(names, list) and len(names) > place and brute.text(names[place]) is not None:
                roles.add((role, brute.text(names[place])))
    found = jobs.referee_dim(spark, folder).orderBy("referee_id").collect()
    assert [(r.referee_id, r.referee_type, r.referee_name) for r in found] == [(i, *r) for i, r in enumerate(sorted(roles), 1)]


def test_players_on_two_teams(spark, folder, headers):
    known = {h[side] for _, h in headers for side in ("first_team", "second_team")} - {None}
    teams = defaultdict(set)
    for doc, _ in headers:
        players = doc["info"].get("players")
        for team, names in players.items() if isinstance(players, dict) else ():
            for name in names if team in known and isinstance(names, list) else ():
                teams[name].add(team)
    want = {name: (len(held), sorted(held)) for name, held in teams.items() if len(held) > 1}
    assert {r.player_name: (r.teams, r.team_names) for r in jobs.players_on_two_teams(spark, folder).collect()} == want


def test_delivery_totals(spark, folder, headers):
    path = f"{folder}/match_files.parquet"
    latest = brute.latest_documents(path)
    rows, matches = 0, set()
    runs, extra_runs, once = defaultdict(int), {}, defaultdict(int)
    for match, _, team, _, _, d, key in brute.deliveries(path):
        extras, wickets = d.get("extras") or {}, max(len(d.get("wickets") or []), 1)
        rows += max(len(extras), 1) * wickets
        matches.add(match)
        runs[match, team] += brute.as_int(d["runs"]["batter"]) * max(len(extras), 1) * wickets
        if extras:
            extra_runs[match, team] = extra_runs.get((match, team), 0) + sum(map(brute.as_int, extras.values())) * wickets
        if latest.get(match) == key:
            once[match, team] += brute.as_int(d["runs"]["total"])
    counts = jobs.delivery_match_count(spark, folder).first()
    assert tuple(counts) == (len(headers), len({h["match"] for _, h in headers} - {None}), len(matches - {None}), rows)
    want = {}
    for group, total in runs.items():
        crossed = total + extra_runs[group] if group in extra_runs else None
        single = once.get(group)
        want[group] = (crossed, single, None if crossed is None or single is None else crossed - single)
    found = jobs.overcount_by_match(spark, folder).collect()
    assert {(r.match_type_number, r.team_name): (r.default_total, r.corrected_total, r.difference) for r in found} == want
