"""Reports over each match's latest document against plain-Python counts on the odd sample."""

from __future__ import annotations

from collections import Counter, defaultdict

import brute
import pytest

from wicketline import jobs

SAMPLE = "odd"


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / SAMPLE)


@pytest.fixture(scope="module")
def latest(data_dir):
    return brute.latest_docs(str(data_dir / SAMPLE / "match_files.parquet"))


def balls(latest):
    for row, pos, doc in latest:
        match = brute.as_int(doc["info"].get("match_type_number"))
        for ii, inn in enumerate(doc["innings"]):
            for ov in inn.get("overs") or []:
                for d in ov.get("deliveries") or []:
                    yield match, ii, inn.get("team"), brute.as_int(ov.get("over")) + 1, d, doc


def test_bowler_figures(spark, folder, latest):
    want = defaultdict(lambda: [0, 0, 0])
    for match, _, _, _, d, _ in balls(latest):
        extras = d.get("extras") or {}
        fig = want[(match, d.get("bowler"))]
        fig[0] += 0 if ("wides" in extras or "noballs" in extras) else 1
        fig[1] += brute.as_int(d["runs"]["total"]) - sum(brute.as_int(extras.get(k)) or 0 for k in ("byes", "legbyes", "penalty"))
        fig[2] += sum(
            1 for w in d.get("wickets") or []
            if w.get("kind") not in ("run out", "retired hurt", "retired out", "obstructing the field")
        )
    got = {(r.match_type_number, r.bowler): [r.legal_balls, r.runs_conceded, r.wickets] for r in jobs.bowler_figures(spark, folder).collect()}
    assert got == dict(want)


def test_innings_and_overs(spark, folder, latest):
    innings = defaultdict(lambda: [0, 0])
    overs = defaultdict(int)
    for match, ii, _, over, d, _ in balls(latest):
        innings[(match, ii)][0] += brute.as_int(d["runs"]["total"])
        innings[(match, ii)][1] += len(d.get("wickets") or [])
        overs[(match, ii, over)] += brute.as_int(d["runs"]["total"])
    got = {(r.match_type_number, r.innings_index): [r.runs, r.wickets] for r in jobs.innings_summary(spark, folder).collect()}
    assert got == dict(innings)
    running = {}
    for (match, ii, over) in sorted(overs):
        running[(match, ii, over)] = running.get((match, ii, "last"), 0) + overs[(match, ii, over)]
        running[(match, ii, "last")] = running[(match, ii, over)]
    rows = jobs.over_runs(spark, folder).collect()
    assert {(r.match_type_number, r.innings_index, r.over): (r.runs, r.cumulative_runs) for r in rows} == {
        k: (overs[k], running[k]) for k in overs
    }


def test_team_results_and_head_to_head(spark, folder, latest):
    results = defaultdict(Counter)
    pairs = defaultdict(Counter)
    for _, _, doc in latest:
        h = brute.header(doc)
        for team, other in ((h["first_team"], h["second_team"]), (h["second_team"], h["first_team"])):
            if team is None:
                continue
            c = results[(team, h["season"])]
            c["played"] += 1
            if h["winner"] == team:
                c["won"] += 1
            elif other is not None and h["winner"] == other:
                c["lost"] += 1
            elif h["match_result"] == "Tie":
                c["tied"] += 1
            elif h["match_result"] == "No Result":
                c["no_result"] += 1
            elif h["match_result"] == "draw":
                c["drawn"] += 1
            else:
                c["other"] += 1
        a, b = h["first_team"], h["second_team"]
        if a is not None and b is not None and a != b:
            t1, t2 = sorted((a, b))
            p = pairs[(t1, t2)]
            p["matches"] += 1
            p["team_1_wins" if h["winner"] == t1 else "team_2_wins" if h["winner"] == t2 else "other"] += 1
    fields = ("played", "won", "lost", "tied", "no_result", "drawn", "other")
    got = {(r.team_name, r.season): tuple(r[f] for f in fields) for r in jobs.team_results(spark, folder).collect()}
    assert got == {k: tuple(c[f] for f in fields) for k, c in results.items()}
    h2h = ("matches", "team_1_wins", "team_2_wins", "other")
    got = {(r.team_1, r.team_2): tuple(r[f] for f in h2h) for r in jobs.head_to_head(spark, folder).collect()}
    assert got == {k: tuple(c[f] for f in h2h) for k, c in pairs.items()}


def test_extras_and_dismissals(spark, folder, latest):
    extras = Counter()
    kinds = Counter()
    for _, _, _, _, d, doc in balls(latest):
        match_type = brute.header(doc)["match_type"]
        for kind, runs in (d.get("extras") or {}).items():
            extras[(match_type, kind, "n")] += 1
            extras[(match_type, kind, "runs")] += brute.as_int(runs)
        for w in d.get("wickets") or []:
            kinds[(match_type, w.get("kind"))] += 1
    got = {}
    for r in jobs.extras_by_type(spark, folder).collect():
        got[(r.match_type, r.extra_type, "n")] = r.occurrences
        got[(r.match_type, r.extra_type, "runs")] = r.runs
    assert got == dict(extras)
    got = {(r.match_type, r.kind): r.wickets for r in jobs.dismissals_by_kind(spark, folder).collect()}
    assert got == dict(kinds)


def test_player_and_official_appearances(spark, folder, latest):
    players = defaultdict(set)
    officials = defaultdict(set)
    roles = (("match_referees", 0, "match_referee"), ("reserve_umpires", 0, "reserve_umpire"),
             ("tv_umpires", 0, "tv_umpire"), ("umpires", 0, "first_umpire"), ("umpires", 1, "second_umpire"))
    for _, _, doc in latest:
        info = doc["info"]
        match = brute.as_int(info.get("match_type_number"))
        for team, names in (info.get("players") or {}).items():
            for name in names or []:
                players[(team, name)].add(match)
        off = info.get("officials") or {}
        for key, i, role in roles:
            names = off.get(key) or []
            name = brute.text(names[i]) if len(names) > i else None
            if name is not None:
                officials[(name, role)].add(match)
    got = {(r.country, r.player_name): r.matches for r in jobs.player_appearances(spark, folder).collect()}
    assert got == {k: len(v) for k, v in players.items()}
    got = {(r.referee_name, r.referee_type): r.matches for r in jobs.official_appearances(spark, folder).collect()}
    assert got == {k: len(v) for k, v in officials.items()}


def test_partnerships_and_fall_of_wickets(spark, folder, latest):
    pairs = defaultdict(lambda: [0, 0])
    falls = {}
    for row, pos, doc in latest:
        match = brute.as_int(doc["info"].get("match_type_number"))
        for ii, inn in enumerate(doc["innings"]):
            ordered = []
            for ov in inn.get("overs") or []:
                for di, d in enumerate(ov.get("deliveries") or []):
                    ordered.append((brute.as_int(ov.get("over")) + 1, di, d))
            ordered.sort(key=lambda t: (t[0], t[1]))
            score, number = 0, 0
            for over, _, d in ordered:
                a, b = sorted((d.get("batter"), d.get("non_striker")))
                p = pairs[(match, ii, a, b)]
                p[0] += brute.as_int(d["runs"]["total"])
                p[1] += 1
                score += brute.as_int(d["runs"]["total"])
                for w in d.get("wickets") or []:
                    number += 1
                    falls[(match, ii, number)] = (w.get("player_out"), score, over)
    got = {(r.match_type_number, r.innings_index, r.batter_1, r.batter_2): [r.runs, r.deliveries] for r in jobs.partnerships(spark, folder).collect()}
    assert got == dict(pairs)
    got = {(r.match_type_number, r.innings_index, r.wicket_number): (r.player_out, r.score, r.over) for r in jobs.fall_of_wickets(spark, folder).collect()}
    assert got == falls


def test_corrected_match_fact_measures(spark, folder, latest):
    want = {}
    for _, _, doc in latest:
        h = brute.header(doc)
        sides = {}
        for x, team in (("a", h["first_team"]), ("b", h["second_team"])):
            m = Counter()
            overs = 0
            for inn in doc["innings"]:
                if inn.get("team") != team or team is None:
                    continue
                for ov in inn.get("overs") or []:
                    for d in ov.get("deliveries") or []:
                        extras = d.get("extras") or {}
                        illegal = "wides" in extras or "noballs" in extras
                        overs = max(overs, brute.as_int(ov.get("over")) + 1)
                        m["bowls_played"] += 0 if illegal else 1
                        m["extra_bowls_played"] += 1 if illegal else 0
                        m["extra_runs_scored"] += brute.as_int(d["runs"]["extras"])
                        m["fours"] += brute.as_int(d["runs"]["batter"]) == 4
                        m["sixes"] += brute.as_int(d["runs"]["batter"]) == 6
                        m["total_score"] += brute.as_int(d["runs"]["total"])
                        m["wicket_lost"] += len(d.get("wickets") or [])
            m["overs_played"] = overs
            sides[x] = m
        want[h["match"]] = tuple(sides[x][k] for x in ("a", "b") for k in MEASURES)
    rows = jobs.match_fact_corrected(spark, folder).collect()
    got = {r.match_id: tuple(r[f"{k}_by_team_{x}"] for x in ("a", "b") for k in MEASURES) for r in rows}
    assert got == want


MEASURES = ("overs_played", "bowls_played", "extra_bowls_played", "extra_runs_scored", "fours", "sixes",
            "total_score", "wicket_lost")


def test_toss_season_and_venue_summaries(spark, folder, latest):
    toss = defaultdict(lambda: [0, 0])
    seasons = defaultdict(lambda: [0, 0, 0])
    venues = defaultdict(lambda: [0, []])
    for _, _, doc in latest:
        h = brute.header(doc)
        if h["match_result"] == "Result Declared":
            t = toss[(h["match_type"], h["toss_decision"])]
            t[0] += 1
            t[1] += h["toss_winner"] == h["winner"]
        gender = brute.text(doc["info"].get("gender"))
        s = seasons[(h["season"], h["match_type"], gender)]
        s[0] += 1
        first_innings = None
        for ii, inn in enumerate(doc["innings"]):
            for ov in inn.get("overs") or []:
                for d in ov.get("deliveries") or []:
                    s[1] += 1
                    s[2] += brute.as_int(d["runs"]["total"])
                    if ii == 0:
                        first_innings = (first_innings or 0) + brute.as_int(d["runs"]["total"])
        v = venues[(h["venue"], h["city"] if h["city"] is not None else "NA")]
        v[0] += 1
        if first_innings is not None:
            v[1].append(first_innings)
    got = {(r.match_type, r.toss_decision): [r.matches, r.toss_winner_won] for r in jobs.toss_outcome(spark, folder).collect()}
    assert got == dict(toss)
    got = {(r.season, r.match_type, r.gender): [r.matches, r.deliveries, r.runs] for r in jobs.season_summary(spark, folder).collect()}
    assert got == dict(seasons)
    got = {(r.venue, r.city): (r.matches, r.avg_first_innings) for r in jobs.venue_summary(spark, folder).collect()}
    want = {k: (n, sum(runs) / len(runs) if runs else None) for k, (n, runs) in venues.items()}
    assert got.keys() == want.keys()
    for k, (n, avg) in want.items():
        assert got[k][0] == n
        assert (got[k][1] is None and avg is None) or abs(got[k][1] - avg) < 1e-9


def test_resends_and_live_progress_over_both_listings(spark, data_dir, folder):
    first, later = (str(data_dir / SAMPLE / f"{t}.parquet") for t in ("match_files", "new_files"))
    docs = brute.raw_documents(first, later)
    per_match = defaultdict(list)
    for row, pos, doc in docs:
        match = brute.as_int(doc["info"].get("match_type_number"))
        if match is not None:
            per_match[match].append((row, pos, doc))
    want = {}
    for match, items in per_match.items():
        if len(items) < 2:
            continue
        revisions = {brute.revision_of(d) for _, _, d in items} - {None}
        want[match] = (
            len(items), len(revisions), max(revisions) if revisions else None,
            sorted({r["path"] for r, _, _ in items}),
        )
    got = {r.match_type_number: (r.documents, r.revisions, r.max_revision, list(r.files)) for r in jobs.resent_matches(spark, folder).collect()}
    assert got == want

    live = jobs.LIVE_MATCH
    want = {}
    for row, pos, doc in per_match.get(live, []):
        balls = [d for inn in doc["innings"] for ov in inn.get("overs") or [] for d in ov.get("deliveries") or []]
        want[(row["path"], pos)] = (
            brute.revision_of(doc), len(balls), sum(brute.as_int(d["runs"]["total"]) for d in balls),
            isinstance(doc["info"].get("outcome"), dict),
        )
    got = {
        (r.stg_file_name, r.stg_file_row_number): (r.revision, r.deliveries, r.runs, r.has_result)
        for r in jobs.live_match_progress(spark, folder).collect()
    }
    assert got == want


def test_dropped_match_reasons(spark, data_dir, folder):
    from wicketline.plans import build

    layout = jobs.built(spark, folder, "dropped-check")
    in_fact = {r.match_id for r in build.read(spark, layout, "match_fact").select("match_id").collect()}
    copies = defaultdict(list)
    has_balls = set()
    for _, _, doc in brute.raw_documents(str(data_dir / SAMPLE / "match_files.parquet")):
        h = brute.header(doc)
        if h["match"] is None:
            continue
        copies[h["match"]].append(h)
        if any(ov.get("deliveries") for inn in doc["innings"] for ov in inn.get("overs") or []):
            has_balls.add(h["match"])
    teams = {t for hs in copies.values() for h in hs for t in (h["first_team"], h["second_team"]) if t is not None}

    def no_date(h):
        dates = h["dates"] if isinstance(h["dates"], list) else []
        return not dates or brute.text(dates[0]) is None

    want = {}
    for match, hs in copies.items():
        if match in in_fact:
            continue
        if match not in has_balls:
            reason = "no_deliveries"
        elif all(no_date(h) for h in hs):
            reason = "no_date"
        elif all(not {h["first_team"], h["second_team"], h["toss_winner"]} <= teams for h in hs):
            reason = "no_team"
        elif all(h["winner"] not in teams for h in hs):
            reason = "no_winner"
        elif all(h["city"] is None for h in hs):
            reason = "no_city"
        else:
            reason = "other"
        want[match] = (reason, len(hs))
    got = {r.match_type_number: (r.reason, r.headers) for r in jobs.dropped_matches(spark, folder).collect()}
    assert got == want
