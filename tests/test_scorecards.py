"""Scorecards and the latest-document rule against plain-Python counts."""

from __future__ import annotations

from collections import Counter

import brute
import pytest

from wicketline import jobs
from wicketline.operators.latest import latest_documents
from wicketline.plans import clean

SAMPLES = ["odd", "sf0.01"]


@pytest.mark.parametrize("sample", SAMPLES)
def test_crossed_batter_scores(spark, data_dir, sample):
    got = {(r.match_type_number, r.team_name, r.batter): r.score for r in jobs.batter_scores(spark, str(data_dir / sample)).collect()}
    assert got == brute.crossed_batter_scores(str(data_dir / sample / "match_files.parquet"))


@pytest.mark.parametrize("sample", SAMPLES)
def test_once_per_delivery_rows(spark, data_dir, sample):
    rows = jobs.clean_deliveries_corrected(spark, str(data_dir / sample)).count()
    assert rows == len(brute.deliveries(str(data_dir / sample / "match_files.parquet")))


@pytest.mark.parametrize("sample", SAMPLES)
def test_latest_document_rule(spark, data_dir, sample):
    raw = jobs.raw_of(jobs.first_load_files(spark, str(data_dir / sample)))
    got = {r.match_type_number: (r.stg_file_name, r.stg_file_row_number) for r in latest_documents(raw).collect()}
    assert got == brute.latest_documents(str(data_dir / sample / "match_files.parquet"))


def test_team_totals_corrected_sum_once(spark, data_dir):
    folder = str(data_dir / "odd")
    totals = jobs.team_totals_corrected(spark, folder).collect()
    latest = brute.latest_documents(str(data_dir / "odd" / "match_files.parquet"))
    expected = {}
    for match, _, team, _, _, d, key in brute.deliveries(str(data_dir / "odd" / "match_files.parquet")):
        if latest.get(match) == key:
            expected[(match, team)] = expected.get((match, team), 0) + (brute.as_int(d["runs"]["total"]) or 0)
    assert {(r.match_type_number, r.team_name): r.total_score for r in totals} == expected


def test_header_null_tokens(spark, data_dir):
    headers = clean.clean_matches(jobs.raw_of(jobs.first_load_files(spark, str(data_dir / "odd"))))
    bad = headers.where("city in ('', 'null', '\\\\n') or match_stage in ('', 'null', '\\\\n')").count()
    assert bad == 0


def test_header_rules_match_plain_python(spark, data_dir):
    path = str(data_dir / "odd" / "match_files.parquet")
    want = {}
    for row, pos, doc in brute.raw_documents(path):
        h = brute.header(doc)
        event = doc["info"].get("event") if isinstance(doc["info"].get("event"), dict) else {}
        stage = brute.text(event.get("match_number")) or brute.text(event.get("stage")) or "NA"
        dates = h["dates"] if isinstance(h["dates"], list) else []
        first_date = brute.text(dates[0]) if dates else None
        want[(row["path"], pos)] = (
            h["match"], stage, first_date, h["first_team"], h["second_team"], h["match_result"], h["winner"],
            h["toss_winner"], h["toss_decision"], h["city"], h["venue"], brute.as_int(doc["info"].get("overs")),
        )
    rows = clean.clean_matches(jobs.raw_of(jobs.first_load_files(spark, str(data_dir / "odd")))).collect()
    got = {
        (r.stg_file_name, r.stg_file_row_number): (
            r.match_type_number, r.match_stage, r.event_date.isoformat() if r.event_date else None, r.first_team,
            r.second_team, r.match_result, r.winner, r.toss_winner, r.toss_decision, r.city, r.venue, r.overs,
        )
        for r in rows
    }
    assert got == want


def test_flatten_row_counts_and_fielders(spark, data_dir):
    path = str(data_dir / "odd" / "match_files.parquet")
    folder = str(data_dir / "odd")
    crossed = extras = 0
    wickets = Counter()
    for _, _, _, _, _, d, key in brute.deliveries(path):
        crossed += max(len(d.get("extras") or {}), 1) * max(len(d.get("wickets") or []), 1)
        extras += len(d.get("extras") or {})
        for w in d.get("wickets") or []:
            names = tuple(f.get("name") for f in (w.get("fielders") or []))
            wickets[(key, w.get("player_out"), names)] += 1
    players = sum(
        len(names or []) for _, _, doc in brute.raw_documents(path) for names in (doc["info"].get("players") or {}).values()
    )
    assert jobs.clean_deliveries(spark, folder).count() == crossed
    assert jobs.delivery_extras(spark, folder).count() == extras
    got = Counter(
        ((r.stg_file_name, r.stg_file_row_number), r.player_out, tuple(r.fielders))
        for r in jobs.delivery_wickets(spark, folder).collect()
    )
    assert got == wickets
    assert jobs.clean_players(spark, folder).count() == players
    assert jobs.match_officials(spark, folder).count() == len(brute.raw_documents(path))
