"""Refreshes that share a landing window, and overwritten files (made-up matches)."""

from __future__ import annotations

import json
import os

from golden import golden
from listing import file_row, listing

from wicketline.sources import landing
from wicketline.streaming import increments, refresh


def _facts(spark, layout):
    return [
        {r.match_id for r in increments.read(spark, layout, t).select("match_id").distinct().collect()}
        for t in ("match_fact", "delivery_fact")
    ]


def test_no_match_is_lost_between_refreshes_of_one_window(spark, work_dir):
    land, root = os.path.join(work_dir, "land"), os.path.join(work_dir, "warehouse")
    layout = refresh.initialize(spark, listing(spark, [file_row("0.json", golden(match_type_number=9100))]), root)
    for number, minute in ((9101, 1), (9102, 3), (9103, 10)):
        rows = [file_row(f"{number}.json", golden(match_type_number=number), landed_minutes=minute)]
        listing(spark, rows).write.parquet(f"{land}/drop-{number}")
        refresh.refresh(spark, land, root)
    assert _facts(spark, layout) == [{9100, 9101, 9102, 9103}] * 2


def test_an_overwritten_file_is_loaded_once_more(spark, work_dir):
    first, land, root = (os.path.join(work_dir, d) for d in ("first", "land", "warehouse"))
    for folder in (first, land):
        os.makedirs(folder)
    with open(os.path.join(first, "0.json"), "w") as f:
        json.dump(golden(match_type_number=9200), f)
    layout = refresh.initialize(spark, landing.read_folder(spark, first), root)
    path = os.path.join(land, "1.json")
    for number in (9201, 9202, 9202):
        with open(path, "w") as f:
            json.dump(golden(match_type_number=number), f)
        refresh.refresh_every(spark, land, root, interval_seconds=0, runs=1, listing=False)
    loaded = increments.read(spark, layout, "raw").selectExpr("try_variant_get(info, '$.match_type_number', 'long') AS n")
    assert sorted(r.n for r in loaded.collect()) == [9200, 9201, 9202]
    assert _facts(spark, layout) == [{9200, 9201, 9202}] * 2
