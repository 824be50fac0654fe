"""The refresh over a real landing folder of JSON files (made-up matches)."""

from __future__ import annotations

import gzip
import json
import os
import time

from golden import golden

from wicketline.sources import landing
from wicketline.streaming import increments, refresh


def test_folder_refresh_loads_late_nested_and_gzipped_files(spark, work_dir):
    first, land, root = (os.path.join(work_dir, d) for d in ("first", "land", "warehouse"))
    os.makedirs(first)
    os.makedirs(os.path.join(land, "2025", "01", "02"))
    with open(os.path.join(first, "9001.json"), "w") as f:
        json.dump(golden(), f)
    layout = refresh.initialize(spark, landing.read_folder(spark, first), root)

    with gzip.open(os.path.join(land, "2025", "01", "02", "9002.json.gz"), "wt") as f:
        json.dump(golden(match_type_number=9002, teams=["Gamma", "Alpha"]), f)
    late = os.path.join(land, "9003.json")
    with open(late, "w") as f:
        json.dump(golden(match_type_number=9003), f)
    old = time.time() - 200 * 86400
    os.utime(late, (old, old))

    counts = {r.table_name: r.row_count for r in refresh.refresh(spark, land, root, listing=False).collect()}
    assert counts["raw"] == 3 and counts["match_fact"] == 3 and counts["team_dim"] == 3
    teams = {r.team_name: r.team_id for r in increments.read(spark, layout, "team_dim").collect()}
    assert teams == {"Alpha": 1, "Beta Isles": 2, "Gamma": 3}

    again = {r.table_name: r.row_count for r in refresh.refresh(spark, land, root, listing=False).collect()}
    assert again == counts
