"""Refreshes are seen whole, keep a history, and corrections replace facts (made-up matches)."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from golden import golden
from listing import BASE, file_row, listing
from wicketline.plans.build import BUILD_ORDER
from wicketline.streaming import corrections, increments, refresh


def _resent(number: int, revision: int, runs: int, balls: int = 3) -> dict:
    match = golden(match_type_number=number)
    match["meta"]["revision"] = revision
    over = match["innings"][0]["overs"][0]
    over["deliveries"] = [
        {**over["deliveries"][0], "runs": {"total": runs, "extras": 0, "batter": runs}} for _ in range(balls)
    ]
    return match


def _all(spark, layout):
    return {t: Counter(str(r) for r in increments.read(spark, layout, t).drop("meta", "info", "innings", "player_out_fielders").collect()) for t in BUILD_ORDER}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """A bulk load of three matches, and one refresh that stops midway before it is run again."""
    folder = str(tmp_path_factory.mktemp("increments"))
    land, root = os.path.join(folder, "land"), os.path.join(folder, "warehouse")
    bulk = [file_row(f"{n}.json", _resent(n, 1, 4)) for n in (1, 2, 3)]
    layout = refresh.initialize(spark, listing(spark, [*bulk, bulk[0]]), root)
    later = [
        file_row("1.json", _resent(1, 2, 6, balls=5), landed_minutes=1),
        file_row("2.json", _resent(2, 1, 4), landed_minutes=2),
        file_row("2.json", _resent(2, 1, 4), landed_minutes=11),
        file_row("4.json", _resent(4, 1, 1), landed_minutes=12),
        file_row("4.json", _resent(4, 2, 2), landed_minutes=13),
        file_row("4.json", _resent(4, 2, 2), landed_minutes=21),
        file_row("bad.json", None, landed_minutes=12, raw=b"{"),
        file_row("2.json", _resent(2, 0, 9), landed_minutes=22),
    ]
    listing(spark, [*later, later[0]]).write.parquet(f"{land}/drop-1")
    before = _all(spark, layout)
    stop = pytest.MonkeyPatch()

    def stopped(run):
        raise RuntimeError("stopped midway")

    stop.setattr(refresh, "refresh_delivery_fact", stopped)
    with pytest.raises(RuntimeError):
        refresh.refresh(spark, land, root)
    stop.undo()
    seen = _all(spark, layout)
    refresh.refresh(spark, land, root)
    return layout, land, before, seen


def test_a_refresh_that_stopped_midway_is_not_seen(spark, warehouse):
    layout, land, before, seen = warehouse
    assert seen == before
    after = _all(spark, layout)
    assert sum(after["raw"].values()) == 7 and sum(after["match_fact"].values()) == 4
    refresh.refresh(spark, land, layout.root)
    assert _all(spark, layout) == after


def test_history_tells_what_each_window_brought(spark, warehouse):
    layout, *_ = warehouse
    rows = increments.read(spark, layout, refresh.HISTORY).drop("increment").orderBy("window_start").collect()
    start = int(BASE.timestamp()) // 300 * 300
    balls = increments.read(spark, layout, "delivery_fact").where("match_id = 4").count()
    assert [(int(r[0].timestamp()) - start, *r[1:]) for r in rows] == [
        (0, 0, 1, 1, 1, 0, 0, 0, False),
        (600, 3, 0, 1, 2, 1, 1, balls, False),
        (1200, 0, 1, 1, 1, 0, 0, 0, False),
    ]


def test_files_of_any_name_are_loaded_from_a_folder(spark, work_dir):
    land, root = os.path.join(work_dir, "land"), os.path.join(work_dir, "warehouse")
    os.makedirs(land)
    layout = refresh.initialize(spark, listing(spark, [file_row("0.json", golden(match_type_number=10))]), root)
    names = ["final [rain].json", "a{1}.json", "50% off?.json", "naïve *#1.json"]
    for number, name in enumerate(names, 11):
        with open(os.path.join(land, name), "w") as f:
            json.dump(golden(match_type_number=number), f)
    refresh.refresh(spark, land, root, listing=False)
    for table in ("match_fact", "delivery_fact"):
        found = {r.match_id for r in increments.read(spark, layout, table).select("match_id").distinct().collect()}
        assert found == {10, 11, 12, 13, 14}
