"""How the loader reads malformed files; all file texts are made up for these tests."""

from __future__ import annotations

import json

from listing import file_row, listing

from wicketline.sources import documents

DOC = '{"meta": {"revision": 1}, "info": {}, "innings": []}'
TWICE = '{"meta": {"revision": 1, "revision": 2}, "info": {}, "innings": []}'
PRETTY = json.dumps(json.loads(DOC), indent=2)

# Text of each file, and the outcome of each of its units.
FILES = {
    "junk-after": (DOC + " xyz", {1: "parse"}),
    "two-on-a-line": (DOC + DOC, {1: "parse"}),
    "early-bracket": (DOC + "] junk", {1: "parse"}),
    "early-bracket-after-zero": (DOC + ",0] junk", {1: "parse"}),
    "one-element-repeats": (f"[{TWICE}, {DOC}, 7, \"text\", null]", {1: "parse", 2: "loaded", 3: "shape", 4: "shape", 5: "shape"}),
    "pretty-repeats": (PRETTY.replace('"info"', '"meta": {},\n  "info"'), {1: "parse"}),
    "pretty-cut-off": ("{\n  \"meta\": {\n    \"revision\": 1", {1: "parse", 2: "parse", 3: "parse"}),
    "good-and-bad-lines": (f"{DOC}\n{TWICE}\n\n{DOC} x\n{DOC}", {1: "loaded", 2: "parse", 3: "parse", 4: "loaded"}),
    "pretty": (PRETTY, {1: "loaded"}),
    "blank": (" \n", {0: "empty"}),
}


def test_outcome_of_every_unit(spark):
    rows = [file_row(name, None, raw=text.encode()) for name, (text, _) in FILES.items()]
    got: dict[str, dict[int, str]] = {}
    for row in documents.parse_units(listing(spark, rows)).select("path", "position", "status").collect():
        got.setdefault(row.path, {})[row.position] = row.status
    assert got == {name: units for name, (_, units) in FILES.items()}


def test_unparsable_lines_are_not_scanned(spark):
    rows = [file_row(name, None, raw=FILES[name][0].encode()) for name in ("pretty-cut-off", "pretty-repeats")]
    assert documents.scan_rows(documents.parse_units(listing(spark, rows))).count() == 0
