"""Plain-Python versions of the loading and flattening rules, used only to check the Spark jobs.

They read the landing listing with pyarrow and walk every document with the json module,
so they share no code with the library.
"""

from __future__ import annotations

import gzip
import json
from collections import defaultdict

import pyarrow.parquet as pq


class RepeatedKey:
    """Stands for an object that names a key twice."""


def _object(pairs):
    return dict(pairs) if len({k for k, _ in pairs}) == len(pairs) else RepeatedKey()


def _loads(text):
    """(is JSON syntax, value)."""
    try:
        return True, json.loads(text, object_pairs_hook=_object)
    except ValueError:
        return False, None


def _repeats(value):
    if isinstance(value, dict):
        return any(_repeats(v) for v in value.values())
    if isinstance(value, list):
        return any(_repeats(v) for v in value)
    return isinstance(value, RepeatedKey)


def files(path, *more):
    """Distinct (path, content) files of one or more listings with the earliest times."""
    table = [row for p in (path, *more) for row in pq.read_table(p).to_pylist()]
    merged = {}
    for row in table:
        key = (row["path"], row["content"])
        if key in merged:
            old = merged[key]
            old["modified_ts"] = min(old["modified_ts"], row["modified_ts"])
            old["landed_ts"] = min(old["landed_ts"], row["landed_ts"])
        else:
            merged[key] = dict(row)
    return list(merged.values())


def text_of(row):
    data = row["content"]
    if row["path"].endswith(".gz"):
        try:
            data = gzip.decompress(data)
        except OSError:
            pass
    text = data.decode("utf-8", errors="replace")
    return text[1:] if text.startswith("\ufeff") else text


def units(row):
    """(position, status, document) for every unit of one file."""
    text = text_of(row)
    if not text.strip():
        return [(0, "empty", None)]
    ok, value = _loads(text)
    if ok:
        docs = value if isinstance(value, list) else [value]
        parsed = [(True, d) for d in docs]
    else:
        parsed = [_loads(line) for line in text.split("\n") if line.strip()]
    out = []
    for i, (ok, doc) in enumerate(parsed, start=1):
        if not ok or _repeats(doc):
            out.append((i, "parse", None))
        elif (
            isinstance(doc, dict)
            and isinstance(doc.get("meta"), dict)
            and isinstance(doc.get("info"), dict)
            and isinstance(doc.get("innings"), list)
        ):
            out.append((i, "loaded", doc))
        else:
            out.append((i, "shape", None))
    return out


def raw_documents(path, *more):
    """Accepted documents as (file row, position, document)."""
    out = []
    for row in files(path, *more):
        for pos, status, doc in units(row):
            if status == "loaded":
                out.append((row, pos, doc))
    return out


def rejects(path):
    return sorted(
        (row["path"], pos, status)
        for row in files(path)
        for pos, status, _ in units(row)
        if status != "loaded"
    )


def as_int(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return int(value)
    try:
        return int(str(value).strip())
    except ValueError:
        return None


def deliveries(path):
    """Once-per-delivery rows: (match, innings index, team, over, position, delivery, document key)."""
    out = []
    for row, pos, doc in raw_documents(path):
        match = as_int(doc["info"].get("match_type_number"))
        for ii, inn in enumerate(doc["innings"]):
            for ov in inn.get("overs") or []:
                for di, d in enumerate(ov.get("deliveries") or []):
                    out.append((match, ii, inn.get("team"), as_int(ov.get("over")) + 1, di, d, (row["path"], pos)))
    return out


def crossed_batter_scores(path):
    """Runs per (match, team, batter) over rows crossed by extras members and wickets."""
    scores = defaultdict(int)
    for match, _, team, _, _, d, _ in deliveries(path):
        fan = max(len(d.get("extras") or {}), 1) * max(len(d.get("wickets") or []), 1)
        scores[(match, team, d.get("batter"))] += as_int(d["runs"]["batter"]) * fan
    return dict(scores)


def revision_of(doc):
    return as_int(doc["meta"].get("revision"))


def latest_documents(path):
    """Document key of the winning document per match."""
    best = {}
    for row, pos, doc in raw_documents(path):
        match = as_int(doc["info"].get("match_type_number"))
        if match is None:
            continue
        rev = revision_of(doc)
        rank = (rev is not None, rev if rev is not None else 0, row["landed_ts"], row["path"], pos)
        if match not in best or rank > best[match][0]:
            best[match] = (rank, (row["path"], pos))
    return {m: key for m, (_, key) in best.items()}


NULL_TOKENS = ("", "null", "\\n")


def text(value):
    """Text as the header rules read it: numbers as text, null tokens as None."""
    if value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, bool):
        value = "true" if value else "false"
    value = str(value)
    return None if value in NULL_TOKENS else value


def header(doc):
    info = doc["info"]
    outcome = info.get("outcome") if isinstance(info.get("outcome"), dict) else {}
    teams = info.get("teams") if isinstance(info.get("teams"), list) else []
    winner = text(outcome.get("winner"))
    result = text(outcome.get("result"))
    if winner is not None:
        match_result = "Result Declared"
    elif result == "tie":
        match_result = "Tie"
    elif result == "no result":
        match_result = "No Result"
    else:
        match_result = result
    toss = info.get("toss") if isinstance(info.get("toss"), dict) else {}
    decision = text(toss.get("decision"))
    return {
        "match": as_int(info.get("match_type_number")),
        "match_type": text(info.get("match_type")),
        "season": text(info.get("season")),
        "city": text(info.get("city")),
        "venue": text(info.get("venue")),
        "first_team": text(teams[0]) if len(teams) > 0 else None,
        "second_team": text(teams[1]) if len(teams) > 1 else None,
        "winner": winner if winner is not None else "NA",
        "match_result": match_result,
        "toss_winner": text(toss.get("winner")),
        "toss_decision": decision[:1].upper() + decision[1:].lower() if decision else decision,
        "dates": info.get("dates"),
    }


def latest_docs(path):
    """(file row, position, document) of each match's latest document."""
    latest = latest_documents(path)
    return [
        (row, pos, doc)
        for row, pos, doc in raw_documents(path)
        if latest.get(as_int(doc["info"].get("match_type_number"))) == (row["path"], pos)
    ]
