"""Near duplicates among many texts that share their passages, against all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from wicketline.llm import near_duplicates


def test_many_sets_at_common_shingles(spark):
    rng = random.Random(11)
    passages = [" ".join(f"w{p}x{i}" for i in range(30)) for p in range(14)]
    picks = list({tuple(sorted(rng.sample(range(14), 10))) for _ in range(160)})
    texts = [" ".join(passages[p] for p in pick) for pick in picks]
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (text.split() for text in texts)]
    # More sets meet at one shingle than are ever drawn as pivots there.
    assert max(sum(s in one for one in sets) for s in sets[0]) > max(near_duplicates.PIVOTS) + 1
    root = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert 1 < len(set(root)) < len(sets)
    found = near_duplicates.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.key: r.component for r in found} == dict(enumerate(root))


def test_shingles_move_without_sketches(spark):
    texts = [" ".join(f"w{n}x{i}" for i in range(20)) for n in range(3)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " more"])), "key long, text string")
    met = near_duplicates.shared_shingles(near_duplicates.prefixes(docs, "key", "text"))
    assert met.columns == ["shingle", "set", "size", "place"]
    assert met.select("set").distinct().count() == 2
