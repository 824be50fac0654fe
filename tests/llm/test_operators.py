"""Each operator on small, made-up rows, odd ones included, against a plain version of its rule."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from wicketline.llm import bpe, components, exact_duplicates, html_text, language, mixing, near_duplicates, quality, repeats, toxicity, warc

RNG = random.Random(3)
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _text(n: int, letters: str = "abcdefghijklmnop") -> str:
    return " ".join("".join(RNG.choice(letters) for _ in range(RNG.randrange(2, 8))) for _ in range(n))


def _near(text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[RNG.randrange(len(words))] = "changed"
    return " ".join(words)


BASE = [_text(n) for n in (3, 60, 150, 400)]
TEXTS = [
    None, "", " \t\n", "Σ one", *BASE, *BASE, BASE[1].replace(" ", "\n "), *[_near(BASE[3], k) for k in (1, 3, 9, 20)],
    BASE[2] + " " + BASE[1], "line one\nline one\nother " + "x y z " * 40, "é" * 3000, "a " * 5000, "It's <|endoftext|> #*$ 12",
]
SCHEMA = "doc_id long, text string, lang string, source string, key string, size int"


@pytest.fixture(scope="module")
def docs(spark):
    # The last two columns have names that operators use themselves.
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, "k", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_follows_targets(docs, empty):
    rows = mixing.plan(docs, shards=4).collect()
    assert rows and all(0 <= r.times <= 2 and len(r.shards) == r.times for r in rows)
    assert {r.key: r.size for r in rows} == {i: len(WORDS.findall(t or "")) for i, t in enumerate(TEXTS)}
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert sorted(rows) == sorted(mixing.plan(docs, shards=4).collect())
    assert mixing.mix(docs, shards=4).count() == sum(r.times for r in rows)
    assert mixing.mix(docs, shards=4).columns == docs.columns
    assert mixing.plan(empty).count() == 0


def test_small_sources_are_filled_past_a_long_document(spark):
    # Made-up texts: one large source, and small ones whose words are mostly in one document.
    rows = [(i, "w " * 3, "a") for i in range(2500)]
    rows += [(10_000 * s + i, "w " * (400 if i == 0 else 1 + i % 9), f"b{s}") for s in range(1, 9) for i in range(60)]
    plan = mixing.plan(spark.createDataFrame(rows, "doc_id long, text string, source string"), shards=4, share=0.7).collect()
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        room = own[0].target - sum(r.size * r.times for r in own)
        whole = int(own[0].target // own[0].source_size)
        assert room >= 0 and all(r.size > room for r in own if r.times == whole)


def test_encoding_equals_the_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    definition = bpe.read_vocabulary(VOCABULARY)
    for row in bpe.decode(bpe.encode(docs, definition), definition).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_page_text_leaves_out_template_and_boilerplate(spark):
    page = "<html><body><nav>Menu</nav><article><p>Join us<p>Story {0} &amp; more<br>of it</article><form>x</form></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)] + [(90, None, None), (91, "http://b.example", "<p>Cut o")]
    found = {r.key: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i} & more of it" for i in range(8)} | {90: "", 91: "Cut o"}


@pytest.mark.parametrize("wrapper", ["<form id=aspnetForm>{}</form>", "<div class='page has-sidebar'>{}</div>", "<div class=with-sidebar><form>{}</form></div>"])
def test_wrappers_do_not_hide_the_article(wrapper):
    story, aside = "<p>A story of some length.</p>", "<nav>Menu</nav><div class=sidebar><p>Other</div>"
    for article in (f"<article>{story}</article>", f"<main>{story}</main>", f"<div>{story}</div>"):
        page = "<body>" + wrapper.format(aside + article) + "<div class=comments><p>Nice</div></body>"
        assert [text for _, text in html_text.blocks(page)[1]] == ["A story of some length."]


def test_regions_beside_the_article_stay_hidden():
    comments = "<div id=comments><article>A comment that is longer than the story</article></div>"
    teaser = "<div class=related><article>Teaser</article></div>"
    assert [t for _, t in html_text.blocks(f"<main><article>Story</article>{comments}</main>{teaser}")[1]] == ["Story"]
    assert "A long story" in [t for _, t in html_text.blocks(f"<div>A long story</div>{teaser}")[1]]


def _shingles(text: str | None) -> set:
    words = WORDS.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_texts_stay_where_they_are_when_few_copies_are_dropped(docs, spark, capsys):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        exact_duplicates.drop_copies(docs).explain()
    finally:
        spark.conf.set(name, before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_near_duplicates_equal_all_pairs(docs, empty):
    sets = [_shingles(t) for t in TEXTS]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.key: (r.size, r.component) for r in near_duplicates.find(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert near_duplicates.find(empty).count() == 0


def test_components_equal_plain_merging(spark):
    links = [(i, i + 1) for i in range(40)] + [(RNG.randrange(100, 180), RNG.randrange(100, 180)) for _ in range(60)] + [(200, 200)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.root) for r in found) == sorted((n, r) for n, r in root.items() if n != r)


def test_exact_duplicates(docs, empty):
    groups: dict[str, list] = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    assert {r.key: (r.keep, r.copies) for r in exact_duplicates.find(docs).collect()} == want
    assert exact_duplicates.drop_copies(docs).count() == len(groups)
    assert exact_duplicates.find(empty).count() == 0


def test_exact_copies_are_dropped_row_by_row(spark):
    rows = [(1, "a"), (None, "a"), (None, "b"), (None, None), (2, "c"), (2, "a"), (3, "d"), (3, "d"), (3, "d "), (None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = [(None, None), (None, "b"), (1, "a"), (2, "c"), (3, "d ")]
    assert sorted(map(tuple, exact_duplicates.drop_copies(docs).collect()), key=str) == sorted(want, key=str)
    assert exact_duplicates.find(docs).where("kept").count() == len(want)


def test_archives_round_trip(spark):
    html = {1: "<p>é</p>" * 300, 2: "<p>é</p>" * 300, 3: "short", 4: "short", 5: None}
    pages = spark.createDataFrame([(i, None, h) for i, h in html.items()], "page_id long, url string, html string")
    for row in warc.round_trip(pages).collect():
        payload = (html[int(row.key)] or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "2") if row.key == "1" else ("response", None))


def test_archives_keep_every_payload_of_a_repeated_key(spark):
    copy, other = "copy " * 300, "other " * 300
    pages = spark.createDataFrame([(1, None, copy), (1, None, other), (2, None, copy)], "page_id long, url string, html string")
    found = {(r.key, r.payload_bytes, r.record_type, r.refers_to) for r in warc.round_trip(pages).collect()}
    assert found == {("1", 1500, "revisit", "2"), ("1", 1800, "response", None), ("2", 1500, "response", None)}


def test_language_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    model = language.train(docs.where("doc_id % 4 != 2"))
    held_out = docs.where("doc_id % 4 = 2")
    rows = language.predict(held_out, model, keep=("doc_id", "lang")).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {r.lang_pred for r in language.predict(odd, model).collect()} == {"und"}


def test_toxic_texts_score_higher(spark):
    rows = [(i, _text(80) + (" vile words" if i % 3 == 0 else " kind words") + _text(20), int(i % 3 == 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "key long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    tests = [(1, _text(300) + " vile words " + _text(90)), (2, _text(300)), (3, None), (4, "")]
    scores = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.5 > max(scores[2], scores[3], scores[4])


def test_rare_words_never_pass_for_insults(spark):
    # Made-up words. Among 400,000 of them, many share the first 20 bits of their hash with one of the insults.
    insults = [f"vile{i}" for i in range(40)]
    rows = [(i, _text(30) + " " + " ".join(RNG.sample(insults, 12) if i % 2 else RNG.sample(WORDS.findall(BASE[3]), 12)), i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "key long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    rare = spark.createDataFrame([(i, " ".join(f"rare{i}x{k}" for k in range(1000))) for i in range(400)], "doc_id long, text string")
    assert len({r.score for r in toxicity.score(rare, model).collect()}) == 1


def test_punctuation_does_not_hide_insults(spark):
    # Made-up texts.
    rows = [(i, " ".join(f"{_text(1)} {'vile' if i % 2 else 'kind'}" for _ in range(6)), i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "key long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    tests = ["vile " * 6, "«vile!!» " * 6, "🤬vile…🤬 *** " * 6, "¿(VILE)！### " * 6]
    scores = {r.score for r in toxicity.score(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string"), model).collect()}
    assert len(scores) == 1 and scores.pop() > 0.5


def test_quality_measurements(docs, empty):
    for row in quality.ledger(docs).collect():
        words = WORDS.findall(row.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        lines = [x for x in (row.text or "").split("\n") if WORDS.search(x)]
        m = row.ledger
        assert (m.n_words, m.word_chars) == (len(words), sum(map(len, words)))
        assert m.n_repeat_words == len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})
        assert m.n_dup_lines == len(lines) - len(set(lines))
        assert m.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or ""))
    assert quality.ledger(empty).where(quality.passes("v1", quality.F.col("ledger.failed"))).count() == 0
    assert {r.rule for r in quality.ablation(quality.ledger(docs)).collect()} == set(quality.POLICIES["v1"])


def test_repeated_passages_equal_brute_force(docs, empty):
    texts = [(t or "").encode() for t in TEXTS]
    times = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for row in repeats.remove(docs).collect():
        text = texts[row.key]
        cut = bytearray(len(text))
        for i in range(len(text) - 199):
            if times[text[i : i + 200]] > 1:
                cut[i : i + 200] = b"\1" * 200
        assert bytes(row.kept) == bytes(b for b, c in zip(text, cut) if not c)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), sum(cut), len(re.findall(b"\1+", cut)))
    assert repeats.remove(empty).count() == 0
