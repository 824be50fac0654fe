"""All stages of the corpus pipeline on small, made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline
from tokenizers import Tokenizer

RNG = random.Random(5)
SCHEMA = "doc_id long, text string, lang string, source string, `meta.lang` string, _ledger string, ledger int, `key` string"


def _text(words: int) -> str:
    return " ".join("".join(RNG.choices("abcdefghij", k=RNG.randrange(3, 9))) for _ in range(words)) + "."


def test_stages_keep_clean_documents_and_all_columns(spark, tmp_path):
    import os

    clean = {i: _text(120) for i in range(40)}
    rows = [(i, t, None if i % 5 else "en", f"s{i % 3}" if i % 7 else None) for i, t in clean.items()]
    rows += [(100, clean[3], "en", "s0"), (101, clean[4].replace(" ", "  "), "en", "s1"), (102, clean[5] + " more", "en", "s2")]
    rows += [(200, None, None, None), (201, "", "en", "s1"), (202, "too short", "en", "s1"), (None, _text(90), None, "s1"), rows[8]]
    full = [(*row, f"m{row[0]}", f"l{row[0]}", 7, "k") for row in rows]
    spark.createDataFrame(full, SCHEMA).repartition(3).write.parquet(str(tmp_path / "some" / "documents.parquet"))
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none" / "documents.parquet"))

    docs = spark.read.parquet(str(tmp_path / "some" / "documents.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test")
        assert docs.columns[:8] == ["doc_id", "text", "lang", "source", "meta.lang", "_ledger", "ledger", "key"]
        left[name] = docs.collect()
        assert all((r["meta.lang"], r["_ledger"], r["ledger"]) == (f"m{r.doc_id}", f"l{r.doc_id}", 7) for r in left[name])
    ids = {name: sorted((r.doc_id for r in found), key=str) for name, found in left.items()}
    everyone = sorted([*clean, None], key=str)
    assert ids["quality rules"] == sorted([*clean, 8, 100, 101, 102, None], key=str)
    # The copy with more white space is the longer one, and stays.
    assert ids["exact copies"] == sorted([*[i for i in clean if i != 4], 101, 102, None], key=str)
    assert ids["near copies"] == sorted([*[i for i in clean if i != 4], 101, None], key=str)
    assert set(ids["source mix"]) <= set(ids["near copies"]) and len(ids["source mix"]) > len(everyone)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert all(r.ids == library.encode(r.text, add_special_tokens=False).ids for r in left["token ids"])
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
