"""The loader against a plain-Python reading of the same files, and its edge cases."""

from __future__ import annotations

import gzip

import brute
import pyarrow as pa
import pytest
from golden import golden
from listing import file_row, listing
from pyspark.sql import functions as F

from wicketline.functions.json import is_array, is_object
from wicketline.sources import documents, landing


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_raw_and_rejects_match_plain_python(spark, data_dir, sample):
    path = data_dir / sample / "match_files.parquet"
    units = documents.parse_units(landing.read_listing(spark, str(data_dir / sample)))
    got_raw = sorted((r.stg_file_name, r.stg_file_row_number) for r in documents.raw_rows(units).collect())
    want_raw = sorted((row["path"], pos) for row, pos, _ in brute.raw_documents(str(path)))
    assert got_raw == want_raw
    got_rej = sorted((r.path, r.position, r.reason) for r in documents.reject_rows(units).collect())
    assert got_rej == brute.rejects(str(path))


def test_edge_files(spark):
    doc = golden()
    one_line = b'{"meta": {"revision": 1}, "info": {}, "innings": []}'
    # Made-up broken files: truncated JSON, an error page, a repeated key.
    rows = [
        file_row("plain.json", doc),
        file_row("packed.json.gz", doc),
        file_row("bom.json", None, raw="\ufeff".encode() + one_line),
        file_row("array.json", [doc, doc]),
        file_row("lines.json", None, raw=one_line + b"\n\n" + one_line + b"\n"),
        file_row("truncated.json", None, raw=one_line[:-5]),
        file_row("empty.json", None, raw=b"  \n"),
        file_row("null.json", None),
        file_row("page.json", None, raw=b"<html><body>error</body></html>"),
        file_row("repeat.json", None, raw=b'{"meta": {}, "meta": {}, "info": {}, "innings": []}'),
        file_row("noinnings.json", {"meta": {}, "info": {}}),
    ]
    units = documents.parse_units(listing(spark, rows))
    got = sorted((r.path, r.position, r.status) for r in units.collect())
    assert got == sorted([
        ("plain.json", 1, "loaded"), ("packed.json.gz", 1, "loaded"), ("bom.json", 1, "loaded"),
        ("array.json", 1, "loaded"), ("array.json", 2, "loaded"),
        ("lines.json", 1, "loaded"), ("lines.json", 2, "loaded"),
        ("truncated.json", 1, "parse"), ("empty.json", 0, "empty"), ("null.json", 1, "shape"),
        ("page.json", 1, "parse"), ("repeat.json", 1, "parse"), ("noinnings.json", 1, "shape"),
    ])


def test_listing_copies_load_once(spark):
    row = file_row("a.json", golden())
    units = documents.parse_units(listing(spark, [row, row, file_row("b.json", golden())]))
    assert sorted(r.stg_file_name for r in documents.raw_rows(units).collect()) == ["a.json", "b.json"]


def test_load_history_counts_every_unit(spark, data_dir):
    units = documents.parse_units(landing.read_listing(spark, str(data_dir / "odd")))
    history = documents.load_history(units).collect()
    total_units = units.where("status is not null").count()
    assert sum(r.documents_loaded + r.documents_rejected for r in history) == total_units
    for r in history:
        if r.documents_loaded == 0:
            assert r.status == "LOAD_FAILED"
        elif r.documents_rejected == 0:
            assert r.status == "LOADED"
        else:
            assert r.status == "PARTIALLY_LOADED"


def test_file_inventory_lists_each_file_once(spark, data_dir):
    from wicketline import jobs

    folder = str(data_dir / "odd")
    everything = jobs.file_inventory(spark, folder).collect()
    rows = brute.files(str(data_dir / "odd" / "match_files.parquet"))
    assert len(everything) == len(rows)
    narrow = jobs.file_inventory(spark, folder, pattern=r".*\.gz").collect()
    assert {r.path for r in narrow} <= {r.path for r in everything}
    assert all(r.compressed for r in narrow)


def test_scan_documents_and_document_meta(spark, data_dir):
    import re

    from wicketline import jobs

    path = str(data_dir / "odd" / "match_files.parquet")
    folder = str(data_dir / "odd")
    prefix = "cricket/json/"
    want = sorted(
        (row["path"], pos)
        for row in brute.files(path)
        if row["path"].startswith(prefix)
        for pos, status, _ in brute.units(row)
        if status in ("loaded", "shape")
    )
    got = sorted((r.path, r.position) for r in jobs.scan_documents(spark, folder, prefix).collect())
    assert got == want

    def created(value):
        if isinstance(value, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
            try:
                import datetime

                return datetime.date.fromisoformat(value)
            except ValueError:
                return None
        return None

    want = {
        (row["path"], pos): (created(doc["meta"].get("created")), brute.revision_of(doc))
        for row, pos, doc in brute.raw_documents(path)
    }
    got = {(r.stg_file_name, r.stg_file_row_number): (r.created, r.revision) for r in jobs.document_meta(spark, folder).collect()}
    assert got == want


def test_unpacked_files_leave_python_in_pieces():
    large = gzip.compress(b" " * landing.MAX_UNPACKED_BYTES)
    batch = (pa.array([True, True, False, True]), pa.array([large, large, b"{}", b"no gzip"]))
    pieces = [piece.to_pylist() for piece in landing.gunzip.func(iter([batch]))]
    assert [[row and len(row) for row in piece] for piece in pieces] == [
        [landing.MAX_UNPACKED_BYTES], [landing.MAX_UNPACKED_BYTES], [None, len(b"no gzip")]
    ]


def test_only_compressed_files_pass_through_python(spark, monkeypatch):
    def compressed_only(packed: pa.Array, content: pa.Array) -> pa.Array:
        assert all(data[:2] == b"\x1f\x8b" for data in content.to_pylist())
        return pa.array([gzip.decompress(data) for data in content.to_pylist()], pa.binary())

    monkeypatch.setattr(landing, "gunzip", F.arrow_udf(compressed_only, "binary"))
    rows = [("a.json", b"\xef\xbb\xbf{}"), ("b.json.gz", gzip.compress(b"[1]")), ("c.json", None), (None, b"2")]
    files = spark.createDataFrame(rows, "path string, content binary")
    assert {r.path: r.text for r in landing.with_text(files).collect()} == {"a.json": "{}", "b.json.gz": "[1]", "c.json": None, None: "2"}


def test_the_kind_of_a_value_is_told_whatever_it_holds(spark):
    texts = ['{"a": {"b": [1]}, "c": null}', "{}", '[{"a": 1}, "x", null]', "[]", '"text"', "1", "true", "null"]
    values = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.parse_json("t").alias("v"))
    got = {r.t: (r.o, r.a) for r in values.select("t", is_object(F.col("v")).alias("o"), is_array(F.col("v")).alias("a")).collect()}
    assert got == {t: (t[0] == "{", t[0] == "[") for t in texts}
