"""Split landed files into JSON documents, parse them, and sort them into loaded and rejected.

Reading rules, applied per file on the executors with no shuffle:

* If the whole text is one value in JSON syntax, an array yields its elements in order and
  any other value is itself the one document.
* Otherwise each non-blank line is parsed on its own (newline-delimited files).
* A file with no non-blank text is one 'empty' reject at position 0.
* A text that is not valid JSON, or repeats an object key, is a 'parse' reject.
* A parsed document must be an object whose ``meta`` and ``info`` are objects and whose
  ``innings`` is an array; anything else is a 'shape' reject.

Positions count elements or non-blank lines from 1, rejected ones included, so the
loaded and rejected units of a file together number every unit exactly once.
Documents are never given a schema inferred from the data: the roots stay VARIANT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import is_array, is_object
from .landing import distinct_files, is_compressed, with_text

LOADED = "loaded"
REJECT_EMPTY = "empty"
REJECT_PARSE = "parse"
REJECT_SHAPE = "shape"
# Bytes that an earlier load has read from the same path: listed, but not parsed again.
KNOWN = "known"

ROOTS_TYPE = "struct<meta:variant,info:variant,innings:variant>"

RAW_COLUMNS = (
    "meta",
    "info",
    "innings",
    "stg_file_name",
    "stg_file_row_number",
    "stg_file_hashkey",
    "stg_modified_ts",
)
# Stored beside the declared raw columns: when the file arrived, for latest-revision rules
# and for the refresh's five-minute windows.
RAW_EXTRA_COLUMNS = ("stg_landed_ts",)


def _wrapped(text: F.Column) -> F.Column:
    """A text parsed as the first element of an array that ends with a number made from it.

    The JSON parser stops after the first value. The number comes out as the second and last
    element only if the text is one value and doesn't close the array early.
    """
    guard = F.xxhash64(text).cast("string")
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), guard, F.lit("]")))


def _unwrapped(text: F.Column, wrapped: F.Column) -> F.Column:
    """The JSON value that a text consists of; NULL if it is none, or repeats an object key."""
    whole = (F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def _one_value(text: F.Column) -> F.Column:
    return _unwrapped(text, _wrapped(text))


def _is_json(text: F.Column) -> F.Column:
    """Whether a text is one value in JSON syntax, repeated object keys or not."""
    one_more, two_more = (F.json_array_length(F.concat(F.lit("["), text, F.lit(end))) for end in (",0]", ",0,0]"))
    return F.coalesce((one_more == 2) & (two_more == 3), F.lit(False))


def _no_document(kind: str) -> F.Column:
    return F.array(F.struct(F.try_parse_json(F.lit(None).cast("string")).alias("doc"), F.lit(kind).alias("kind")))


def _units(text: F.Column, whole: F.Column) -> F.Column:
    """Array of (doc, kind) units of one file's text, given the value it consists of, if any."""
    elements = F.try_variant_get(whole, "$", "array<variant>")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    # Somewhere in these texts an object repeats a key; each element is judged by itself.
    apart = F.when(text.rlike(r"^\s*\["), F.from_json(text, "array<string>")).otherwise(F.array(text))
    return (
        F.when(text.isNull(), _no_document(KNOWN))
        .when(~text.rlike(r"\S"), _no_document(REJECT_EMPTY))
        .when(
            whole.isNotNull(),
            F.transform(
                F.coalesce(elements, F.array(whole)),
                lambda e: F.struct(e.alias("doc"), F.lit("whole").alias("kind")),
            ),
        )
        .when(
            _is_json(text),
            F.transform(
                apart,
                lambda e: F.struct(
                    _one_value(e).alias("doc"), F.when(e.rlike(r"^\s*[{\[]"), "line").otherwise("whole").alias("kind")
                ),
            ),
        )
        .otherwise(F.transform(lines, lambda line: F.struct(_one_value(line).alias("doc"), F.lit("line").alias("kind"))))
    )


FILE = ("path", "hashkey", "modified_ts", "landed_ts", "length", "landings")


def parse_units(files: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per unit of every distinct file, with its status and roots.

    Columns: path, hashkey, modified_ts, landed_ts, length, landings (every time these bytes landed
    at this path), position, status, meta, info, innings. ``status`` is 'loaded' or a reject reason.
    A file holding an empty array has one row with NULL position and status, so per-file reports
    still see it. Files whose path and hashkey are in ``known`` have one row of status 'known'.
    """
    distinct = distinct_files(files)
    content = F.coalesce("content", F.lit(b""))
    if known is not None:
        distinct = distinct.join(known.select("path", "hashkey", F.lit(True).alias("seen")), ["path", "hashkey"], "left")
        content = F.when(F.col("seen").isNull(), content)
    # Stepwise columns, so that each text is decoded once and parsed once.
    parsed_files = (
        with_text(distinct.select(*FILE, content.alias("content")))
        .withColumn("wrapped", _wrapped(F.col("text")))
        .withColumn("whole", _unwrapped(F.col("text"), F.col("wrapped")))
    )
    exploded = parsed_files.select(*FILE, F.posexplode_outer(_units(F.col("text"), F.col("whole"))).alias("pos", "unit"))
    doc = F.col("unit.doc")
    kind = F.col("unit.kind")
    exploded = exploded.withColumn("roots", F.try_variant_get(doc, "$", ROOTS_TYPE))
    roots = F.col("roots")
    parsed = (kind == "whole") | doc.isNotNull()
    shaped = (
        roots.isNotNull()
        & is_object(roots.getField("meta"))
        & is_object(roots.getField("info"))
        & is_array(roots.getField("innings"))
    )
    status = (
        F.when(kind.isNull(), F.lit(None).cast("string"))
        .when(kind.isin(REJECT_EMPTY, KNOWN), kind)
        .when(~parsed, REJECT_PARSE)
        .when(~shaped, REJECT_SHAPE)
        .otherwise(LOADED)
    )
    return exploded.select(
        *FILE,
        F.when(kind.isin(REJECT_EMPTY, KNOWN), F.lit(0)).otherwise(F.col("pos") + 1).cast("bigint").alias("position"),
        status.alias("status"),
        F.when(parsed, roots.getField("meta")).alias("meta"),
        F.when(parsed, roots.getField("info")).alias("info"),
        F.when(parsed, roots.getField("innings")).alias("innings"),
        parsed.alias("parsed"),
    )


def _carried(units: DataFrame) -> list[str]:
    """The columns that a scheduled refresh adds to units, where there are any."""
    return [c for c in ("load_window", "ingest_batch") if c in units.columns]


def raw_rows(units: DataFrame) -> DataFrame:
    """Accepted documents as raw-table rows: the three roots plus file lineage."""
    return units.where(F.col("status") == LOADED).select(
        "meta",
        "info",
        "innings",
        F.col("path").alias("stg_file_name"),
        F.col("position").alias("stg_file_row_number"),
        F.col("hashkey").alias("stg_file_hashkey"),
        F.col("modified_ts").alias("stg_modified_ts"),
        F.col("landed_ts").alias("stg_landed_ts"),
        *_carried(units),
    )


def reject_rows(units: DataFrame) -> DataFrame:
    """Rejected units with path, modification time, position and reason."""
    return units.where(~F.col("status").isin(LOADED, KNOWN)).select(
        "path",
        "modified_ts",
        "position",
        F.col("status").alias("reason"),
        F.col("hashkey"),
        F.col("landed_ts"),
        *_carried(units),
    )


def load_history(units: DataFrame) -> DataFrame:
    """Per-file outcome of a load: documents loaded and rejected, and a status."""
    loaded = F.count_if(F.col("status") == LOADED)
    rejected = F.count_if(F.col("status").isNotNull() & (F.col("status") != LOADED))
    per_file = units.groupBy("path", "hashkey").agg(
        F.first("modified_ts").alias("modified_ts"),
        F.first("length").alias("length"),
        loaded.alias("documents_loaded"),
        rejected.alias("documents_rejected"),
    )
    return per_file.select(
        "path",
        "modified_ts",
        "length",
        is_compressed(F.col("path")).alias("compressed"),
        "documents_loaded",
        "documents_rejected",
        F.when(F.col("documents_loaded") == 0, "LOAD_FAILED")
        .when(F.col("documents_rejected") == 0, "LOADED")
        .otherwise("PARTIALLY_LOADED")
        .alias("status"),
    )


def scan_rows(units: DataFrame) -> DataFrame:
    """Every parsed unit, whatever its shape: the roots when it is an object."""
    return units.where(F.col("parsed")).select(
        "path", "position", "meta", "info", "innings"
    )
