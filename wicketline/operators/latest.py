"""Pick the current version of each match among resent and re-landed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import integer_at

DOC_KEY = ("stg_file_name", "stg_file_hashkey", "stg_file_row_number")


def document_versions(raw: DataFrame) -> DataFrame:
    """One narrow row per raw document: match number, revision and where it came from."""
    return raw.select(
        integer_at(F.col("info"), "$.match_type_number").alias("match_type_number"),
        integer_at(F.col("meta"), "$.revision").alias("revision"),
        "stg_landed_ts",
        *DOC_KEY,
    )


def latest_documents(raw: DataFrame) -> DataFrame:
    """The winning document of each match number.

    The highest revision wins (a document without one ranks lowest), then the latest
    landing time of its file, then the greatest path, then the greatest position.
    Documents without a match number are left out. Only narrow rows are shuffled, and
    partial aggregation collapses a heavily re-landed match before the shuffle.
    """
    versions = document_versions(raw).where(F.col("match_type_number").isNotNull())
    rank = F.struct(
        F.col("revision").isNotNull(),
        F.coalesce(F.col("revision"), F.lit(0)),
        F.col("stg_landed_ts"),
        F.col("stg_file_name"),
        F.col("stg_file_row_number"),
    )
    winner = F.max_by(F.struct("revision", "stg_landed_ts", *DOC_KEY), rank)
    return (
        versions.groupBy("match_type_number")
        .agg(winner.alias("w"))
        .select("match_type_number", "w.*")
    )


def latest_raw(raw: DataFrame) -> DataFrame:
    """Raw documents that are the current version of their match."""
    keys = latest_documents(raw).select(*DOC_KEY)
    return raw.join(keys, list(DOC_KEY), "left_semi")
