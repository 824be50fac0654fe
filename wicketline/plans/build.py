"""The batch build: raw, clean, dimensions and facts, stored under one root folder.

Layers are written in order and each later step reads the stored tables of the earlier
ones, which cuts the lineage at every layer: a lost executor recomputes from the last
stored table, not from the JSON. Tables are replaced, so a rerun gives the same tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from ..operators.lookup import sized_broadcast
from ..sources import documents
from . import clean, dimensions, facts

log = logging.getLogger(__name__)

# Folder of each stored table, by layer.
LAYERS = {
    "units": "raw/match_raw_tbl",
    "match_detail_clean": "clean/match_detail_clean",
    "player_clean": "clean/player_clean_tbl",
    "delivery_clean": "clean/delivery_clean_tbl",
    "date_dim": "consumption/date_dim",
    "team_dim": "consumption/team_dim",
    "player_dim": "consumption/player_dim",
    "venue_dim": "consumption/venue_dim",
    "match_type_dim": "consumption/match_type_dim",
    "referee_dim": "consumption/referee_dim",
    "match_fact": "consumption/match_fact",
    "delivery_fact": "consumption/delivery_fact",
}
# The raw table and its rejects are the two kinds of units of one stored table.
UNITS = {"raw": documents.raw_rows, "rejects": documents.reject_rows}
BUILD_ORDER = (*UNITS, *[t for t in LAYERS if t != "units"])
DIMENSIONS = ("date_dim", "team_dim", "player_dim", "venue_dim", "match_type_dim", "referee_dim")


@dataclass(frozen=True)
class Layout:
    """Where each table of one warehouse lives."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{LAYERS.get(table, table)}"


# Whether Spark splits stored VARIANT columns into typed ones that it infers from the first rows.
INFER_LAYOUT = "spark.sql.variant.inferShreddingSchema"
# How many rows of a Parquet file a task reads at once: 4,096 by default, here landed files.
READ_AT_ONCE = "spark.sql.parquet.columnarReaderBatchSize"
DOCUMENT_SETTINGS = {INFER_LAYOUT: "false", READ_AT_ONCE: "64"}
# Bytes of a row group in such tables. Readers hold up to 4,096 rows at once, but of one group only.
DOCUMENT_GROUP_BYTES = 4 << 20


def write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a table; one with VARIANT columns in small pieces, each VARIANT value whole.

    A row of it can be a whole match document. With Spark's own settings, every task that writes or
    reads such rows would hold thousands of them in memory.
    """
    if not any(isinstance(field.dataType, VariantType) for field in df.schema):
        df.write.mode(mode).parquet(path)
        return
    conf = df.sparkSession.conf
    before = {name: conf.get(name, None) for name in DOCUMENT_SETTINGS}
    for name, value in DOCUMENT_SETTINGS.items():
        conf.set(name, value)
    try:
        df.write.mode(mode).option("parquet.block.size", DOCUMENT_GROUP_BYTES).parquet(path)
    finally:
        for name, value in before.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def read(spark: SparkSession, layout: Layout, table: str) -> DataFrame:
    if table in UNITS:
        return UNITS[table](spark.read.parquet(layout.path("units")))
    return spark.read.parquet(layout.path(table))


def run_side_by_side(*steps: Callable[[], None]) -> None:
    """Run independent steps as concurrent Spark jobs; wait for all, re-raise any failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def load_raw(spark: SparkSession, files: DataFrame, layout: Layout) -> None:
    """Read and parse every distinct landed file once, and store accepted and rejected units."""
    write(documents.parse_units(files), layout.path("units"))


def build_clean(spark: SparkSession, layout: Layout) -> None:
    """Clean headers, team sheets and crossed deliveries from the stored raw table."""
    raw = read(spark, layout, "raw")
    run_side_by_side(
        lambda: write(clean.clean_matches(raw), layout.path("match_detail_clean")),
        lambda: write(clean.clean_players(raw), layout.path("player_clean")),
        lambda: write(clean.clean_deliveries(raw), layout.path("delivery_clean")),
    )


def build_dimensions(spark: SparkSession, layout: Layout, calendar: DataFrame | None = None) -> None:
    """Dimensions from the stored clean layer; teams are stored before players read them.

    The dimensions do not depend on each other apart from players on teams, so they are
    built as concurrent jobs.
    """
    matches = read(spark, layout, "match_detail_clean")

    def dates() -> None:
        if calendar is None:
            write(dimensions.date_dim_full_range(matches), layout.path("date_dim"))
        else:
            write(dimensions.date_dim_from_calendar(calendar), layout.path("date_dim"))

    def teams_then_players() -> None:
        write(dimensions.team_dim(matches), layout.path("team_dim"))
        players = read(spark, layout, "player_clean")
        write(dimensions.player_dim(players, read(spark, layout, "team_dim")), layout.path("player_dim"))

    def officials() -> None:
        roles = clean.match_officials(read(spark, layout, "raw"))
        write(dimensions.referee_dim(roles), layout.path("referee_dim"))

    run_side_by_side(
        dates,
        teams_then_players,
        lambda: write(dimensions.venue_dim(matches), layout.path("venue_dim")),
        lambda: write(dimensions.match_type_dim(matches), layout.path("match_type_dim")),
        officials,
    )


def stored_dimensions(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """Stored dimensions, each broadcast when its row count allows."""
    return {d: sized_broadcast(read(spark, layout, d)) for d in DIMENSIONS}


def build_facts(spark: SparkSession, layout: Layout) -> None:
    """Match fact, then delivery fact, reading ids only from stored dimensions."""
    dims = stored_dimensions(spark, layout)
    matches = read(spark, layout, "match_detail_clean")
    deliveries = read(spark, layout, "delivery_clean")
    write(facts.match_fact(matches, deliveries, dims), layout.path("match_fact"))
    write(facts.delivery_fact(deliveries, dims["team_dim"], dims["player_dim"]), layout.path("delivery_fact"))


def row_counts(spark: SparkSession, layout: Layout, tables=BUILD_ORDER) -> DataFrame:
    """One row per stored table: table_name, row_count."""
    frames = [
        read(spark, layout, t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, frames)


def full_build(
    spark: SparkSession, files: DataFrame, root: str, calendar: DataFrame | None = None
) -> DataFrame:
    """Land, load, clean, model: every layer from a landing listing, stored under ``root``.

    Returns the row count of every table written.
    """
    layout = Layout(root)
    load_raw(spark, files, layout)
    build_clean(spark, layout)
    build_dimensions(spark, layout, calendar)
    build_facts(spark, layout)
    log.info("full build stored under %s", root)
    return row_counts(spark, layout)
