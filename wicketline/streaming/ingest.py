"""Streams that keep raw and clean tables current.

* The ingest stream reads a landing folder and loads each distinct (path, content) once. The
  loaded units themselves are the record of what was loaded: a re-uploaded identical file adds
  nothing but a note that it came again, while an overwrite with new bytes loads again.
* Three change feeds read the loaded units as a file stream, each with its own checkpoint,
  and append clean match, player and delivery rows.

Every batch is written into a folder of its own, replacing what an attempt that died may have
left there. Readers see none of it before the refresh publishes it (see ``increments``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lookup import sized_broadcast
from ..plans import clean
from ..plans.build import Layout
from ..sources import documents, landing
from .increments import BATCH, exists, published, upto, write_partition

# Window length of the scheduled refresh, in seconds; windows are aligned to the clock.
REFRESH_SECONDS = 300
# Partition value of rows that came with the initial bulk load.
BULK_BATCH = -1
BULK_WINDOW = 0

# A landed file older than this relative to the newest file is still loaded.
MAX_FILE_AGE = "36500d"

CLEAN_FEEDS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "match_detail_clean": clean.clean_matches,
    "player_clean": clean.clean_players,
    "delivery_clean": clean.clean_deliveries,
}


def load_window(landed_ts: F.Column) -> F.Column:
    """Index of the clock-aligned five-minute window a file landed in."""
    return F.floor(F.unix_seconds(landed_ts) / REFRESH_SECONDS).cast("bigint")


def last_loaded(spark: SparkSession, layout: Layout) -> int:
    """The last batch that was written whole, published or not; below the bulk load's if there is none.

    Batches are numbered without gaps from the last published increment on.
    """
    done = published(spark, layout)
    number = BULK_BATCH - 1 if done is None else done
    while exists(spark, f"{layout.path('units')}/{BATCH}={number + 1}/_SUCCESS"):
        number += 1
    return number


def load_files(
    spark: SparkSession, files: DataFrame, layout: Layout, batch: int, bulk: bool = False, stream_batch: int | None = None
) -> None:
    """Load landed files as batch ``batch``: each is read and parsed once, and written once.

    Rows of the bulk load get window 0; later rows the window they landed in. Bytes that were
    loaded from the same path before are listed again, with their new times, but not parsed.
    """
    before = upto(spark, layout, "units", batch - 1)
    known = None
    if before is not None:
        paths = sized_broadcast(files.select("path").distinct())
        known = sized_broadcast(before.select("path", "hashkey").join(paths, "path", "left_semi").distinct())
    window = F.lit(BULK_WINDOW).cast("bigint") if bulk else load_window(F.col("landed_ts"))
    units = documents.parse_units(files, known).withColumns(
        {"load_window": window, "stream_batch": F.lit(stream_batch).cast("bigint")}
    )
    write_partition(units, layout.path("units"), BATCH, batch)


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Open the named files on the executor that needs them, one at a time."""
    from pyarrow import fs

    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            scheme, _, rest = one.column(0)[0].as_py().partition(":")
            if scheme == "file":
                system, path = fs.LocalFileSystem(), "/" + rest.lstrip("/")
            else:
                # Spark's name for S3 storage is s3a. The host or bucket ends at the first slash.
                host, _, inner = rest.lstrip("/").partition("/")
                system, root = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host}/")
                path = f"{root.rstrip('/')}/{inner}"
            with system.open_input_stream(path, compression=None) as file:
                content = pa.array([file.read()], pa.binary())
            yield pa.RecordBatch.from_arrays([*one.columns, content], [*one.schema.names, "content"])


def load_folder(spark: SparkSession, landing_path: str, layout: Layout) -> None:
    """Load the files of a folder that are new, or have another time or length than before.

    The stream's position is the table of loaded units: path, time and length. (Spark's own file
    stream knows files by path only and would pass over an overwritten one.) Listing the folder
    reads no contents, and the files that differ are opened by the executors, whatever they are
    called; their names never reach the driver's memory as a list.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = reader.load(landing_path).select("path", F.col("modificationTime").alias("modified_ts"), "length")
    last = last_loaded(spark, layout)
    before = upto(spark, layout, "units", last)
    if before is not None:
        files = files.join(before.select("path", "modified_ts", "length"), ["path", "modified_ts", "length"], "left_anti")
    if files.isEmpty():
        return
    # A late file keeps its old modification time; it lands when first seen.
    named = files.select("path", "modified_ts", F.lit(datetime.now(timezone.utc)).alias("landed_ts"), "length")
    spread = named.repartition(spark.sparkContext.defaultParallelism)
    load_files(spark, spread.mapInArrow(_read_contents, landing.FILE_SCHEMA), layout, last + 1)


def run_ingest(spark: SparkSession, landing_path: str, layout: Layout, listing: bool = True) -> None:
    """Load every file that landed since the last run, then stop (one refresh's worth).

    ``listing=True`` reads a landing folder of Parquet listing drops (the columns of
    :data:`wicketline.sources.landing.FILE_SCHEMA`); otherwise a folder of the JSON files
    themselves, subfolders included, each landing when the stream first sees it.
    """
    if not listing:
        load_folder(spark, landing_path, layout)
        return

    def load_batch(files: DataFrame, stream_batch: int) -> None:
        # A batch that was loaded whole, but not noted by the stream before it stopped, comes again.
        last = last_loaded(spark, layout)
        fresh = upto(spark, layout, "units", last, after=published(spark, layout))
        if fresh is None or fresh.where(F.col("stream_batch") == int(stream_batch)).isEmpty():
            load_files(spark, files, layout, last + 1, stream_batch=int(stream_batch))

    stream = (
        spark.readStream.schema(landing.FILE_SCHEMA)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("recursiveFileLookup", "true")
        .parquet(landing_path)
    )
    query = (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", layout.path("_progress/ingest"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_clean_feeds(spark: SparkSession, layout: Layout) -> None:
    """Append clean rows for loaded documents not yet consumed, one feed per clean table.

    The three feeds are independent streaming queries with their own checkpoints; they run side
    by side and the call returns when all have caught up. Clean rows are stored by the ingest
    batch of their document, so that readers find and publish them together.

    A feed only learns from its stream which batches are new. It reads their rows from the stored
    table, where Spark leaves out the columns that the clean table does not need.
    """
    queries = []
    for table, transform in CLEAN_FEEDS.items():
        target = layout.path(table)

        def write_batch(loaded: DataFrame, _: int, transform=transform, target=target) -> None:
            # Usually one: a refresh loads one batch, and more only after an attempt that died.
            for (batch,) in loaded.distinct().collect():
                raw = upto(loaded.sparkSession, layout, "raw", batch, after=batch - 1)
                write_partition(transform(raw), target, BATCH, batch)

        queries.append(
            spark.readStream.schema(f"{BATCH} int")
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet(layout.path("units"))
            .writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", layout.path(f"_progress/{table}"))
            .trigger(availableNow=True)
            .start()
        )
    for query in queries:
        query.awaitTermination()
