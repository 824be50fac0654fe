"""The landing folder: files as a loader finds them, one row per file.

A landing listing has the columns of :data:`FILE_COLUMNS`. It comes either from a real
folder (:func:`read_folder`, Spark's ``binaryFile`` source) or from a stored listing
table (:func:`read_listing`), for example a landing folder captured as Parquet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ..operators.lookup import sized_broadcast

FILE_COLUMNS = ("path", "modified_ts", "landed_ts", "length", "content")

# Schema of a landing listing, for streaming reads that cannot infer it.
FILE_SCHEMA = "path string, modified_ts timestamp, landed_ts timestamp, length bigint, content binary"

GZIP_SUFFIX = ".gz"


def read_listing(spark: SparkSession, folder: str, table: str = "match_files") -> DataFrame:
    """A landing listing stored as ``<folder>/<table>.parquet``.

    Parsing a file costs far more than reading its row, so a listing that splits into
    fewer partitions than the cluster has cores is spread out first; a large listing
    already has enough splits and is left as it is.
    """
    listing = spark.read.parquet(f"{folder}/{table}.parquet")
    cores = spark.sparkContext.defaultParallelism
    if listing.rdd.getNumPartitions() < cores:
        listing = listing.repartition(cores)
    return listing


def read_folder(spark: SparkSession, landing_path: str) -> DataFrame:
    """List a real landing folder, subfolders included, as a landing listing.

    A file's arrival time is taken to be its modification time.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(landing_path)
        .select(
            "path",
            F.col("modificationTime").alias("modified_ts"),
            F.col("modificationTime").alias("landed_ts"),
            "length",
            "content",
        )
    )


def is_compressed(path: Column) -> Column:
    return path.endswith(GZIP_SUFFIX)


def content_key(content: Column) -> Column:
    """Equal exactly when the file bytes are equal (SHA-256 of the bytes)."""
    return F.sha2(content, 256)


def file_keys(files: DataFrame) -> DataFrame:
    """One row per distinct (path, content) without carrying the bytes.

    Rows listing the same bytes under the same path are one file; its earliest
    landing and modification times are kept.
    """
    return (
        files.select(
            "path", content_key(F.col("content")).alias("hashkey"), "modified_ts", "landed_ts", "length"
        )
        .groupBy("path", "hashkey")
        .agg(
            F.min("modified_ts").alias("modified_ts"),
            F.min("landed_ts").alias("landed_ts"),
            F.max("length").alias("length"),
        )
    )


def _merge_copies(files: DataFrame) -> DataFrame:
    return files.groupBy("path", "hashkey").agg(
        F.min("modified_ts").alias("modified_ts"),
        F.min("landed_ts").alias("landed_ts"),
        F.max("length").alias("length"),
        F.any_value("content").alias("content"),
        F.collect_set("landed_ts").alias("landings"),
    )


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per distinct (path, content), with the bytes and all times at which they landed.

    Copies of one file share their path and length, so a count over those two narrow
    columns finds the few candidates without reading any bytes. Files with a unique
    (path, length) pass through an anti-join; only the candidates are merged by an aggregate
    on (path, content hash). The candidates are counted and, when few enough, broadcast, so
    that the bytes of unique files aren't shuffled.
    """
    hashed = files.withColumn("hashkey", content_key(F.col("content")))
    shared = (
        files.groupBy("path", "length").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("path", "length")
    )
    keys = sized_broadcast(shared)
    single = hashed.join(keys, ["path", "length"], "left_anti").withColumn("landings", F.array("landed_ts"))
    repeated = _merge_copies(hashed.join(keys, ["path", "length"], "left_semi"))
    return single.select(*repeated.columns).unionByName(repeated)


# Decompressed bytes that a Python worker gathers before it hands them back.
MAX_UNPACKED_BYTES = 4 << 20


def _make_gunzip(max_bytes: int = MAX_UNPACKED_BYTES):
    # Built inside a function so the UDF ships by value: executors need no copy of this package.
    def decompress(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        import gzip
        import zlib

        def one(data):
            try:
                return gzip.decompress(data)
            except (OSError, EOFError, zlib.error):
                # Not a readable gzip stream: pass the bytes on so the parser rejects them.
                return data

        for packed, content in batches:
            # Files are many times larger once unpacked, so a batch goes back in pieces.
            unpacked, size = [], 0
            for flag, data in zip(packed, content):
                unpacked.append(one(data.as_py()) if flag.as_py() and data.is_valid else None)
                size += len(unpacked[-1] or b"")
                if size >= max_bytes:
                    yield pa.array(unpacked, pa.binary())
                    unpacked, size = [], 0
            yield pa.array(unpacked, pa.binary())

    return F.arrow_udf(decompress, BinaryType())


# gunzip(compressed, content): decompressed bytes of compressed files, NULL for all others.
gunzip = _make_gunzip()


def _decoded(data: Column) -> Column:
    """Bytes as UTF-8 text without a leading BOM. Invalid sequences become U+FFFD."""
    return F.regexp_replace(F.make_valid_utf8(data.cast("string")), "^\\x{FEFF}", "")


def with_text(files: DataFrame) -> DataFrame:
    """The files with their ``text`` in place of ``content``, gunzipped when the path ends in .gz.

    Only compressed files pass through Python, apart from all others. While Python works, Spark
    keeps the rows of a batch, whole contents included; compressed ones are a small part of that.
    """
    packed = F.coalesce(is_compressed(F.col("path")), F.lit(False))
    content = F.col("content")
    plain = files.where(~packed).withColumn("text", _decoded(content))
    return plain.unionByName(files.where(packed).withColumn("text", _decoded(gunzip(packed, content)))).drop("content")
