"""Increments that every reader sees whole.

The tables of a refreshed warehouse grow by increments: folders named after the number of the
step that wrote them. A step first writes its folders in all tables and then publishes its
number, by creating one empty file. Readers take the highest published number and leave out
everything above it. A step that dies midway is therefore never seen; when it is run again it
writes the same folders anew.

Facts of single matches can be replaced without rewriting any folder: the new rows come with a
new increment, and a small table says from which increment on a match's rows count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lookup import sized_broadcast
from ..plans.build import UNITS, Layout, write

# Loaded files and clean rows are stored by ingest batch, dimensions and facts by increment.
BATCH, INCREMENT = "ingest_batch", "increment"
PUBLISHED = "_published"
# Matches whose facts were replaced, with the increment that did it.
REPLACED = "consumption/_replaced_matches"
FACTS = ("match_fact", "delivery_fact")


def _folder(spark: SparkSession, path: str):
    """Spark's own file system for a path, and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _folder(spark, path)
    return fs.exists(folder)


def published(spark: SparkSession, layout: Layout) -> int | None:
    """The number of the last published increment; None before the first."""
    fs, folder = _folder(spark, layout.path(PUBLISHED))
    if not fs.exists(folder):
        return None
    return max((int(status.getPath().getName()) for status in fs.listStatus(folder)), default=None)


def publish(spark: SparkSession, layout: Layout, number: int) -> None:
    """Make everything up to ``number`` visible, in all tables at once."""
    fs, file = _folder(spark, f"{layout.path(PUBLISHED)}/{number}")
    fs.create(file, True).close()


def write_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    """Replace one unpublished increment of a table with ``df``.

    Written straight into the ``column=value`` folder: readers of the table discover the
    column from the folder name, and no write-side sort by partition column is needed.
    """
    write(df.drop(column), f"{path}/{column}={value}")


def upto(spark: SparkSession, layout: Layout, table: str, number: int | None, after: int | None = None) -> DataFrame | None:
    """Stored rows of increments up to ``number``, those behind ``after`` only; None without a table."""
    path = layout.path("units" if table in UNITS else table)
    if number is None or not exists(spark, path):
        return None
    rows = spark.read.parquet(path)
    column = F.col(BATCH if BATCH in rows.columns and INCREMENT not in rows.columns else INCREMENT)
    rows = rows.where(column <= number)
    if after is not None:
        rows = rows.where(column > after)
    return UNITS[table](rows) if table in UNITS else rows


def latest(spark: SparkSession, layout: Layout, table: str, number: int | None) -> DataFrame | None:
    """The last increment up to ``number`` of a table that is written anew each time."""
    rows = upto(spark, layout, table, number)
    last = rows.agg(F.max(INCREMENT)).first()[0] if rows is not None else None
    return None if last is None else rows.where(F.col(INCREMENT) == last)


def read(spark: SparkSession, layout: Layout, table: str) -> DataFrame:
    """What readers see of a table: published rows, and of each match's facts the current ones."""
    number = published(spark, layout)
    rows = upto(spark, layout, table, number)
    if rows is None:
        raise ValueError(f"no published {table} under {layout.root}")
    replaced = upto(spark, layout, REPLACED, number) if table in FACTS else None
    if replaced is None:
        return rows
    current = replaced.groupBy("match_id").agg(F.max(INCREMENT).alias("_from"))
    joined = rows.join(sized_broadcast(current), "match_id", "left")
    return joined.where(F.col("_from").isNull() | (F.col(INCREMENT) >= F.col("_from"))).drop("_from").select(rows.columns)
