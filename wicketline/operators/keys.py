"""Surrogate keys for dimension rows.

``row_number() over (order by k)`` moves every row into one partition. Here the rows are
range-partitioned on the order, numbered within each partition, and shifted by the row
counts of the partitions before it; only that small table of counts (one row per
partition) is broadcast. The tagged rows are checkpointed first, so the ids stay the same
when a lost executor forces a recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_PART = "_wl_part"
_LOCAL = "_wl_local"
_OFFSET = "_wl_offset"


def number_rows(df: DataFrame, order_by: list[Column], id_col: str, start: int = 0) -> DataFrame:
    """Add ``id_col`` = start+1 .. start+n following ``order_by`` (ties in any order)."""
    checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # monotonically_increasing_id puts the partition index in the upper 31 bits and the
    # record number within the partition in the lower 33.
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias(_PART),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias(
            _LOCAL
        ),
    ).checkpoint(eager=True)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, (F.lit(start) + F.col(_OFFSET) + F.col(_LOCAL) + 1).cast("bigint"))
        .drop(_PART, _LOCAL, _OFFSET)
    )


def next_id(existing: DataFrame, id_col: str) -> int:
    """Largest id in use (0 for an empty dimension): new ids start after it."""
    top = existing.agg(F.max(id_col)).first()[0]
    return int(top or 0)
