"""Dimension lookups with a size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension at or below this many rows is broadcast to every task; above it the join
# shuffles both sides instead. Dimension rows are narrow (an id and a few names), so this
# bounds a broadcast to some tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def sized_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when it holds at most ``max_rows`` rows.

    Meant for stored dimensions, where the count comes from Parquet footers.
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def role(dim: DataFrame, key: str, id_col: str, as_key: str, as_id: str) -> DataFrame:
    """One renamed projection of a dimension, for joining it in one role."""
    return dim.select(F.col(key).alias(as_key), F.col(id_col).alias(as_id))
