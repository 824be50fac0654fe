"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketline.session import new_work_root


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table below the session's checkpoint folder and read it back.

    Later steps then start from files that every executor can read: a lost executor costs
    one task, not the whole lineage, and the planner knows the table's size in bytes when
    it picks a join.
    """
    path = new_work_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BROADCAST_ROWS = 1_000_000


def sized(table: DataFrame, rows: int | None = None) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast when it has few enough of them.

    The count comes from the files' footers; for a table with lists, ``rows`` gives the number
    of their elements. A longer table is left to the planner, which then shuffles both sides
    and splits hot keys.
    """
    return F.broadcast(table) if (table.count() if rows is None else rows) <= BROADCAST_ROWS else table
