"""Declared constraints, checked as data-quality reports.

Parquet tables do not enforce NOT NULL, primary or foreign keys, or column widths, so
each check returns a DataFrame of findings instead of failing the load. Each table is
scanned once per check, with one aggregate computing all its columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """One row per required column: table_name, column_name, null_count."""
    frames = []
    for table_name, (df, columns) in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
        frames.append(
            counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_count)").select(
                F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
            )
        )
    return _union(frames)


def check_primary_key(keys: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per key: distinct duplicated values, rows carrying them, rows with NULL key."""
    frames = []
    for table_name, (df, column) in keys.items():
        per_value = df.groupBy(F.col(column).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        dup = F.col("k").isNotNull() & (F.col("n") > 1)
        frames.append(
            per_value.agg(
                F.count_if(dup).cast("bigint").alias("duplicate_values"),
                F.coalesce(F.sum(F.when(dup, F.col("n"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
                F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0))
                .cast("bigint")
                .alias("null_rows"),
            ).select(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                "duplicate_values",
                "duplicate_rows",
                "null_rows",
            )
        )
    return _union(frames)


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def check_foreign_key(tables: dict[str, DataFrame], keys: list[ForeignKey]) -> DataFrame:
    """One row per foreign key: child rows whose non-NULL value is missing from the parent.

    Each child table is scanned once for all its keys and counted per value, so that a value with
    many rows is one row when it is looked up. Keys are whole numbers.
    """
    parents = list(dict.fromkeys((fk.parent_table, fk.parent_column) for fk in keys))

    def values(fks: list[tuple[int, int, str]]) -> Column:
        parts = [F.struct(F.lit(no).alias("no"), F.lit(parent).alias("parent"), F.col(c).cast("bigint").alias("v")) for no, parent, c in fks]
        return F.inline(F.array(*parts))

    found = []
    for table in dict.fromkeys(fk.child_table for fk in keys):
        mine = [(i, parents.index((k.parent_table, k.parent_column)), k.child_column) for i, k in enumerate(keys) if k.child_table == table]
        found.append(tables[table].select(values(mine)).where(F.col("v").isNotNull()))
    counted = _union(found).groupBy("no", "parent", "v").agg(F.count(F.lit(1)).alias("n"))
    known = _union([tables[t].select(F.lit(i).alias("parent"), F.col(c).cast("bigint").alias("v")) for i, (t, c) in enumerate(parents)])
    orphans = counted.join(known.distinct(), ["parent", "v"], "left_anti").groupBy("no").agg(F.sum("n").alias("n"))
    named = tables[keys[0].child_table].sparkSession.createDataFrame(
        [(i, k.child_table, k.child_column, k.parent_table) for i, k in enumerate(keys)],
        "no int, child_table string, child_column string, parent_table string",
    )
    return named.join(orphans, "no", "left").select(
        "child_table", "child_column", "parent_table", F.coalesce("n", F.lit(0)).cast("bigint").alias("orphan_rows")
    )


@dataclass(frozen=True)
class Width:
    table_name: str
    column_name: str
    width: int
    unit: str  # 'digits' for numbers, 'chars' for text


def check_column_width(tables: dict[str, DataFrame], widths: list[Width]) -> DataFrame:
    """One row per checked column: rows whose value exceeds its declared width."""
    frames = []
    for table_name in dict.fromkeys(w.table_name for w in widths):
        mine = [w for w in widths if w.table_name == table_name]

        def too_wide(w: Width):
            c = F.col(w.column_name)
            if w.unit == "digits":
                return F.count_if(F.abs(c) >= F.lit(10**w.width))
            return F.count_if(F.char_length(c) > F.lit(w.width))

        counts = tables[table_name].agg(*[too_wide(w).alias(w.column_name) for w in mine])
        pairs = ", ".join(f"'{w.column_name}', {w.width}L, `{w.column_name}`" for w in mine)
        frames.append(
            counts.selectExpr(f"stack({len(mine)}, {pairs}) as (column_name, width, too_wide)").select(
                F.lit(table_name).alias("table_name"),
                "column_name",
                F.col("width").cast("bigint"),
                F.col("too_wide").cast("bigint"),
            )
        )
    return _union(frames)
