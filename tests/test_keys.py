"""Surrogate keys: contiguous, ordered, and the same however the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from wicketline.operators.keys import number_rows


def test_ids_follow_order_under_any_partitioning(spark):
    names = [f"team {i:03d}" for i in range(200)]
    for parts in (1, 3, 7):
        df = spark.createDataFrame([(n,) for n in reversed(names)], "team_name string").repartition(parts)
        got = sorted((r.team_id, r.team_name) for r in number_rows(df, [F.col("team_name")], "team_id").collect())
        assert got == [(i + 1, n) for i, n in enumerate(names)]


def test_ids_start_after_existing_and_nulls_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("a",)], "k string")
    got = [(r.id, r.k) for r in number_rows(df, [F.col("k").asc_nulls_last()], "id", start=10).orderBy("id").collect()]
    assert [i for i, _ in got] == [11, 12, 13, 14]
    assert [k for _, k in got] == ["a", "a", "b", None]
