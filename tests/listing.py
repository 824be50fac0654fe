"""Build small landing listings inside tests."""

from __future__ import annotations

import gzip
import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

BASE = datetime(2025, 1, 1, 12, 0, tzinfo=timezone.utc)


def file_row(path: str, payload, landed_minutes: int = 0, raw: bytes | None = None, modified_days_back: int = 0):
    """One listing row; ``payload`` is serialised to JSON unless ``raw`` bytes are given."""
    data = raw if raw is not None else json.dumps(payload).encode("utf-8")
    if path.endswith(".gz"):
        data = gzip.compress(data)
    landed = BASE + timedelta(minutes=landed_minutes)
    return (path, landed - timedelta(days=modified_days_back, seconds=5), landed, len(data), data)


def listing(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        rows, "path string, modified_ts timestamp, landed_ts timestamp, length bigint, content binary"
    )
