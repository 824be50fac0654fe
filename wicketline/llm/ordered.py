"""Rows of one conversation in order, as a stream that any length of conversation fits through.

A conversation's rows meet in one task, sorted by Spark, which spills what doesn't fit. The
task reads them batch by batch and keeps only what it needs of the rows before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def in_order(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """``rows`` with those of one key side by side in one partition, by ``order``, nulls first."""
    return rows.repartition(F.col(key)).sortWithinPartitions(key, *order)


def digests(
    rows: DataFrame, key: str, position: str, hashed: Sequence[str], whole: Sequence[str] = (), summed: Sequence[str] = ()
) -> DataFrame:
    """One row per key: its number of rows, and what its texts give when joined in order.

    Each column of ``hashed`` gives ``<name>_sha256`` (lower-case hex of the UTF-8 bytes) and
    ``<name>_chars`` (code points), without the joined text ever being held. Columns of ``whole``,
    meant for a few characters a row, are returned as joined text, and those of ``summed`` as sums.
    Nulls count as empty and as 0.
    """
    texts, numbers = [*hashed, *whole], list(summed)
    results = [f"{name}_{part}" for name in hashed for part in ("sha256", "chars")] + [*whole, *summed]
    kinds = [T.StringType(), T.LongType()] * len(hashed) + [T.StringType()] * len(whole) + [T.LongType()] * len(summed)
    fields = [T.StructField(key, rows.schema[key].dataType), T.StructField("n", T.LongType())]
    schema = T.StructType(fields + [T.StructField(n, t) for n, t in zip(results, kinds)])

    class Joined:
        """What the rows of one key gave so far."""

        def __init__(self, value) -> None:
            self.value, self.count = value, 0
            self.sums = [hashlib.sha256() for _ in hashed]
            self.lengths = [0] * len(hashed)
            self.texts: list[list[str]] = [[] for _ in whole]
            self.totals = [0] * len(summed)

        def add(self, count: int, joined: list[str], totals: list[int]) -> None:
            self.count += count
            for i, text in enumerate(joined[: len(hashed)]):
                self.sums[i].update(text.encode())
                self.lengths[i] += len(text)
            for parts, text in zip(self.texts, joined[len(hashed) :]):
                parts.append(text)
            self.totals = [a + b for a, b in zip(self.totals, totals)]

        def row(self) -> tuple:
            told = [x for s, n in zip(self.sums, self.lengths) for x in (s.hexdigest(), n)]
            return self.value, self.count, *told, *map("".join, self.texts), *self.totals

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(batch: pa.RecordBatch, groups: list[Joined]) -> pa.RecordBatch:
            kinds = [batch.schema.field(0).type, *[pa.string() if f.dataType == T.StringType() else pa.int64() for f in schema[1:]]]
            columns = zip(*[g.row() for g in groups])
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.names)

        current = None
        for batch in batches:
            keys, *columns = (c.to_pylist() for c in batch.columns)
            closed = []
            for value, group in groupby(range(len(keys)), keys.__getitem__):
                if current is None or value != current.value:
                    if current is not None:
                        closed.append(current)
                    current = Joined(value)
                own = list(group)
                joined = ["".join([c[i] or "" for i in own]) for c in columns[: len(texts)]]
                current.add(len(own), joined, [sum(c[i] or 0 for i in own) for c in columns[len(texts) :]])
            if closed:
                yield finished(batch, closed)
        if current is not None:
            yield finished(batch, [current])

    return in_order(rows.select(key, position, *texts, *numbers), key, position).drop(position).mapInArrow(run, schema)
