"""Counts over all texts in tables of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wicketline.llm.vectors import pieces

SLICES = 64


def slot_counts(docs: DataFrame, slots: Callable[[np.ndarray, np.ndarray], np.ndarray], bits: int, text: str = "text") -> np.ndarray:
    """How often ``slots`` names each of 2^bits slots over all documents.

    ``slots`` gets the bytes of some texts and their offsets. Each task keeps one table; the
    tables are cut into slices, which other tasks add up, so only one table reaches the caller.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, data, offsets in pieces(batch.column(0)):
                table += np.bincount(slots(data, offsets), minlength=1 << bits)
        if table.any():
            yield _slices(dict(enumerate(np.split(table, SLICES))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.frombuffer(counts.as_buffer(), np.int64)
                sums[part] = sums[part] + values if part in sums else values
        yield _slices(sums)

    def _slices(values: dict[int, np.ndarray]) -> pa.RecordBatch:
        columns = [pa.array(list(values), pa.int32()), pa.array([v.tobytes() for v in values.values()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["slice", "counts"])

    schema = "slice int, counts binary"
    parts = docs.select(text).mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema).toArrow()
    table = np.zeros((SLICES, (1 << bits) // SLICES), np.int64)
    for part, counts in zip(parts["slice"].to_pylist(), parts["counts"].to_pylist()):
        table[part] += np.frombuffer(counts, np.int64)
    return table.ravel()
