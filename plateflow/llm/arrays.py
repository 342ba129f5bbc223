"""Sums of arrays over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK = 4096


def sum_over_tasks(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], np.ndarray], length: int,
                   dtype: str = "int64") -> np.ndarray:
    """The sum of the arrays of ``length`` that ``function`` makes of each task's rows.

    Tasks send their arrays in chunks, each chunk is added up by one task as the rows pass, and
    only the sum comes here: its size is ``length``, whatever the number of rows or tasks.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = function(batches).astype(dtype)
        parts = [(i, whole[i:i + CHUNK]) for i in range(0, length, CHUNK)]
        parts = [(i, p.tobytes()) for i, p in parts if p.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int64()),
                                          pa.array([p for _, p in parts], pa.binary())], ["start", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, part in zip(batch.column("start").to_pylist(), batch.column("part").to_pylist()):
                sums[start] = sums.get(start, 0) + np.frombuffer(part, dtype)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()),
                                          pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["start", "part"])

    schema = "start long, part binary"
    total = np.zeros(length, dtype)
    for row in df.mapInArrow(cut, schema).repartition("start").mapInArrow(add, schema).collect():
        part = np.frombuffer(row.part, dtype)
        total[row.start:row.start + len(part)] = part
    return total
