"""Vectors packed into rows of a few thousand each, so that tasks compare them as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def usable(vector: str) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def pack(rows: DataFrame, keys: list[str], vector: str = "vector") -> DataFrame:
    """One row per value of ``keys``: ``n``, and every other column as the bytes of its array.

    ``vector`` becomes a matrix of doubles, the other columns must be longs.  The caller makes keys fine
    enough for each group to fit in memory.
    """
    others = [c for c in rows.columns if c not in keys]

    def packed(table: pa.Table) -> pa.Table:
        out = {k: table.column(k)[:1] for k in keys} | {"n": pa.array([table.num_rows], pa.int32())}
        for c in others:
            column = table.column(c).combine_chunks()
            flat = pc.list_flatten(column).cast(pa.float64()) if c == vector else column
            out[c] = pa.array([flat.to_numpy(zero_copy_only=False).tobytes()], pa.binary())
        return pa.table(out)

    schema = rows.select(*keys).schema.add("n", "integer")
    for c in others:
        schema = schema.add(c, "binary")
    return rows.groupBy(*keys).applyInArrow(packed, schema)


def longs(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


def matrix(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, np.float64).reshape(n, -1)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, since each holds a block."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}
