"""Memory of tasks: number arrays sent as compressed bytes, thousands of values in one row, and freed memory given back."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def squeeze(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, stored byte by byte of its items since most counts are small."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unsqueeze(data: bytes, kind=np.int64) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * size, codec="zstd", asbytes=True), np.uint8) if n else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).reshape(-1).view(kind)


def squeeze_rising(values: np.ndarray, width: int) -> bytes:
    """Compressed bytes of unsigned numbers below 256 ** ``width`` that mostly rise, stored as their steps."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    planes = steps.view(np.uint8).reshape(len(values), 8)[:, :width].T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unsqueeze_rising(data: bytes, width: int) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    steps = np.zeros((n, 8), np.uint8)
    if n:
        steps[:, :width] = np.frombuffer(pa.decompress(data[8:], n * width, codec="zstd", asbytes=True), np.uint8).reshape(width, n).T
    return np.cumsum(steps.reshape(-1).view(np.uint64), dtype=np.uint64) & np.uint64(256 ** width - 1)


def give_back() -> None:
    """Return freed memory to the system."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has it.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def lean(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` on a task's batches, giving back its memory at the end.

    Spark keeps Python workers for later stages; without this each would hold on to the most it ever used.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        give_back()

    return run


def lean_group(work: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """The same for ``work`` on a group, of which a task may have many."""
    def run(table: pa.Table) -> pa.Table:
        out = work(table)
        give_back()
        return out

    return run
