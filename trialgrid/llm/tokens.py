"""Whole batches of text as numpy arrays: bytes, word boundaries and 64-bit hashes.

Words are maximal runs of bytes other than space and \\t..\\r; A-Z count as a-z.  A run's hash is the
difference of two prefix sums of ``code(byte) * BASE ** position`` modulo 2**64, so hashing costs a few
array operations per byte however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at a time; a longer text makes a chunk of its own.
CHUNK_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64
_rng = np.random.default_rng(20_011)
CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
LOWER_CODES = CODES.copy()
LOWER_CODES[65:91] = CODES[97:123]
IS_WORD = np.ones(256, bool)
IS_WORD[[32, *range(9, 14)]] = False
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values whose every output bit depends on every input bit."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of rows holding about ``CHUNK_BYTES``."""
    a = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(a, pa.ChunkedArray):
        a = a.combine_chunks()
    offsets = np.frombuffer(a.buffers()[1], np.int64)[a.offset:a.offset + len(a) + 1]
    data = np.frombuffer(a.buffers()[2], np.uint8) if a.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(a):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def prefix_sums(data: np.ndarray, codes: np.ndarray = CODES) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def spans_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each ``data[start:end]``, the same wherever the bytes stand."""
    return mix((sums[end] - sums[start]) * powers(pow(BASE, -1, 2**64), len(sums))[start])


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the unbroken runs of ``inside``; a run ends where its row does."""
    first = np.zeros(len(inside) + 1, bool)
    first[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | first[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | first[1:-1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a chunk, in order, and the number of words of each row."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    start, end = runs(IS_WORD[data], offsets)
    counts = np.diff(np.searchsorted(start, offsets))
    return spans_hash(prefix_sums(data, LOWER_CODES), start, end), counts


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each row's ``size``-word runs, and their number per row.

    A row with fewer words has its whole sequence as its only run; a row without words has none.
    """
    begins = np.cumsum(counts) - counts
    runs = np.where(counts >= size, counts - size + 1, 0)
    row = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(begins, runs)
    h = np.zeros(len(row), np.uint64)
    for k in range(size):
        h = mix(h * _U(31) + hashes[at + k]) if len(at) else h
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size):
            has = counts[short] > k
            whole[has] = mix(whole[has] * _U(31) + hashes[begins[short][has] + k])
        row, h = np.concatenate([row, short]), np.concatenate([h, mix(whole + counts[short].astype(np.uint64))])
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    return h[new], np.bincount(row[new], minlength=len(counts))
