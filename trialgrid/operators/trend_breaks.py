"""Years in which a share of yearly counts clearly changed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a further period must gain in log-likelihood, and how close two divisions count as equally good.
PENALTY, TIE = 5.0, 1e-9


def best_periods(counts: np.ndarray, totals: np.ndarray, penalty: float = PENALTY) -> list[tuple[int, int]]:
    """The division of the years into periods of constant share that is most likely, less ``penalty`` a period.

    Worked out from the last year backwards.  Of equally good divisions, the one with fewer periods wins, then the
    one that breaks earlier.
    """
    years = len(counts)
    c, a = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(totals)])
    best, periods, ends = np.zeros(years + 1), np.zeros(years + 1, int), np.zeros(years, int)
    for first in range(years - 1, -1, -1):
        inside, all_of = c[first + 1:] - c[first], a[first + 1:] - a[first]
        value = inside * np.log(np.where(inside > 0, inside, 1) / np.where(inside > 0, all_of, 1)) - penalty + best[first + 1:]
        good = np.flatnonzero(value > value.max() - TIE)
        end = good[np.argmin(periods[first + 1:][good])]
        best[first], periods[first], ends[first] = value[end], periods[first + 1 + end] + 1, first + 1 + end
    out, at = [], 0
    while at < years:
        out.append((at, int(ends[at])))
        at = int(ends[at])
    return out


def share_breaks(yearly: DataFrame, name: str, year: str, count: str) -> DataFrame:
    """Per ``name``, periods of years with about the same share of all counts: from_year, to_year, mentions, share.

    ``yearly`` has one row per name and year.  All names are judged over the years that any of them has.  One array
    of years travels per name; the totals per year are as many as there are years.
    """
    totals = yearly.groupBy(year).agg(F.sum(count).alias("n")).orderBy(year).collect()
    years, all_counts = np.array([r[0] for r in totals], int), np.array([r["n"] for r in totals], np.int64)

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for label, seen in zip(batch.column("name").to_pylist(), batch.column("seen").to_pylist(), strict=True):
                counts = np.zeros(len(years), np.int64)
                counts[np.searchsorted(years, [s["y"] for s in seen])] = [s["n"] for s in seen]
                for first, end in best_periods(counts, all_counts):
                    mentions = int(counts[first:end].sum())
                    rows.append((label, int(years[first]), int(years[end - 1]), mentions, mentions / int(all_counts[first:end].sum())))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows, strict=True) if rows else ((),) * 5, (pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.float64()), strict=True)],
                names=["name", "from_year", "to_year", "mentions", "share"])

    each = yearly.groupBy(F.col(name).alias("name")).agg(F.collect_list(F.struct(F.col(year).alias("y"), F.col(count).alias("n"))).alias("seen"))
    return each.mapInArrow(divide, "name string, from_year int, to_year int, mentions long, share double").withColumnRenamed("name", name)
